"""Exact table profiling: period ranges, heavy hitters and quantiles."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_bounds(df: DataFrame, period_expr: str) -> DataFrame:
    """Return the min and max period, the row count and the number of rows with a null period."""
    return df.selectExpr(
        f"min({period_expr}) AS first_period",
        f"max({period_expr}) AS last_period",
        "count(*) AS row_count",
        f"count_if({period_expr} IS NULL) AS null_periods",
    )


def period_range(df: DataFrame, period_expr: str) -> tuple[Any, Any]:
    """Collect the min and max period for load planning; both are None if there are no periods."""
    return tuple(
        period_bounds(df, period_expr).select("first_period", "last_period").first()
    )


def distinct_periods(df: DataFrame, period_expr: str) -> list[Any]:
    """Collect the distinct periods for load planning. Cardinality is bounded by the calendar."""
    return [row[0] for row in df.selectExpr(period_expr).distinct().collect()]


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``min_fraction`` of all rows."""
    string_df = df.selectExpr(
        *(f"CAST({name} AS string) AS {name}" for name in columns)
    )
    min_row_count = df.selectExpr(f"count(*) * {min_fraction}").scalar()
    return (
        string_df.unpivot([], list(columns), "key_name", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("key_name", "key_value")
        .agg(F.expr("count(*) AS row_count"))
        .filter(F.col("row_count") >= min_row_count)
    )


def count_quantiles(
    df: DataFrame, group: Sequence[str], count_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count``, nearest-rank quantiles and ``max_value`` of a count per group.

    Counts that sum to n have fewer than sqrt(2n) + 1 distinct values, so their histogram
    stays small at any scale and exact quantiles can be computed from it.
    """
    histogram = df.groupBy(*group, count_col).agg(F.expr("count(*) AS frequency"))
    partition_clause = f"PARTITION BY {', '.join(group)}"
    ranked = histogram.selectExpr(
        "*",
        f"sum(frequency) OVER ({partition_clause} ORDER BY {count_col}) AS rank",
        f"sum(frequency) OVER ({partition_clause}) AS total",
    )
    agg_exprs = [
        "sum(frequency) AS value_count",
        *(
            f"min({count_col}) FILTER (WHERE rank >= {quantile} * total) AS {name}"
            for name, quantile in quantiles.items()
        ),
        f"max({count_col}) AS max_value",
    ]
    return ranked.groupBy(*group).agg(*map(F.expr, agg_exprs))
