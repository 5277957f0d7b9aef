"""Mergeable approximate distinct counts, using one HyperLogLog (HLL) sketch per key and day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: about 16 KB per sketch at most, and a standard error of 0.8%.
PRECISION = 14


def daily_sketches(events: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the event count, an HLL ``sketch`` of ``value_col`` and the month per key and day."""
    return events.groupBy(*key, "day").agg(
        F.expr("count(*) AS events"),
        F.expr(f"hll_sketch_agg({value_col}, {PRECISION}) AS sketch"),
        F.expr("trunc(day, 'month') AS month"),
    )


def monthly_estimates(sketches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Roll up daily sketches to monthly ``events`` totals and a distinct count ``estimate``."""
    return sketches.groupBy(*key, "month").agg(
        F.expr("sum(events) AS events"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
    )


def rolling_estimates(
    sketches: DataFrame, key: Sequence[str], window_days: Mapping[str, int]
) -> DataFrame:
    """Estimate rolling distinct counts per key and day.

    ``window_days`` maps each output column to its window length in calendar days.
    """
    window = f"PARTITION BY {', '.join(key)} ORDER BY unix_date(day)"
    estimates = (
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window} RANGE {days - 1} PRECEDING)) "
        f"AS {name}"
        for name, days in window_days.items()
    )
    return sketches.selectExpr(*key, "day", *estimates)
