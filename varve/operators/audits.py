"""Data quality checks that emulate database constraints. Each returns its violations."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Audit = Callable[[DataFrame], DataFrame]


def sample_audit_violations(
    rows: DataFrame, audits: Mapping[str, Audit], limit: int = 5
) -> list[str]:
    """Run named audits over all rows in one job and return up to ``limit`` violation messages."""
    violations = (
        audit(rows).select(F.concat_ws(" ", F.lit(name), F.expr("to_json(struct(*))")))
        for name, audit in audits.items()
    )
    messages = reduce(DataFrame.union, violations).toDF("text")
    return [row.text for row in messages.sort("text").take(limit)]


def key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return null or duplicate primary keys, with their ``problem`` and ``row_count``."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key)
    return (
        rows.groupBy(*key)
        .agg(
            F.expr(f"if({has_null}, 'null_key', 'duplicate_key') AS problem"),
            F.expr("count(*) AS row_count"),
        )
        .filter(f"row_count > 1 OR {has_null}")
    )


def domain_violations(
    rows: DataFrame, column: str, allowed: Sequence[Any]
) -> DataFrame:
    """Count the rows for each non-null ``value`` that is not in ``allowed``."""
    invalid = rows.filter(~F.col(column).isin(*allowed))
    return invalid.groupBy(F.expr(f"{column} AS value")).agg(
        F.expr("count(*) AS row_count")
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Count the child rows for each non-null foreign key (``missing_id``) absent from the parent.

    Both sides are reduced to one row per key before the join to avoid skew.
    """
    refs = (
        child.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.expr("count(*) AS row_count"))
    )
    orphans = refs.join(parent.select(column).distinct(), column, "left_anti")
    return orphans.selectExpr(f"CAST({column} AS string) AS missing_id", "row_count")


def count_by_array_length(
    rows: DataFrame, group: Sequence[str], array_col: str
) -> DataFrame:
    """Count each group's rows by ``array_length``. A valid group has a single length."""
    by_length = rows.groupBy(*group, F.expr(f"array_size({array_col}) AS array_length"))
    return by_length.agg(F.expr("count(*) AS row_count"))


def uneven_arrays(
    rows: DataFrame, group: Sequence[str], arrays: Sequence[str]
) -> DataFrame:
    """Return the groups whose array lengths differ across rows or across the given columns."""
    lengths = ", ".join(f"coalesce(array_size({name}), 0)" for name in arrays)
    return (
        rows.groupBy(*group)
        .agg(
            F.expr(f"min(array_min(array({lengths}))) AS shortest"),
            F.expr(f"max(array_max(array({lengths}))) AS longest"),
        )
        .filter("shortest != longest")
    )
