"""Deduplication, upserts and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row by the SQL sort expressions in ``order_by``.

    Ties are broken by the non-key columns in table order (ascending, nulls last), so task retries
    are deterministic. Spark also applies the limit before the shuffle, so a heavily duplicated key
    shuffles only one row per task.
    """
    tiebreakers = [f"`{name}` NULLS LAST" for name in df.columns if name not in key]
    if not tiebreakers:
        return df.distinct()
    sort_order = ", ".join([*order_by, *tiebreakers])
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {sort_order})"
    )
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def upsert(existing: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows of ``updates``, plus the existing rows whose keys are not in ``updates``."""
    union = updates.selectExpr("*", "0 AS _age").unionByName(
        existing.selectExpr("*", "1 AS _age")
    )
    rank = f"rank() OVER (PARTITION BY {', '.join(key)} ORDER BY _age)"
    return (
        union.selectExpr("*", f"{rank} AS _place")
        .filter("_place = 1")
        .drop("_age", "_place")
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with total (``copies``) and distinct (``versions``) row counts."""
    versions = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    return (
        versions.groupBy(*key)
        .agg(F.expr("sum(_copies) AS copies"), F.expr("count(*) AS versions"))
        .filter("copies > 1")
    )
