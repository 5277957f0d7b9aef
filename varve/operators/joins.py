"""Fact-to-lookup joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 2**20


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that grows with the data, allowing skew join optimization.

    Spark broadcasts the lookup while it is under the session's broadcast threshold. Above that, it
    splits a skewed partition only if both sides come directly from the join's own shuffle. A lookup
    that was just deduplicated on the join key would skip that shuffle, hence the rebalance hint.
    """
    return df.join(lookup.hint("rebalance"), list(on), how)


def join_small_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast or sort-merge join based on measured lookup size, not Spark's estimate."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return df.join(lookup.hint("rebalance").hint("merge"), list(on), how)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a match in ``right``, using null-safe equality."""
    return _null_safe_filter_join(left, right, on, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, using null-safe equality."""
    return _null_safe_filter_join(left, right, on, "left_anti")


def fits_broadcast(
    lookup: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES
) -> bool:
    """Check whether a lookup table is within the broadcast row and byte limits.

    Size is measured on the decoded rows, since compressed file size can greatly understate it.
    """
    size_expr = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    row_count, byte_count = lookup.selectExpr("count(*)", size_expr).first()
    return row_count <= max_rows and byte_count <= max_bytes


def _null_safe_filter_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.selectExpr(*(f"{name} AS _{name}" for name in on))
    return left.join(
        right_keys, F.expr(" AND ".join(f"{name} <=> _{name}" for name in on)), how
    )
