"""Distributed prefix sums that do not require a table or group to fit in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from varve.sources.scratch import Materializer, materialize


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    within: Sequence[str] = (),
    store: Materializer = materialize,
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``sums``, grouped by ``within``.

    Rows are range-partitioned, which splits large groups across tasks. Each partition is summed
    independently and offset by the totals of the preceding partitions. The partitioned rows are
    materialized because Spark would sample different range boundaries on recomputation.
    """
    partitioned = df.repartitionByRange(*within, *order_by)
    ranges = store(partitioned.withColumn("_range", F.spark_partition_id()))
    join_key = F.struct("_range", *within).alias("_segment")

    totals = ranges.groupBy("_range", *within).agg(
        *(F.sum(v).alias(n) for n, v in sums.items())
    )
    prior_ranges = _preceding_rows_window(within, ["_range"])
    offset = F.struct(*(F.sum(name).over(prior_ranges).alias(name) for name in sums))
    has_prior_range = F.count("*").over(prior_ranges) > 0
    # Only one group can cross each partition boundary, so at most one row per range is broadcast.
    offsets = totals.select(
        join_key, F.when(has_prior_range, offset).alias("_shift")
    ).dropna()

    prior_rows = _preceding_rows_window(["_range", *within], order_by)
    prefix_sums = {
        name: F.zeroifnull(F.sum(value).over(prior_rows))
        + F.zeroifnull(F.col(f"_shift.{name}"))
        for name, value in sums.items()
    }
    with_offsets = ranges.select("*", join_key).join(
        F.broadcast(offsets), "_segment", "left"
    )
    return with_offsets.withColumns(prefix_sums).drop("_range", "_segment", "_shift")


def _preceding_rows_window(
    within: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
