"""Measure how the sort order within files affects their size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from varve.session import map_concurrently
from varve.sources.folders import Folder, list_data_files
from varve.sources.scratch import checkpoint


def compare_sort_layouts(
    df: DataFrame,
    layouts: Sequence[Sequence[str]],
    folder: Folder,
    agg_exprs: Sequence[str] = (),
) -> DataFrame:
    """Write one Parquet copy per sort order to an empty folder and report each size in ``bytes``.

    All copies come from the same checkpointed partitions, so their files hold the same rows and
    differ only in row order. Each copy is read back to compute ``row_count`` and the SQL
    aggregates in ``agg_exprs``, so that data loss can be ruled out as the cause of a smaller size.
    """
    spark = df.sparkSession
    checkpointed_df = checkpoint(df.hint("rebalance"))

    def write_and_measure(sort_columns: Sequence[str]) -> tuple[DataFrame, int]:
        path = (folder / "-".join(sort_columns)).path
        checkpointed_df.sortWithinPartitions(*sort_columns).write.parquet(path)
        written_df = spark.read.schema(checkpointed_df.schema).parquet(path)
        size_bytes = list_data_files(spark, path).selectExpr("sum(length)").first()[0]
        metric_exprs = [
            f"'{','.join(sort_columns)}' AS layout",
            "count(*) AS row_count",
            *agg_exprs,
        ]
        return (
            written_df.selectExpr(*metric_exprs, f"{size_bytes}L AS bytes"),
            size_bytes,
        )

    reports, sizes = zip(*map_concurrently(spark, write_and_measure, layouts))
    return reduce(DataFrame.union, reports).selectExpr(
        "*", f"bytes = {min(sizes)} AS is_smallest"
    )
