"""Bucketed Parquet folders for shuffle-free joins and aggregations on the bucket columns.

Spark supports bucketing only through its catalog, so reads and writes temporarily register the
folder as an external table. Dropping that table leaves the files intact. No metastore is needed.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.operators.conform import Schema, to_ddl
from varve.sources.folders import Folder, list_data_files

# Below this size a shuffle is cheaper than the many small files of a bucketed table.
BUCKETING_THRESHOLD_BYTES = 2**30
TARGET_BUCKET_BYTES = 64 * 2**20
MAX_BUCKETS = 2**16

# Spark cannot split a bucket across read tasks. Prefer a shuffle if a bucket exceeds
# MAX_BUCKET_BYTES, or exceeds both the target size and MAX_BUCKET_SKEW times the mean.
MAX_BUCKET_BYTES = 2**30
MAX_BUCKET_SKEW = 4


def buckets_for(size: int) -> int | None:
    """Return the bucket count for ``size`` bytes, or None below the bucketing threshold.

    The count is a power of two so that it rarely changes.
    """
    if size < BUCKETING_THRESHOLD_BYTES:
        return None
    return min(2 ** (size // TARGET_BUCKET_BYTES).bit_length(), MAX_BUCKETS)


def compute_bucket_id(columns: Sequence[str], buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row."""
    return F.pmod(F.hash(*columns), F.lit(buckets))


def repartition_by_bucket(
    rows: DataFrame, columns: Sequence[str], buckets: int
) -> DataFrame:
    """Repartition by bucket ID for writing. Large buckets are split across tasks."""
    with_bucket_df = rows.withColumn("_bucket", compute_bucket_id(columns, buckets))
    return with_bucket_df.hint("rebalance", "_bucket").drop("_bucket")


def write_buckets(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    buckets: int,
    partition_by: list[str],
) -> None:
    """Write sorted buckets to a new folder. Each task writes one file per bucket it holds."""
    writer = rows.write.bucketBy(buckets, *columns).sortBy(*columns)
    with _temp_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", partitionBy=partition_by, path=path)


def read_buckets(
    spark: SparkSession,
    folder: Folder,
    schema: Schema,
    columns: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read a folder as a bucketed table."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(schema)}) USING parquet "
            f"CLUSTERED BY ({', '.join(columns)}) INTO {buckets} BUCKETS {_location_clause(folder)}"
        )
        return spark.table(table_name)


@contextmanager
def buckets_of_folders(
    spark: SparkSession,
    folders: Sequence[Folder],
    schema: Schema,
    columns: Sequence[str],
    buckets: int,
) -> Iterator[DataFrame]:
    """Read identically bucketed folders as one table, valid only within the context.

    The ``folder`` partition column holds each folder's zero-based index.
    """
    partition_specs = (
        f"PARTITION (folder = {i}) {_location_clause(folder)}"
        for i, folder in enumerate(folders)
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(schema)}) USING parquet PARTITIONED BY (folder int) "
            f"CLUSTERED BY ({', '.join(columns)}) INTO {buckets} BUCKETS {_location_clause(folders[0])}"
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        yield spark.table(table_name)


def buckets_fit_tasks(spark: SparkSession, folder: Folder, buckets: int) -> bool:
    """Return whether every bucket in a folder is small enough for a single task to read."""
    if folder.size() <= min(TARGET_BUCKET_BYTES, MAX_BUCKET_BYTES):
        return True
    bucket_id = F.regexp_extract("path", r"_([0-9]+)\.[^/]*$", 1)
    sizes_df = (
        list_data_files(spark, folder.path)
        .groupBy(bucket_id)
        .agg(F.expr("sum(length) AS bytes"))
    )
    max_bytes, mean_bytes = sizes_df.selectExpr(
        "max(bytes)", f"sum(bytes) / {buckets}"
    ).first()
    return max_bytes <= min(
        max(TARGET_BUCKET_BYTES, MAX_BUCKET_SKEW * mean_bytes), MAX_BUCKET_BYTES
    )


def _location_clause(folder: Folder) -> str:
    escaped_path = folder.path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_path}'"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"varve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
