"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from varve.sources.folders import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]
"""A function that writes a DataFrame to shared storage once and reads it back."""


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="varve-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder in shared storage that is deleted on application exit."""
    folder = _create_managed_folder(spark)
    folder.create()
    folder.remove_at_exit()
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its exact partitioning."""
    sc = rows.sparkSession.sparkContext
    root = get_shared_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage."""
    spark = rows.sparkSession
    path = ((folder or create_scratch_folder(spark)) / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame until the context exits, so long-running jobs do not leak files."""
    folder = _create_managed_folder(rows.sparkSession)
    try:
        yield materialize(rows, folder)
    finally:
        folder.remove()


@contextmanager
def temporary_tables() -> Iterator[Materializer]:
    """Yield a materializer for multi-step jobs. Its files are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


def _create_managed_folder(spark: SparkSession) -> ManagedFolder:
    return Folder.at(spark, get_shared_root(spark)).new_subfolder("varve-")
