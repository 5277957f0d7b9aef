"""Source audits, each run end to end from a source directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from varve.operators.profiles import heavy_hitters
from varve.plans.hits import read_hits
from varve.plans.quality import model
from varve.sources.raw import read_source


def source_period_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source's period range for load planning."""
    return model.compute_period_bounds(partial(read_source, spark, source_dir))


def orphan_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orphan foreign keys, whose rows the jobs would drop or leave without a name."""
    return model.broken_links(partial(read_source, spark, source_dir))


def late_hits_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the hits and users per day that a midnight load misses due to late arrivals."""
    return model.count_late_arrivals(read_hits(spark, source_dir))


def heavy_hitter_keys(
    spark: SparkSession, source_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the users, devices and hosts that account for at least ``share`` of all hits."""
    events_df = read_source(spark, source_dir, "web_events")
    heavy_hitters_df = heavy_hitters(events_df, ["user_id", "device_id", "host"], share)
    return heavy_hitters_df.withColumnRenamed("row_count", "approx_hits")
