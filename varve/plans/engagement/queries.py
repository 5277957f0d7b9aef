"""Engagement reports, each run end to end from a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.functions.bitmaps import SPANS
from varve.operators.engagement import (
    cohort_retention,
    growth_accounting,
    rolling_active_counts,
)
from varve.operators.sketches import monthly_estimates, rolling_estimates
from varve.plans.activity.model import USER_LISTS, user_lists
from varve.plans.engagement import model
from varve.plans.hits import LATEST_DAY, read_hits
from varve.sources.raw import read_source
from varve.sources.tables import Warehouse


def daily_active_user_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day."""
    return rolling_active_counts(user_lists(read_hits(spark, source_dir)), USER_LISTS)


def user_growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users for each day."""
    return growth_accounting(user_lists(read_hits(spark, source_dir)), USER_LISTS)


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute day-N retention for user cohorts defined by first active day."""
    return cohort_retention(user_lists(read_hits(spark, source_dir)), USER_LISTS)


def user_activity_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse each user's active days into intervals of consecutive days."""
    return USER_LISTS.spells(user_lists(read_hits(spark, source_dir)))


def browser_active_users(
    spark: SparkSession, source_dir: str, *, day: date = LATEST_DAY
) -> DataFrame:
    """Count daily, weekly and monthly active users per browser as of ``day``."""
    devices = read_source(spark, source_dir, "devices")
    return model.count_browser_audience(read_hits(spark, source_dir), devices, day)


def daily_hits_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly median, 90th and 99th percentiles of hits per user per active day."""
    return model.compute_daily_hit_quantiles(read_hits(spark, source_dir))


def user_device_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group users transitively linked by shared devices, to count visitors rather than accounts."""
    return model.resolve_identity_groups(read_source(spark, source_dir, "web_events"))


def host_visitors_approx(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Write visitor sketches per host and day, then estimate monthly visitors from them alone."""
    sketch_table = Warehouse(spark, table_dir).table(model.HOST_SKETCHES)
    sketch_table.replace(model.build_host_sketches(read_hits(spark, source_dir)))
    estimates = monthly_estimates(sketch_table.read(), ["host"])
    return estimates.withColumnsRenamed(
        {"events": "hits", "estimate": "approx_visitors"}
    )


def active_users_approx(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Write user sketches per browser and day, then estimate weekly and monthly active users."""
    hits = read_hits(spark, source_dir)
    devices = read_source(spark, source_dir, "devices")
    sketch_table = Warehouse(spark, table_dir).table(model.BROWSER_SKETCHES)
    sketch_table.replace(model.build_browser_sketches(hits, devices))
    spans = {f"approx_{span}_users": SPANS[span] for span in ("weekly", "monthly")}
    return rolling_estimates(sketch_table.read(), ["browser_type"], spans)
