"""Jobs spanning the five web tables, each run end to end from a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.functions.dates import ONE_DAY, days_between
from varve.plans.activity.jobs import build_users_load
from varve.plans.daily import jobs
from varve.plans.hits import IS_LATE, LATEST_DAY, read_hits
from varve.plans.metrics.jobs import build_user_metrics_load
from varve.session import map_concurrently
from varve.sources.raw import read_source
from varve.sources.tables import Warehouse


def web_tables_catch_up(
    spark: SparkSession,
    source_dir: str,
    *,
    start: date = LATEST_DAY - 2 * ONE_DAY,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Catch up the web tables to ``day``, resuming after a partial run, and return the load log."""
    hits = read_hits(spark, source_dir)
    devices = read_source(spark, source_dir, "devices")
    warehouse = Warehouse(spark, table_dir)
    jobs.catch_up(hits, devices, warehouse, start)
    jobs.catch_up(hits, devices, warehouse, day, max_loads=3)
    jobs.catch_up(hits, devices, warehouse, day)
    return warehouse.table(jobs.LOAD_LOG).read()


def web_tables_reload(
    spark: SparkSession,
    source_dir: str,
    *,
    start: date = LATEST_DAY - 6 * ONE_DAY,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Reload from ``start`` to include late-arriving hits; return daily counts before and after."""
    hits = read_hits(spark, source_dir)
    devices = read_source(spark, source_dir, "devices")
    warehouse = Warehouse(spark, table_dir)
    days = days_between(start, day)
    on_time_loads = jobs.build_daily_loads(
        hits.filter(f"NOT {IS_LATE}"), devices, warehouse
    )
    jobs.backfill(on_time_loads, start - ONE_DAY, day)

    loads = jobs.build_daily_loads(hits, devices, warehouse)
    before = jobs.summarize_loads(loads, days).toDF(
        "table_name", "day", "keys_before", "total_before"
    )
    jobs.reload(hits, devices, warehouse, start)
    after = jobs.summarize_loads(loads, days).toDF(
        "table_name", "day", "keys_after", "total_after"
    )
    return before.join(after, ["table_name", "day"]).select(
        "table_name", "day", "keys_before", "keys_after", "total_before", "total_after"
    )


def web_tables_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Reconcile daily active users between the stored date lists and hit arrays."""
    hits = read_hits(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    loads = build_users_load(hits, warehouse), build_user_metrics_load(hits, warehouse)
    map_concurrently(spark, lambda load: load.load(day), loads)
    return jobs.reconcile_users(warehouse)
