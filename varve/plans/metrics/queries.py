"""Monthly array jobs and reports, each run end to end from a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.functions.dates import ONE_DAY, month_of
from varve.operators.audits import count_by_array_length
from varve.plans.hits import (
    IS_LATE,
    LATEST_DAY,
    deduplicate_hits,
    read_hits,
    filter_through_day,
)
from varve.plans.metrics import jobs, model
from varve.sources.tables import Warehouse


def array_metrics_daily_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill user hit arrays through the previous day, upsert ``day``, and return its month."""
    loader = jobs.build_user_metrics_load(
        read_hits(spark, source_dir), Warehouse(spark, table_dir)
    )
    return _upsert_and_read(loader, day)


def host_activity_daily_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill host arrays through the previous day, upsert ``day``, and return its month."""
    loader = jobs.build_host_activity_load(
        read_hits(spark, source_dir), Warehouse(spark, table_dir)
    )
    return _upsert_and_read(loader, day)


def array_metrics_backfill(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Backfill every user's monthly arrays of hits and hosts visited in one job."""
    hits = read_hits(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    return _backfill_and_read(
        jobs.build_user_metrics_load(hits, warehouse, list(model.USER_METRICS))
    )


def host_activity_backfill(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Backfill every host's monthly arrays of hits and unique visitors in one job."""
    hits = read_hits(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    return _backfill_and_read(jobs.build_host_activity_load(hits, warehouse))


def array_metrics_month_reload(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill user hit arrays, reload ``day``'s month with deduplicated hits, and return all."""
    hits = read_hits(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    jobs.build_user_metrics_load(hits, warehouse).backfill()
    jobs.build_user_metrics_load(deduplicate_hits(hits), warehouse).reload_month(day)
    return warehouse.table(model.ARRAY_METRICS).read()


def late_hits_reduced_repair(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill host arrays without the late hits, repair them, and return the repaired rows."""
    hits = filter_through_day(read_hits(spark, source_dir), day)
    warehouse = Warehouse(spark, table_dir)
    jobs.build_host_activity_load(hits.filter(f"NOT {IS_LATE}"), warehouse).backfill(
        day
    )
    jobs.build_host_activity_load(hits, warehouse).repair(hits.filter(IS_LATE))
    return jobs.read_repaired_host_rows(hits.filter(IS_LATE), warehouse)


def metric_daily_totals(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Backfill user hit arrays and aggregate them into daily totals."""
    loader = jobs.build_user_metrics_load(
        read_hits(spark, source_dir), Warehouse(spark, table_dir)
    )
    return model.compute_daily_totals(_backfill_and_read(loader))


def metric_array_length_audit(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Backfill user hit arrays and count them by month and length; expect one length per month."""
    loader = jobs.build_user_metrics_load(
        read_hits(spark, source_dir), Warehouse(spark, table_dir)
    )
    return count_by_array_length(
        _backfill_and_read(loader), ["month_start"], "metric_array"
    )


def host_month_summary(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Backfill host arrays and report totals, active days, peak and growth per host and month."""
    return model.summarize_host_months(
        host_activity_backfill(spark, source_dir, table_dir=table_dir)
    )


def host_rolling_hits(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Backfill host arrays and explode them to a daily series with rolling 7-day totals."""
    return model.build_host_series(
        host_activity_backfill(spark, source_dir, table_dir=table_dir)
    )


def _backfill_and_read(arrays: jobs.MonthlyLoad) -> DataFrame:
    arrays.backfill()
    return arrays.table.read()


def _upsert_and_read(arrays: jobs.MonthlyLoad, day: date) -> DataFrame:
    arrays.backfill(day - ONE_DAY)
    arrays.load(day)
    return arrays.table.read([month_of(day)])
