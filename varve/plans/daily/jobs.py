"""Catch-up, reload and repair jobs for the daily web tables, and their load log."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.dates import ONE_DAY, date_sql, days_between
from varve.plans.activity.jobs import (
    DateListLoad,
    build_devices_load,
    build_hosts_load,
    build_users_load,
)
from varve.plans.activity.model import USER_LISTS, USERS_CUMULATED
from varve.plans.hits import between
from varve.plans.metrics.jobs import (
    MonthlyLoad,
    build_host_activity_load,
    build_user_metrics_load,
)
from varve.plans.metrics.model import ARRAY_METRICS, USER_ARRAYS
from varve.plans.periodic import find_missing_loads
from varve.session import map_concurrently
from varve.sources.scratch import materialized
from varve.sources.tables import Table, TableSpec, Warehouse

DailyLoad = DateListLoad | MonthlyLoad

# The only hit columns that the five tables read.
LOADED_COLUMNS = ("user_id", "device_id", "host", "day")

# The total column holds active days for date lists and month-to-date hits for monthly arrays.
LOAD_LOG = TableSpec(
    name="load_log",
    schema={
        "table_name": "string",
        "load_day": "date",
        "row_count": "bigint",
        "total": "bigint",
    },
)


def build_daily_loads(
    hits: DataFrame, devices: DataFrame, warehouse: Warehouse
) -> list[DailyLoad]:
    """Build the loads for all five web tables."""
    return [
        build_users_load(hits, warehouse),
        build_user_metrics_load(hits, warehouse),
        build_devices_load(hits, devices, warehouse),
        build_hosts_load(hits, warehouse),
        build_host_activity_load(hits, warehouse),
    ]


def backfill(loads: list[DailyLoad], start_day: date, end_day: date) -> None:
    """Backfill each table through ``end_day`` in one job; snapshots begin at ``start_day``."""

    def backfill_table(load: DailyLoad) -> None:
        load.backfill(
            *((start_day, end_day) if isinstance(load, DateListLoad) else (end_day,))
        )

    map_concurrently(loads[0].table.spark, backfill_table, loads)


def reload(
    hits: DataFrame, devices: DataFrame, warehouse: Warehouse, start_day: date
) -> None:
    """Reload the five web tables from ``start_day``, sharing one scan of those days' hits."""
    loads = build_daily_loads(hits, devices, warehouse)
    days_by_table = {
        load.table: days_between(start_day, load.latest())
        for load in loads
        if _has_days_before(load, start_day)
    }
    with _shared_scan_loads(hits, devices, warehouse, days_by_table) as shared_loads:
        reload_from(shared_loads, start_day)


def reload_from(loads: list[DailyLoad], start_day: date) -> None:
    """Reload every table from a past day on, which carries corrections into all later snapshots.

    Each table changes in a single step, and a second reload gives the same rows. A run that was
    stopped is therefore completed by simply starting it again.
    """
    map_concurrently(
        loads[0].table.spark, lambda load: load.reload_from(start_day), loads
    )


def repair(loads: list[DailyLoad], late_hits: DataFrame) -> None:
    """Merge late-arriving hits into the monthly arrays and the latest date lists only."""

    def repair_table(load: DailyLoad) -> None:
        if isinstance(load, MonthlyLoad):
            load.repair(late_hits)
        elif latest_day := load.latest():
            load.repair(late_hits, latest_day)

    map_concurrently(loads[0].table.spark, repair_table, loads)


def summarize_loads(loads: list[DailyLoad], days: list[date]) -> DataFrame:
    """Return the current row count and total per table and day, using the load log schema."""
    return _build_log_entries([_get_key_totals(load, days) for load in loads])


def catch_up(
    hits: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    target_day: date,
    max_loads: int | None = None,
) -> None:
    """Load the five web tables concurrently through ``target_day`` and log every daily load.

    Each table resumes after its own last complete day, and empty tables are backfilled. If a run
    is interrupted or reaches ``max_loads``, the next run resumes where it stopped.
    """
    loads = build_daily_loads(hits, devices, warehouse)
    missing_loads = find_missing_loads(loads, target_day)[:max_loads]

    def get_missing_days(load: DailyLoad) -> list[date]:
        return [
            day
            for day, missing_load in missing_loads
            if missing_load.table is load.table
        ]

    def load_missing_days(load: DailyLoad) -> None:
        for day in get_missing_days(load):
            load.load(day)

    days_by_table = {
        load.table: get_missing_days(load) for load in loads if load.latest()
    }
    with _shared_scan_loads(hits, devices, warehouse, days_by_table) as shared_loads:
        map_concurrently(warehouse.spark, load_missing_days, shared_loads)
    _update_log(warehouse.table(LOAD_LOG), loads)


def reconcile_users(warehouse: Warehouse) -> DataFrame:
    """Reconcile daily active users between the latest date lists and the monthly hit arrays."""
    list_days = USER_LISTS.active_days(warehouse.table(USERS_CUMULATED).read_latest())
    hit_arrays = (
        warehouse.table(ARRAY_METRICS).read().filter("metric_name = 'site_hits'")
    )
    array_days = USER_ARRAYS.expand(hit_arrays).filter("value > 0")
    joined = list_days.selectExpr("*", "true AS is_listed").join(
        array_days, ["user_id", "day"], "full"
    )
    return joined.groupBy("day").agg(
        F.expr("count_if(is_listed AND value > 0) AS users_in_both"),
        F.expr("count_if(value IS NULL) AS only_in_lists"),
        F.expr("count_if(is_listed IS NULL) AS only_in_arrays"),
    )


@contextmanager
def _shared_scan_loads(
    hits: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    needs: Mapping[Table, list[date]],
) -> Iterator[list[DailyLoad]]:
    """Yield the five loads, sharing one scan of the hits for the days ``needs`` lists per table.

    Those days are materialized to shared storage until the context exits. A table with no listed
    days reads the source directly. If the source is partitioned by day, all tables read it directly
    and rely on partition pruning.
    """
    loads = build_daily_loads(hits, devices, warehouse)
    days = [day for table_days in needs.values() for day in table_days]
    if len(days) < 2 or "event_date" in hits.columns:
        yield loads
        return
    with materialized(
        between(hits, min(days), max(days)).select(*LOADED_COLUMNS)
    ) as staged_hits:
        load_pairs = zip(loads, build_daily_loads(staged_hits, devices, warehouse))
        yield [
            staged_load if needs.get(load.table) else load
            for load, staged_load in load_pairs
        ]


def _has_days_before(load: DailyLoad, day: date) -> bool:
    """Return whether a reload can build on stored days; if not, date lists need a full scan."""
    if isinstance(load, MonthlyLoad):
        return load.latest() is not None
    return any(partition_day < day for partition_day in load.table.partitions())


def _update_log(log_table: Table, loads: list[DailyLoad]) -> None:
    """Log every unlogged daily load, so an interruption before this step loses no entries."""
    watermarks = log_table.notes()
    totals, new_watermarks = [], {}
    for load in loads:
        table_name = load.table.spec.name
        if days := _get_unlogged_days(load, watermarks.get(table_name)):
            totals.append(_get_key_totals(load, days))
            new_watermarks[table_name] = str(days[-1])
    if totals:
        log_table.append(_build_log_entries(totals), new_watermarks)


def _get_unlogged_days(load: DailyLoad, logged_through: str | None) -> list[date]:
    if (latest_day := load.latest()) is None:
        return []
    watermark = max(str(load.backfilled_through()), logged_through or "")
    return days_between(date.fromisoformat(watermark) + ONE_DAY, latest_day)


def _get_key_totals(load: DailyLoad, days: list[date]) -> DataFrame:
    # Add a null-total row per day so that loads that wrote no rows still get a log entry.
    date_spine = load.table.spark.sql(
        f"SELECT explode(array({', '.join(map(date_sql, days))})) AS load_day, NULL AS total"
    )
    return (
        load.totals(days)
        .union(date_spine)
        .withColumn("table_name", F.lit(load.table.spec.name))
    )


def _build_log_entries(totals: list[DataFrame]) -> DataFrame:
    """Roll up the per-key totals of multiple tables by table and day in a single aggregation."""
    return (
        reduce(DataFrame.union, totals)
        .groupBy("table_name", "load_day")
        .agg(
            F.expr("count(total) AS row_count"),
            F.expr("coalesce(sum(total), 0) AS total"),
        )
    )
