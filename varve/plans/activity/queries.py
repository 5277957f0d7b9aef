"""Date-list jobs and reports, each run end to end from a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.functions.dates import ONE_DAY, month_of
from varve.plans.activity import jobs, model
from varve.plans.hits import IS_LATE, LATEST_DAY, read_hits, filter_through_day
from varve.sources.raw import read_source
from varve.sources.tables import Warehouse


def user_activity_flags(
    spark: SparkSession, source_dir: str, *, day: date = LATEST_DAY
) -> DataFrame:
    """Return each user's daily, weekly and month-to-date activity flags as of ``day``."""
    return model.user_flags(
        read_hits(spark, source_dir), as_of=day, since=month_of(day)
    )


def users_cumulated_daily_load(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Seed the previous day's user date lists, then load and return the snapshot for ``day``."""
    loader = jobs.build_users_load(
        read_hits(spark, source_dir), Warehouse(spark, table_dir)
    )
    return _load_on_day_before(loader, day)


def hosts_cumulated_daily_load(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Seed the previous day's host date lists, then load and return the snapshot for ``day``."""
    loader = jobs.build_hosts_load(
        read_hits(spark, source_dir), Warehouse(spark, table_dir)
    )
    return _load_on_day_before(loader, day)


def user_devices_daily_load(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Seed the previous day's device date lists, then load and return the snapshot for ``day``."""
    return _load_on_day_before(
        _build_devices_load(Warehouse(spark, table_dir), source_dir), day
    )


def user_devices_next_day(
    spark: SparkSession,
    source_dir: str,
    *,
    start: date = LATEST_DAY - 2 * ONE_DAY,
    runs: int = 2,
    table_dir: str | None = None,
) -> DataFrame:
    """Seed the device table at ``start``, run incremental loads and return the new snapshots.

    No snapshots are added if the starting snapshot is empty.
    """
    loader = _build_devices_load(Warehouse(spark, table_dir), source_dir)
    loader.rebuild(start)
    loaded_days = [loader.load_next() for _ in range(runs)]
    return loader.table.read(day for day in loaded_days if day is not None)


def users_cumulated_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill the user date lists from the start of the month through ``day`` in one job."""
    loader = jobs.build_users_load(
        read_hits(spark, source_dir), Warehouse(spark, table_dir)
    )
    loader.backfill(month_of(day), day)
    return loader.table.read()


def user_devices_backfill(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Rebuild the device date lists as of the log's last day, as a baseline for daily loads."""
    loader = _build_devices_load(Warehouse(spark, table_dir), source_dir)
    loader.rebuild()
    return loader.table.read_latest()


def late_hits_datelist_repair(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Build the user date lists from on-time hits, then merge in the late-arriving hits."""
    hits = read_hits(spark, source_dir)
    loader = jobs.build_users_load(
        hits.filter(f"NOT {IS_LATE}"), Warehouse(spark, table_dir)
    )
    loader.rebuild(day)
    return loader.repair(hits.filter(IS_LATE), day)


def device_datelist_int(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Encode the latest stored device date lists as 32-day bitmaps with activity flags."""
    warehouse = Warehouse(spark, table_dir)
    _build_devices_load(warehouse, source_dir).rebuild(day)
    return model.device_bitmaps(
        warehouse.table(model.USER_DEVICES_CUMULATED).read_latest()
    )


def host_datelist_int(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Encode the stored host date lists as 32-day bitmaps to identify inactive hosts."""
    loader = jobs.build_hosts_load(
        read_hits(spark, source_dir), Warehouse(spark, table_dir)
    )
    loader.rebuild(day)
    return model.host_bitmaps(loader.table.read([day]))


def user_browser_activity_map(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None,
) -> DataFrame:
    """Write each user's map of browser to active dates and return its entries."""
    warehouse = Warehouse(spark, table_dir)
    hits = filter_through_day(read_hits(spark, source_dir), day)
    date_lists = model.device_lists(hits, read_source(spark, source_dir, "devices"))
    jobs.load_browser_maps(date_lists, warehouse, day)
    return model.browser_entries(warehouse.table(model.USER_BROWSERS).read([day]))


def host_activity_calendar(
    spark: SparkSession, source_dir: str, *, day: date = LATEST_DAY
) -> DataFrame:
    """Return one row per host and day for the month to date, including inactive days."""
    date_lists = model.host_lists(filter_through_day(read_hits(spark, source_dir), day))
    return model.HOST_LISTS.calendar(date_lists, month_of(day), day)


def _build_devices_load(warehouse: Warehouse, source_dir: str) -> jobs.DateListLoad:
    hits = read_hits(warehouse.spark, source_dir)
    return jobs.build_devices_load(
        hits, read_source(warehouse.spark, source_dir, "devices"), warehouse
    )


def _load_on_day_before(loader: jobs.DateListLoad, day: date) -> DataFrame:
    loader.rebuild(day - ONE_DAY)
    loader.load(day)
    return loader.table.read([day])
