"""Date-list table definitions, transformations from hits, and derived activity metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions import bitmaps
from varve.functions.dates import date_sql
from varve.operators.datelists import DateLists
from varve.plans.hits import normalize_keys, filter_through_day
from varve.sources.tables import TableSpec

USER_LISTS = DateLists(("user_id",), "dates_active")
DEVICE_LISTS = DateLists(
    ("user_id", "device_id", "browser_type"), "device_activity_datelist"
)
HOST_LISTS = DateLists(("host",), "host_activity_datelist")


def _snapshot_table_spec(name: str, list_spec: DateLists) -> TableSpec:
    return TableSpec(
        name=name,
        schema={
            **dict.fromkeys(list_spec.key, "string"),
            list_spec.dates: "array<date>",
            "date": "date",
        },
        key=(*list_spec.key, "date"),
        partition_by="date",
        bucket_by=list_spec.key,
    )


USERS_CUMULATED = _snapshot_table_spec("users_cumulated", USER_LISTS)
USER_DEVICES_CUMULATED = _snapshot_table_spec("user_devices_cumulated", DEVICE_LISTS)
HOSTS_CUMULATED = _snapshot_table_spec("hosts_cumulated", HOST_LISTS)

USER_BROWSERS = TableSpec(
    name="user_browser_activity",
    schema={
        "user_id": "string",
        "browser_activity": "map<string,array<date>>",
        "date": "date",
    },
    key=("user_id", "date"),
    partition_by="date",
)


def with_browsers(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Join each row to the distinct browsers of its device, dropping unmatched rows."""
    device_browsers = normalize_keys(devices, "device_id", "browser_type").distinct()
    return df.join(device_browsers, "device_id")


def user_lists(hits: DataFrame) -> DataFrame:
    """Aggregate hits into a list of active dates per user."""
    return USER_LISTS.collect(normalize_keys(hits, "user_id"))


def host_lists(hits: DataFrame) -> DataFrame:
    """Aggregate hits, including anonymous ones, into a list of active dates per host."""
    return HOST_LISTS.collect(normalize_keys(hits, "host"))


def device_lists(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Build date lists per user, device and browser, aggregating before the lookup join."""
    list_spec = DateLists(("user_id", "device_id"), DEVICE_LISTS.dates)
    return with_browsers(
        list_spec.collect(normalize_keys(hits, *list_spec.key)), devices
    )


def browser_maps(date_lists: DataFrame) -> DataFrame:
    """Merge each user's device date lists into one map of browser to active dates."""
    exploded = date_lists.selectExpr(
        "user_id", "browser_type", f"explode({DEVICE_LISTS.dates}) AS day"
    )
    browser_lists = DateLists(("user_id", "browser_type"), "dates").collect(exploded)
    entries_expr = "sort_array(collect_list(struct(browser_type, dates)))"
    return browser_lists.groupBy("user_id").agg(
        F.expr(f"map_from_entries({entries_expr}) AS browser_activity")
    )


def browser_entries(df: DataFrame) -> DataFrame:
    """Convert each ``browser_activity`` map to an array of entries sorted by browser."""
    entries_expr = "sort_array(map_entries(browser_activity))"
    cast_expr = f"CAST({entries_expr} AS array<struct<browser_type: string, dates: array<date>>>)"
    return df.withColumn("browser_activity", F.expr(cast_expr))


def device_bitmaps(snapshot: DataFrame) -> DataFrame:
    """Encode device date lists as bitmaps as of the snapshot date, with monthly and weekly flags."""
    bits = bitmaps.dates_to_bits(DEVICE_LISTS.dates, as_of="`date`")
    return flag_devices(snapshot.withColumn("datelist_int", bits))


def flag_devices(bitmap_df: DataFrame) -> DataFrame:
    """Add a bit string and monthly and weekly flags derived from each device's ``datelist_int``."""
    return _with_flags(
        bitmap_df.selectExpr(*DEVICE_LISTS.key, "datelist_int"), ["monthly", "weekly"]
    )


def host_bitmaps(snapshot: DataFrame) -> DataFrame:
    """Encode host date lists as bitmaps as of the snapshot date, with active day counts and flags."""
    bitmap_df = snapshot.withColumn(
        "datelist_int", bitmaps.dates_to_bits(HOST_LISTS.dates, "`date`")
    )
    active_days = bitmaps.active_days("datelist_int").alias("active_days")
    return _with_flags(
        bitmap_df.select("host", "datelist_int", active_days),
        ["monthly", "weekly", "daily"],
    )


def activity_bits(
    hits: DataFrame, key: Sequence[str], as_of: date, days: int = bitmaps.BITMAP_DAYS
) -> DataFrame:
    """Compute ``datelist_int`` over the last ``days`` days for every key seen by ``as_of``.

    The bitmap is aggregated directly from hits, without building date lists.
    """
    bits = F.bit_or(bitmaps.day_bit("day", date_sql(as_of), days)).alias("datelist_int")
    return normalize_keys(filter_through_day(hits, as_of), *key).groupBy(*key).agg(bits)


def user_flags(hits: DataFrame, as_of: date, since: date) -> DataFrame:
    """Compute monthly, weekly and daily flags for all known users from hits on or after ``since``."""
    bitmap_df = activity_bits(hits, ["user_id"], as_of, days=(as_of - since).days + 1)
    return _with_flags(bitmap_df, ["monthly", "weekly", "daily"]).drop("datelist_int")


def snapshot_flags(snapshot: DataFrame, days: int) -> DataFrame:
    """Compute the same flags as ``user_flags`` from the last ``days`` days of a user snapshot."""
    bits = bitmaps.dates_to_bits(USER_LISTS.dates, "`date`", days).alias("datelist_int")
    flagged = _with_flags(
        snapshot.select("user_id", bits), ["monthly", "weekly", "daily"]
    )
    return flagged.drop("datelist_int")


def _with_flags(bitmap_df: DataFrame, windows: Sequence[str]) -> DataFrame:
    flags = {
        f"dim_is_{window}_active": bitmaps.is_active("datelist_int", window)
        for window in windows
    }
    return bitmap_df.withColumns(
        {"activity_bitmap": bitmaps.to_bit_string("datelist_int"), **flags}
    )
