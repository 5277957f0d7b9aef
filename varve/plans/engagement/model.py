"""Sketch tables and engagement metrics that cannot be derived from user date lists alone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.bitmaps import SPANS
from varve.functions.dates import date_sql
from varve.operators.components import connected_components
from varve.operators.joins import join_lookup
from varve.operators.profiles import count_quantiles
from varve.operators.sketches import daily_sketches
from varve.plans.activity.model import DEVICE_LISTS, device_lists, with_browsers
from varve.plans.hits import normalize_keys, filter_through_day
from varve.plans.metrics.model import user_days
from varve.sources.scratch import materialize
from varve.sources.tables import TableSpec

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_sketch_spec(name: str, key: str) -> TableSpec:
    schema = {
        key: "string",
        "day": "date",
        "events": "bigint",
        "sketch": "binary",
        "month": "date",
    }
    return TableSpec(name, schema, key=(key, "day"), partition_by="month")


HOST_SKETCHES = _build_sketch_spec("host_visitor_sketches", "host")
BROWSER_SKETCHES = _build_sketch_spec("browser_user_sketches", "browser_type")


def build_host_sketches(hits: DataFrame) -> DataFrame:
    """Build a distinct-user sketch per host and day; ``events`` counts hits."""
    return daily_sketches(normalize_keys(hits, "host", "user_id"), ["host"], "user_id")


def build_browser_sketches(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Build a distinct-user sketch per browser and day; ``events`` counts user-device pairs."""
    date_lists = device_lists(hits, devices)
    days = date_lists.selectExpr(
        "browser_type", "user_id", f"explode({DEVICE_LISTS.dates}) AS day"
    )
    return daily_sketches(days, ["browser_type"], "user_id")


def count_browser_audience(
    hits: DataFrame, devices: DataFrame, as_of: date
) -> DataFrame:
    """Count known users, known devices and daily, weekly and monthly active users per browser."""
    user_devices = (
        normalize_keys(filter_through_day(hits, as_of), "user_id", "device_id")
        .groupBy("user_id", "device_id")
        .agg(F.expr(f"datediff({date_sql(as_of)}, max(day)) AS age"))
    )
    # Deduplicate to one row per (browser, user) and (browser, device) to avoid distinct counts.
    distinct_ids = (
        with_browsers(user_devices, devices)
        .unpivot(["browser_type", "age"], ["user_id", "device_id"], "kind", "id")
        .groupBy("browser_type", "kind", "id")
        .agg(F.expr("min(age) AS age"))
    )
    count_exprs = [
        "count_if(kind = 'user_id') AS known_users",
        "count_if(kind = 'device_id') AS known_devices",
        *(
            f"count_if(kind = 'user_id' AND age < {days}) AS {span}_users"
            for span, days in SPANS.items()
        ),
    ]
    return distinct_ids.groupBy("browser_type").agg(*map(F.expr, count_exprs))


def compute_daily_hit_quantiles(hits: DataFrame) -> DataFrame:
    """Compute monthly quantiles of hits per user per active day."""
    daily_hits = user_days(hits).selectExpr(
        "trunc(day, 'month') AS month_start", "value"
    )
    quantiles = count_quantiles(daily_hits, ["month_start"], "value", QUANTILES)
    return quantiles.withColumnsRenamed(
        {"value_count": "user_days", "max_value": "max_hits"}
    )


def resolve_identity_groups(events: DataFrame) -> DataFrame:
    """Group users into connected components by shared device, with user and device counts."""
    user_events = events.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "device_id"
    )
    user_devices = materialize(user_events.distinct())
    components = materialize(connected_components(user_devices, "user_id", "device_id"))

    # All users of a device are in the same group, so count it once, under the minimum user_id.
    by_device = user_devices.filter("device_id IS NOT NULL").groupBy("device_id")
    device_counts = (
        by_device.agg(F.expr("min(user_id) AS user_id")).groupBy("user_id").count()
    )
    group_sizes = (
        components.join(device_counts, "user_id", "left")
        .groupBy("group_id")
        .agg(
            F.expr("count(*) AS group_users"),
            F.expr("nvl(sum(count), 0) AS group_devices"),
        )
    )
    return join_lookup(components, group_sizes, ["group_id"]).selectExpr(
        "string(user_id) AS user_id",
        "string(group_id) AS group_id",
        "group_users",
        "group_devices",
    )
