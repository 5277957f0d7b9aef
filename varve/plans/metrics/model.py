"""Monthly array table specs, the daily aggregations that feed them, and derived reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.audits import uneven_arrays
from varve.operators.reduced import MonthlyArrays
from varve.plans.hits import normalize_keys, filter_visits
from varve.sources.tables import TableSpec

# The aggregate expression for each user metric, evaluated over hits grouped by user and day.
USER_METRICS = {"site_hits": "count(*)", "hosts_visited": "count(DISTINCT host)"}

USER_ARRAYS = MonthlyArrays(
    ("user_id", "metric_name"), "month_start", {"metric_array": "value"}
)
HOST_ARRAYS = MonthlyArrays(
    ("host",), "month", {"hit_array": "hits", "unique_visitors": "visitors"}
)

ARRAY_METRICS = TableSpec(
    name="array_metrics",
    schema={
        "user_id": "string",
        "month_start": "date",
        "metric_name": "string",
        "metric_array": "array<bigint>",
    },
    key=("user_id", "month_start", "metric_name"),
    partition_by="month_start",
    bucket_by=USER_ARRAYS.key,
    shard_by=USER_ARRAYS.key,
    audits={
        "array length": partial(
            uneven_arrays,
            group=["month_start", "metric_name"],
            arrays=USER_ARRAYS.arrays,
        )
    },
    combine=USER_ARRAYS.combine,
)

HOST_ACTIVITY = TableSpec(
    name="host_activity_reduced",
    schema={
        "host": "string",
        "month": "date",
        "hit_array": "array<bigint>",
        "unique_visitors": "array<bigint>",
    },
    key=("host", "month"),
    partition_by="month",
    bucket_by=HOST_ARRAYS.key,
    shard_by=HOST_ARRAYS.key,
    audits={
        "array length": partial(
            uneven_arrays, group=["month"], arrays=HOST_ARRAYS.arrays
        )
    },
    combine=HOST_ARRAYS.combine,
)


def user_days(hits: DataFrame, metrics: Sequence[str] = ("site_hits",)) -> DataFrame:
    """Compute the ``value`` of each metric per user and day, in long format."""
    agg_exprs = (F.expr(f"{USER_METRICS[name]} AS {name}") for name in metrics)
    wide = normalize_keys(hits, "user_id").groupBy("user_id", "day").agg(*agg_exprs)
    return wide.unpivot(["user_id", "day"], list(metrics), "metric_name", "value")


def host_days(hits: DataFrame) -> DataFrame:
    """Count ``hits`` and exact distinct ``visitors`` per host and day, excluding anonymous hits.

    Spark first groups by host, day and user, which distributes a skewed host across all tasks.
    """
    return (
        filter_visits(hits)
        .groupBy("host", "day")
        .agg(F.expr("count(*) AS hits"), F.expr("count(DISTINCT user_id) AS visitors"))
    )


def compute_daily_totals(user_arrays: DataFrame) -> DataFrame:
    """Sum user arrays element-wise per metric and month before exploding them to daily rows."""
    return USER_ARRAYS.expand(USER_ARRAYS.total(user_arrays, ["metric_name"]))


def summarize_host_months(host_arrays: DataFrame) -> DataFrame:
    """Compute totals, active days, peak and month-over-month growth per host and month."""
    window = "OVER (PARTITION BY host ORDER BY month)"
    is_consecutive = f"lag(month) {window} = add_months(month, -1)"
    peak_position = "int(array_position(hit_array, array_max(hit_array)))"
    return (
        host_arrays.selectExpr(
            "host",
            "month",
            "aggregate(hit_array, 0L, (total, slot) -> total + slot) AS hits",
            "size(array_remove(hit_array, 0L)) AS active_days",
            f"date_add(month, {peak_position} - 1) AS peak_day",
            "array_max(hit_array) AS peak_hits",
            "aggregate(unique_visitors, 0L, (total, slot) -> total + slot) AS visitor_days",
        )
        .selectExpr(
            "*", f"if({is_consecutive}, lag(hits) {window}, 0) AS previous_hits"
        )
        .selectExpr("*", "try_divide(hits, previous_hits) AS growth")
    )


def build_host_series(host_arrays: DataFrame) -> DataFrame:
    """Explode host arrays to daily rows, with rolling 7-day totals across month boundaries."""
    # Repartition before exploding to shuffle about a thirtieth as many rows.
    daily_counts = HOST_ARRAYS.expand(host_arrays.repartition("host"))
    return daily_counts.selectExpr(
        "host",
        "day",
        "hits",
        "visitors AS unique_visitors",
        "sum(hits) OVER (PARTITION BY host ORDER BY unix_date(day) RANGE 6 PRECEDING) AS hits_7d",
    )
