"""Exact daily engagement metrics computed from date lists.

Each metric first aggregates users into daily counts, so later steps scale with the number of days
rather than the number of users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.bitmaps import SPANS
from varve.operators.datelists import DateLists


def rolling_active_counts(lists: DataFrame, spec: DateLists) -> DataFrame:
    """Count daily, weekly and monthly active users for each day with activity.

    Each active day counts its user in every rolling window that contains it, except those already
    covered by the user's previous active day. Only the gap between the two days is needed.
    """
    max_span = max(SPANS.values())
    gaps = (
        spec.active_days(lists)
        .groupBy(
            "day", F.expr(f"least(datediff(day, previous_day), {max_span}) AS gap")
        )
        .agg(F.expr("count(*) AS users"))
    )
    count_exprs = (
        f"sum(if(ahead < {days} AND ahead + gap >= {days}, users, 0)) AS {span}_users"
        for span, days in SPANS.items()
    )
    return (
        gaps.selectExpr("*", f"explode(sequence(0, {max_span - 1})) AS ahead")
        .groupBy(F.expr("date_add(day, ahead) AS day"))
        .agg(*map(F.expr, count_exprs))
        .filter("daily_users > 0")
    )


def growth_accounting(lists: DataFrame, spec: DateLists) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users for each day with activity."""
    count_exprs = [
        "count(*) AS active",
        "count_if(previous_day IS NULL) AS new_users",
        "count_if(datediff(day, previous_day) = 1) AS retained",
    ]
    daily_counts = spec.active_days(lists).groupBy("day").agg(*map(F.expr, count_exprs))
    # Unpartitioned windows are safe here because there is only one row per day.
    by_day = "ORDER BY unix_date(day) RANGE BETWEEN"
    return daily_counts.selectExpr(
        "*",
        f"coalesce(sum(active) OVER ({by_day} 1 PRECEDING AND 1 PRECEDING), 0) AS yesterday",
        f"sum(new_users) OVER ({by_day} UNBOUNDED PRECEDING AND CURRENT ROW) AS known",
    ).selectExpr(
        "day",
        "new_users",
        "retained",
        "active - new_users - retained AS resurrected",
        "yesterday - retained AS churned",
        "known - active - (yesterday - retained) AS stale",
    )


def cohort_retention(lists: DataFrame, spec: DateLists) -> DataFrame:
    """Compute day-N retention for cohorts defined by each user's first active day."""
    counts = (
        lists.selectExpr(
            f"element_at({spec.dates}, -1) AS cohort_day",
            f"explode({spec.dates}) AS day",
        )
        .groupBy("cohort_day", F.expr("datediff(day, cohort_day) AS days_since"))
        .agg(F.expr("count(*) AS active_users"))
    )
    # Every member is active on day 0, so the maximum count is the cohort size.
    cohorts = counts.selectExpr(
        "*", "max(active_users) OVER (PARTITION BY cohort_day) cohort_size"
    )
    return cohorts.selectExpr("*", "active_users / cohort_size AS retention")
