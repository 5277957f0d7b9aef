"""DuckDB reference queries that compute the monthly array results directly from the raw hits."""

from varve.plans.hits_sql import WITH_HITS


def _monthly_array_sql(agg_expr: str, end_day: str = "last_day(month)") -> str:
    """Build the SQL for a monthly array of daily aggregates over hits, truncated at ``end_day``."""
    elements = ", ".join(
        f"{agg_expr} FILTER (day(day) = {day})" for day in range(1, 32)
    )
    return f"[{elements}][1:day(least(last_day(month), {end_day}))]"


def _user_arrays_sql(source: str, metric: str, agg_expr: str, end_day: str) -> str:
    return f"""
    SELECT user_id, month AS month_start, '{metric}' AS metric_name,
           {_monthly_array_sql(agg_expr, end_day)} AS metric_array
    FROM {source} GROUP BY user_id, month"""


def _host_columns_sql(end_day: str = "last_day(month)") -> str:
    return f"""host, month, {_monthly_array_sql("count(*)", end_day)} AS hit_array,
               {_monthly_array_sql("count(DISTINCT user_id)", end_day)} AS unique_visitors"""


def _days_of_month_sql(end_day: str) -> str:
    cutoff = f"least(last_day(month), {end_day})"
    return f"unnest(generate_series(month, {cutoff}, INTERVAL 1 DAY))::DATE"


_LAST_USER_DAY = "(SELECT max(day) FROM user_hits)"
_LAST_VISIT_DAY = "(SELECT max(day) FROM visits)"

USER_ARRAYS_OF_JANUARY = WITH_HITS + _user_arrays_sql(
    "user_hits WHERE month = '2023-01-01'", "site_hits", "count(*)", "last_day(month)"
)

USER_ARRAYS = f"""{WITH_HITS}
{_user_arrays_sql("user_hits", "site_hits", "count(*)", _LAST_USER_DAY)}
UNION ALL
{_user_arrays_sql("user_hits", "hosts_visited", "count(DISTINCT host)", _LAST_USER_DAY)}"""

RELOADED_USER_ARRAYS = f"""{WITH_HITS},
counted AS (
    FROM user_hits QUALIFY month != '2023-01-01'
        OR row_number() OVER (PARTITION BY user_id, device_id, host, event_time, url) = 1
)
{_user_arrays_sql("counted", "site_hits", "count(*)", _LAST_USER_DAY)}"""

USER_ARRAYS_WITHIN_GRACE = WITH_HITS + _user_arrays_sql(
    "user_hits WHERE days_late <= 1", "site_hits", "count(*)", "last_day(month)"
)

HOST_ARRAYS_OF_JANUARY = f"""{WITH_HITS}
SELECT {_host_columns_sql()} FROM visits WHERE month = '2023-01-01' GROUP BY host, month"""

HOST_ARRAYS = f"""{WITH_HITS}
SELECT {_host_columns_sql(_LAST_VISIT_DAY)} FROM visits GROUP BY host, month"""

HOST_ARRAYS_OF_WHOLE_MONTHS = f"""{WITH_HITS}
SELECT {_host_columns_sql()} FROM visits GROUP BY host, month"""

REPAIRED_HOST_ARRAYS = f"""{WITH_HITS}
SELECT {_host_columns_sql()}, count(*) FILTER (days_late > 0) AS added_hits
FROM visits WHERE age >= 0 GROUP BY host, month HAVING added_hits > 0"""

DAILY_TOTALS = f"""{WITH_HITS},
calendar AS (
    SELECT {_days_of_month_sql(_LAST_USER_DAY)} AS day FROM (SELECT DISTINCT month FROM user_hits)
)
SELECT 'site_hits' AS metric_name, day, count(user_id) AS value
FROM calendar LEFT JOIN user_hits USING (day) GROUP BY day"""

ARRAY_LENGTHS = f"""{WITH_HITS}
SELECT month AS month_start, day(least(last_day(month), {_LAST_USER_DAY}))::INT AS array_length,
       count(DISTINCT user_id) AS row_count
FROM user_hits GROUP BY month"""

_HOST_DAYS = """
host_days AS (
    SELECT host, month, day, count(*) AS n, count(DISTINCT user_id) AS users
    FROM visits GROUP BY ALL
)"""

HOST_MONTHS = f"""{WITH_HITS}, {_HOST_DAYS},
months AS (
    SELECT host, month, sum(n)::BIGINT AS hits, count(*)::INT AS active_days,
           first(day ORDER BY n DESC, day) AS peak_day, max(n) AS peak_hits,
           sum(users)::BIGINT AS visitor_days
    FROM host_days GROUP BY host, month
)
SELECT m.*, coalesce(p.hits, 0) AS previous_hits, m.hits / p.hits AS growth
FROM months m LEFT JOIN months p ON p.host = m.host AND p.month = m.month - INTERVAL 1 MONTH"""

HOST_SERIES = f"""{WITH_HITS}, {_HOST_DAYS},
calendar AS (
    SELECT host, {_days_of_month_sql(_LAST_VISIT_DAY)} AS day
    FROM (SELECT DISTINCT host, month FROM visits)
)
SELECT c.host, c.day, coalesce(max(n) FILTER (h.day = c.day), 0) AS hits,
       coalesce(max(users) FILTER (h.day = c.day), 0) AS unique_visitors,
       coalesce(sum(n), 0)::BIGINT AS hits_7d
FROM calendar c LEFT JOIN host_days h ON h.host = c.host AND h.day BETWEEN c.day - 6 AND c.day
GROUP BY c.host, c.day"""
