"""DuckDB reference queries for the expected output of streaming jobs with no batch equivalent."""

from varve.plans.hits_sql import WITH_HITS

DISTINCT_HITS = """
SELECT DISTINCT user_id, device_id, host, event_time, url, event_time::DATE AS event_date
FROM web_events WHERE event_time IS NOT NULL"""

CURRENT_USER_DATES = f"""{WITH_HITS}
SELECT user_id, list(DISTINCT day ORDER BY day DESC) AS dates_active, max(day) AS last_active
FROM user_hits GROUP BY user_id"""

CLOSED_HOST_DAYS = f"""{WITH_HITS},
timely AS (FROM visits WHERE days_late BETWEEN -1 AND 1)
SELECT host, day, count(*) AS hits, count(DISTINCT user_id) AS unique_visitors
FROM timely WHERE day < (SELECT max(day) - 2 FROM timely) GROUP BY host, day"""

CORRECTED_HOST_DAYS = f"""{WITH_HITS},
marked AS (SELECT *, days_late BETWEEN -1 AND 1 AS is_timely FROM visits)
SELECT host, day, count(*) AS hits, count(DISTINCT user_id) AS unique_visitors,
       count(*) FILTER (NOT is_timely) AS added_hits,
       unique_visitors - count(DISTINCT user_id) FILTER (is_timely) AS added_visitors
FROM marked WHERE day < (SELECT max(day) - 2 FROM marked WHERE is_timely) GROUP BY host, day"""
