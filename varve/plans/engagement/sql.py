"""DuckDB reference queries that compute the engagement results directly from the raw hits."""

from varve.plans.hits_sql import WITH_HITS

_WITH_DAYS = f"""{WITH_HITS},
active AS (SELECT DISTINCT user_id, day AS active_day FROM user_hits),
days AS (SELECT DISTINCT day FROM user_hits)"""

ACTIVE_USERS = f"""{_WITH_DAYS}
SELECT day, count(*) FILTER (active_day = day) AS daily_users,
       count(DISTINCT user_id) FILTER (active_day >= day - 6) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users
FROM days JOIN active ON active_day BETWEEN day - 31 AND day GROUP BY day"""

GROWTH_ACCOUNTING = f"""{_WITH_DAYS},
known AS (
    SELECT day, bool_or(active_day = day) AS today, bool_or(active_day = day - 1) AS yesterday,
           bool_or(active_day < day) AS earlier
    FROM days JOIN active ON active_day <= day GROUP BY day, user_id
)
SELECT day, count(*) FILTER (NOT earlier) AS new_users,
       count(*) FILTER (today AND yesterday) AS retained,
       count(*) FILTER (today AND earlier AND NOT yesterday) AS resurrected,
       count(*) FILTER (yesterday AND NOT today) AS churned,
       count(*) FILTER (NOT yesterday AND NOT today) AS stale
FROM known GROUP BY day"""

COHORT_RETENTION = f"""{_WITH_DAYS},
cohorts AS (
    SELECT user_id, min(active_day) AS cohort_day,
           count(*) OVER (PARTITION BY min(active_day)) AS cohort_size
    FROM active GROUP BY user_id
)
SELECT cohort_day, (active_day - cohort_day)::INT AS days_since, count(*) AS active_users,
       cohort_size, count(*) / cohort_size AS retention
FROM cohorts JOIN active USING (user_id) GROUP BY cohort_day, active_day, cohort_size"""

ACTIVITY_STREAKS = f"""{_WITH_DAYS}
SELECT user_id, min(active_day) AS start_date, max(active_day) AS end_date, count(*)::INT AS days,
       (start_date - lag(end_date) OVER (PARTITION BY user_id ORDER BY start_date) - 1)::INT
           AS idle_days_before
FROM (
    SELECT *, active_day - row_number() OVER (PARTITION BY user_id ORDER BY active_day)::INT island
    FROM active
)
GROUP BY user_id, island"""

BROWSER_AUDIENCE = f"""{WITH_HITS}
SELECT browser_type, count(DISTINCT user_id) AS known_users,
       count(DISTINCT device_id) AS known_devices,
       count(DISTINCT user_id) FILTER (age = 0) AS daily_users,
       count(DISTINCT user_id) FILTER (age <= 6) AS weekly_users,
       count(DISTINCT user_id) FILTER (age <= 31) AS monthly_users
FROM device_hits WHERE age >= 0 GROUP BY browser_type"""

DAILY_HIT_QUANTILES = f"""{WITH_HITS}
SELECT month AS month_start, len(sorted) AS user_days, sorted[ceil(0.5 * user_days)::INT] AS p50,
       sorted[ceil(0.9 * user_days)::INT] AS p90, sorted[ceil(0.99 * user_days)::INT] AS p99,
       sorted[-1] AS max_hits
FROM (
    SELECT month, list(n ORDER BY n) AS sorted
    FROM (SELECT month, count(*) AS n FROM user_hits GROUP BY month, day, user_id) GROUP BY month
)"""

IDENTITY_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id IS NOT NULL
),
spokes AS (
    SELECT user_id AS a, min(user_id) OVER (PARTITION BY device_id) AS b
    FROM pairs WHERE device_id IS NOT NULL
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM pairs
    WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b
),
members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users,
           count(DISTINCT device_id) AS group_devices
    FROM members JOIN pairs USING (user_id) GROUP BY group_id
)
SELECT user_id::VARCHAR AS user_id, group_id::VARCHAR AS group_id, group_users, group_devices
FROM members JOIN sizes USING (group_id)"""

EXACT_MONTHLY_VISITORS = f"""{WITH_HITS}
SELECT host, month, count(*) AS hits, count(DISTINCT user_id) AS visitors
FROM visits GROUP BY host, month"""

EXACT_ROLLING_BROWSER_USERS = f"""{WITH_HITS},
active AS (SELECT DISTINCT browser_type, day, user_id FROM device_hits)
SELECT d.browser_type, d.day,
       count(DISTINCT user_id) FILTER (a.day >= d.day - 6) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users
FROM (SELECT DISTINCT browser_type, day FROM active) d
JOIN active a ON a.browser_type = d.browser_type AND a.day BETWEEN d.day - 31 AND d.day
GROUP BY ALL"""
