"""DuckDB SQL equivalents of the session and daily stats queries, run directly on the raw hits."""

from varve.plans.hits_sql import WITH_HITS

SESSIONS = f"""{WITH_HITS},
paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id, host ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS starts_anew
    FROM (SELECT DISTINCT user_id, device_id, host, event_time, url FROM visits)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY user_id, host ORDER BY event_time)
                  AS number
    FROM paused
)
SELECT user_id, host, min(event_time) AS session_start, max(event_time) AS session_end,
       min(event_time)::DATE AS session_date, count(*) AS hits,
       first(url ORDER BY event_time, url NULLS LAST) AS entry_url,
       first(url ORDER BY event_time DESC, url NULLS LAST) AS exit_url
FROM numbered GROUP BY user_id, host, number"""

DAILY_CONTENTS = f"""{WITH_HITS}
SELECT day AS event_date, count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(DISTINCT host) AS hosts, count(DISTINCT received_at::DATE) AS deliveries
FROM hits GROUP BY day"""
