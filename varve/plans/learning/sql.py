"""DuckDB SQL for the observed (non-predicted) columns of each model's output."""

from varve.plans.hits_sql import WITH_HITS

RETURN_OUTCOMES = f"""{WITH_HITS}
SELECT user_id, (count(DISTINCT day) FILTER (age BETWEEN 7 AND 38))::INT AS active_days,
       bool_or(age BETWEEN 0 AND 6) AS returned
FROM user_hits GROUP BY user_id HAVING active_days > 0"""

FORECAST_OUTCOMES = f"""{WITH_HITS},
asked AS (
    SELECT DISTINCT host, DATE '2023-01-25' + unnest(range(7))::INT AS day
    FROM visits WHERE age BETWEEN 7 AND 34
)
SELECT host, asked.day, count(*) FILTER (visits.day = asked.day) AS actual_hits,
       count(*) FILTER (visits.day = asked.day - 7) AS baseline_hits
FROM asked JOIN visits USING (host) GROUP BY ALL"""

ACTIVITY_PATTERNS = f"""{WITH_HITS}
SELECT user_id, sum(DISTINCT 2 ** (31 - age))::BIGINT AS datelist_int
FROM user_hits WHERE age BETWEEN 0 AND 31 GROUP BY user_id"""
