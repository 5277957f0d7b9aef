"""Shared CTEs that prefix every DuckDB query on the hit log."""

WITH_HITS = """
WITH hits AS (
    SELECT * REPLACE (user_id::VARCHAR AS user_id, device_id::VARCHAR AS device_id),
           event_time::DATE AS day, date_trunc('month', event_time)::DATE AS month,
           received_at::DATE - event_time::DATE AS days_late,
           DATE '2023-01-31' - event_time::DATE AS age
    FROM web_events WHERE event_time IS NOT NULL
),
user_hits AS (FROM hits WHERE user_id IS NOT NULL),
host_hits AS (FROM hits WHERE host IS NOT NULL),
visits AS (FROM user_hits WHERE host IS NOT NULL),
device_hits AS (
    FROM user_hits JOIN (
        SELECT DISTINCT device_id::VARCHAR AS device_id, browser_type
        FROM devices WHERE browser_type IS NOT NULL
    ) USING (device_id)
)"""
