"""DuckDB reference queries that compute the load log directly from the raw hits."""

from varve.plans.hits_sql import WITH_HITS

# Per table: the SQL fragment selecting the (key, day) pairs to count, and the first day to include.
_COUNT_SOURCES = {
    "users_cumulated": ("DISTINCT user_id, day FROM user_hits", "-infinity"),
    "hosts_cumulated": ("DISTINCT host, day FROM host_hits", "-infinity"),
    "user_devices_cumulated": (
        "DISTINCT [user_id, device_id, browser_type], day FROM device_hits",
        "-infinity",
    ),
    "array_metrics": ("user_id, day FROM user_hits", "2023-01-01"),
    "host_activity_reduced": ("host, day FROM visits", "2023-01-01"),
}


def _log_entries_sql(num_days: int, hit_filter: str = "true") -> str:
    return " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, load_day, count(DISTINCT id) AS row_count, count(id) AS total
    FROM (SELECT DATE '2023-01-31' - range::INT AS load_day FROM range({num_days}))
    LEFT JOIN (SELECT {source_sql} WHERE {hit_filter}) counted(id, day)
           ON day BETWEEN DATE '{start_day}' AND load_day
    GROUP BY load_day""" for table, (source_sql, start_day) in _COUNT_SOURCES.items())


LOAD_LOG = WITH_HITS + _log_entries_sql(2)

RELOAD_DELTAS = f"""{WITH_HITS}
SELECT table_name, load_day AS day, old.row_count AS keys_before, new.row_count AS keys_after,
       old.total AS total_before, new.total AS total_after
FROM ({_log_entries_sql(7, "days_late <= 0")}) old
JOIN ({_log_entries_sql(7, "days_late <= 0 OR age < 7")}) new USING (table_name, load_day)"""

RECONCILED_USER_COUNTS = f"""{WITH_HITS}
SELECT day, count(DISTINCT user_id) AS users_in_both,
       0::BIGINT AS only_in_lists, 0::BIGINT AS only_in_arrays
FROM user_hits WHERE age >= 0 GROUP BY day"""
