"""DuckDB reference queries that compute the date-list results directly from raw hits."""

from varve.plans.hits_sql import WITH_HITS

_DISTINCT_DATES_DESC = "list(DISTINCT day ORDER BY day DESC)"
_BITMAP_SQL = "sum(DISTINCT if(age < 32, 2 ** (31 - age), 0))::BIGINT"
_DEVICE_KEY = "user_id, device_id, browser_type"
_DEVICE_DATES = "device_activity_datelist"


def _calendar_sql(start_date: str) -> str:
    return f"""
    SELECT unnest(generate_series(DATE '{start_date}', DATE '2023-01-31', INTERVAL 1 DAY))::DATE AS date
    """


def _snapshots_sql(
    hits_table: str,
    key: str,
    dates_col: str,
    calendar_query: str = _calendar_sql("2023-01-31"),
) -> str:
    return f"""{WITH_HITS}
    SELECT {key}, {_DISTINCT_DATES_DESC} AS {dates_col}, date
    FROM {hits_table} JOIN ({calendar_query}) ON day <= date GROUP BY {key}, date"""


USER_LISTS = _snapshots_sql("user_hits", "user_id", "dates_active")

USER_LISTS_OF_MONTH = _snapshots_sql(
    "user_hits", "user_id", "dates_active", _calendar_sql("2023-01-01")
)

HOST_LISTS = _snapshots_sql("host_hits", "host", "host_activity_datelist")

DEVICE_LISTS = _snapshots_sql("device_hits", _DEVICE_KEY, _DEVICE_DATES)

DEVICE_LISTS_OF_NEXT_DAYS = _snapshots_sql(
    "device_hits",
    _DEVICE_KEY,
    _DEVICE_DATES,
    f"{_calendar_sql('2023-01-30')} WHERE EXISTS (FROM device_hits WHERE age >= 2)",
)

DEVICE_LISTS_OF_WHOLE_LOG = _snapshots_sql(
    "device_hits", _DEVICE_KEY, _DEVICE_DATES, "SELECT max(day) AS date FROM hits"
)

REPAIRED_USER_LISTS = f"""{WITH_HITS}
SELECT user_id, {_DISTINCT_DATES_DESC} AS dates_active,
       (count(DISTINCT day) - count(DISTINCT day) FILTER (days_late <= 0))::INT AS added_dates,
       DATE '2023-01-31' AS date
FROM user_hits WHERE age >= 0 GROUP BY user_id"""

USER_FLAGS = f"""{WITH_HITS}
SELECT user_id,
       array_to_string([if(k < 31 AND k IN ages, '1', '0') FOR k IN range(32)], '')
           AS activity_bitmap,
       list_min(ages) <= 30 AS dim_is_monthly_active, list_min(ages) <= 6 AS dim_is_weekly_active,
       list_min(ages) = 0 AS dim_is_daily_active
FROM (SELECT user_id, list(DISTINCT age) AS ages FROM user_hits WHERE age >= 0 GROUP BY user_id)"""

DEVICE_BITMAPS = f"""{WITH_HITS}
SELECT {_DEVICE_KEY}, {_BITMAP_SQL} AS datelist_int,
       lpad(bin(datelist_int), 32, '0') AS activity_bitmap,
       min(age) <= 31 AS dim_is_monthly_active, min(age) <= 6 AS dim_is_weekly_active
FROM device_hits WHERE age >= 0 GROUP BY {_DEVICE_KEY}"""

HOST_BITMAPS = f"""{WITH_HITS}
SELECT host, {_BITMAP_SQL} AS datelist_int, (count(DISTINCT day) FILTER (age <= 31))::INT AS active_days,
       lpad(bin(datelist_int), 32, '0') AS activity_bitmap, min(age) <= 31 AS dim_is_monthly_active,
       min(age) <= 6 AS dim_is_weekly_active, min(age) = 0 AS dim_is_daily_active
FROM host_hits WHERE age >= 0 GROUP BY host"""

BROWSER_ENTRIES = f"""{WITH_HITS}
SELECT user_id,
       list({{'browser_type': browser_type, 'dates': dates}} ORDER BY browser_type)
           AS browser_activity,
       DATE '2023-01-31' AS date
FROM (
    SELECT user_id, browser_type, {_DISTINCT_DATES_DESC} AS dates
    FROM device_hits WHERE age >= 0 GROUP BY user_id, browser_type
)
GROUP BY user_id"""

HOST_CALENDAR = f"""{WITH_HITS},
active AS (SELECT DISTINCT host, day AS active_day FROM host_hits WHERE age >= 0)
SELECT host, date AS day, bool_or(active_day = date) AS is_active,
       (date - max(active_day) FILTER (active_day <= date))::INT AS days_since_active
FROM ({_calendar_sql("2023-01-01")}, * FROM active) GROUP BY host, date"""
