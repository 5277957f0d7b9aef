"""DuckDB reference queries for the source audits."""

from varve.plans.hits_sql import WITH_HITS


def _bounds_sql(source: str, column: str, template: str = "{}::VARCHAR") -> str:
    return f"""
    SELECT '{source}' AS source, {template.format(f"min({column})")} AS first_period,
           {template.format(f"max({column})")} AS last_period,
           count(*) AS row_count, count(*) - count({column}) AS null_periods
    FROM {source}"""


def _orphans_sql(child: str, column: str, parent: str) -> str:
    return f"""
    SELECT '{child}.{column}' AS link, {column}::VARCHAR AS missing_id, count(*) AS row_count
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""


PERIOD_BOUNDS = " UNION ALL ".join(
    [
        _bounds_sql("actor_films", "year"),
        _bounds_sql("player_seasons", "season"),
        _bounds_sql("games", "game_date_est"),
        _bounds_sql("web_events", "event_time", "strftime({}, '%Y-%m-%d %H:%M:%S')"),
    ]
)

ORPHANS = " UNION ALL ".join(
    [
        _orphans_sql("web_events", "device_id", "devices"),
        _orphans_sql("game_details", "game_id", "games"),
        _orphans_sql("game_details", "team_id", "teams"),
        _orphans_sql("match_details", "match_id", "match_headers"),
        _orphans_sql("medals_matches_players", "medal_id", "medals"),
        _orphans_sql("match_headers", "map_id", "maps"),
    ]
)

LATE_ARRIVALS = f"""{WITH_HITS}
SELECT day, count(*) AS hits, count(*) FILTER (days_late > 0) AS late_hits,
       count(DISTINCT user_id) AS active_users,
       active_users - count(DISTINCT user_id) FILTER (days_late <= 0) AS missed_users,
       coalesce(max(days_late) FILTER (days_late > 0), 0)::INT AS max_days_late
FROM hits GROUP BY day"""

HEAVY_HITTERS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS key_name, {column}::VARCHAR AS key_value, count(*) AS approx_hits
    FROM web_events WHERE {column} IS NOT NULL GROUP BY {column}
    HAVING count(*) * 100 >= (SELECT count(*) FROM web_events)"""
    for column in ("user_id", "device_id", "host")
)
