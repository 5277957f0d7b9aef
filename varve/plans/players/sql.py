"""DuckDB reference queries for the player results, run directly on the raw season data."""

from varve.sources.raw import PLAYER_ATTRIBUTES

_ALL_SEASONS = """
    SELECT unnest(range(min(season), max(season) + 1))::INT AS current_season FROM player_seasons"""

_ATTRIBUTES = ", ".join(
    f"arg_max({name}, season) FILTER ({name} IS NOT NULL) AS {name}"
    for name in PLAYER_ATTRIBUTES
)


def _snapshots_sql(seasons_sql: str) -> str:
    return f"""
    SELECT player_name, {_ATTRIBUTES},
           list({{'season': season, 'gp': gp, 'pts': pts, 'reb': reb, 'ast': ast}} ORDER BY season)
               AS season_stats,
           arg_max(CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good'
                        WHEN pts > 10 THEN 'average' ELSE 'bad' END, season) AS scoring_class,
           current_season - max(season) AS years_since_last_season, current_season
    FROM player_seasons JOIN ({seasons_sql}) ON season <= current_season
    GROUP BY player_name, current_season"""


def _history_sql(seasons_sql: str) -> str:
    return f"""
    SELECT player_name, scoring_class, is_active, min(s) AS start_season, max(s) AS end_season,
           max(max(s)) OVER () AS current_season
    FROM (
        SELECT player_name, scoring_class, years_since_last_season = 0 AS is_active,
               current_season AS s, current_season - row_number() OVER (
                   PARTITION BY player_name, scoring_class, years_since_last_season = 0
                   ORDER BY current_season) AS island
        FROM ({_snapshots_sql(seasons_sql)})
    )
    GROUP BY player_name, scoring_class, is_active, island"""


ALL_SNAPSHOTS = _snapshots_sql(_ALL_SEASONS)

SNAPSHOT_1997 = _snapshots_sql("SELECT 1997 AS current_season")

SNAPSHOT_2001 = _snapshots_sql("SELECT 2001 AS current_season")

NUMBERED_SEASONS = """
SELECT player_name, row_number() OVER (PARTITION BY player_name ORDER BY season)::INT AS position,
       season, gp, pts, reb, ast
FROM player_seasons WHERE season <= 2001"""

STAR_GROWTH = """
SELECT player_name, latest / CASE WHEN earliest = 0 THEN 1 ELSE earliest END AS growth_ratio
FROM (
    SELECT player_name, first(pts::DOUBLE ORDER BY season) AS earliest,
           last(pts::DOUBLE ORDER BY season) AS latest
    FROM player_seasons WHERE season <= 2001 GROUP BY player_name
)
WHERE latest > 20"""

HISTORY = _history_sql(_ALL_SEASONS)

HISTORY_2001 = _history_sql(
    "SELECT unnest(range(min(season), 2002))::INT AS current_season FROM player_seasons"
)

SEASON_TRANSITIONS = f"""
WITH seasons AS ({_ALL_SEASONS}),
careers AS (
    SELECT current_season, player_name, count(*) AS entries,
           bool_or(season = current_season) AS played,
           bool_or(season = current_season - 1) AS played_before,
           last(pts ORDER BY season) AS latest_points
    FROM seasons JOIN player_seasons ON season <= current_season GROUP BY ALL
)
SELECT current_season, count(player_name) AS players,
       count(*) FILTER (played AND entries = 1) AS new_players,
       count(*) FILTER (played AND played_before) AS continuing,
       count(*) FILTER (played AND entries > 1 AND NOT played_before) AS returned,
       count(*) FILTER (NOT played) AS idle,
       count(*) FILTER (latest_points > 20) AS stars,
       coalesce(sum(entries), 0)::BIGINT AS history_entries
FROM seasons LEFT JOIN careers USING (current_season) GROUP BY current_season"""
