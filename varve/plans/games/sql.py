"""DuckDB SQL equivalents of the box score queries, run directly on the raw tables."""

from varve.sources.raw import BOX_SCORE_MEASURES, SCHEMAS

_LINE_ORDER = ", ".join(f'"{name}" NULLS LAST' for name in SCHEMAS["game_details"])

_DATED_LINES = f"""
    SELECT * FROM game_details JOIN games USING (game_id)
    QUALIFY row_number() OVER (
        PARTITION BY game_id, team_id, player_id
        ORDER BY game_date_est NULLS LAST, season NULLS LAST, home_team_id NULLS LAST,
                 {_LINE_ORDER}) = 1"""

_VALID_LINES = f"""
    SELECT * FROM ({_DATED_LINES}) WHERE game_date_est IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY game_date_est, team_id, player_id) = 1"""

DUPLICATE_LINES = """
SELECT game_id, team_id, player_id, count(*) AS copies, count(DISTINCT line) AS versions
FROM game_details line GROUP BY game_id, team_id, player_id HAVING count(*) > 1"""

DISTINCT_LINES = f"""
SELECT * FROM game_details
QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY {_LINE_ORDER}) = 1"""

EARLIEST_LINES = f"""
SELECT game_date_est, * EXCLUDE (game_date_est, season, home_team_id) FROM ({_DATED_LINES})"""

INVALID_START_POSITIONS = """
SELECT start_position AS value, count(*) AS row_count
FROM game_details WHERE start_position NOT IN ('F', 'C', 'G') GROUP BY start_position"""

FACT_KEY_VIOLATIONS = f"""
SELECT game_date_est AS dim_game_date, team_id AS dim_team_id, player_id AS dim_player_id,
       if(game_date_est IS NULL, 'null_key', 'duplicate_key') AS problem, count(*) AS fact_count
FROM ({_DATED_LINES})
GROUP BY game_date_est, team_id, player_id HAVING count(*) > 1 OR game_date_est IS NULL"""

FACTS = f"""
SELECT game_date_est AS dim_game_date, season AS dim_season, team_id AS dim_team_id,
       player_id AS dim_player_id, player_name AS dim_player_name,
       start_position AS dim_start_position,
       team_id = home_team_id AS dim_is_playing_at_home,
       (comment LIKE '%DNP%') IS TRUE AS dim_did_not_play,
       (comment LIKE '%DND%') IS TRUE AS dim_did_not_dress,
       (comment LIKE '%NWT%') IS TRUE AS dim_not_with_team,
       CASE WHEN regexp_full_match("min", '[0-9]+') THEN "min"::DOUBLE
            WHEN regexp_full_match("min", '[0-9]+:[0-9]+')
            THEN string_split("min", ':')[1]::DOUBLE + string_split("min", ':')[2]::DOUBLE / 60
       END AS m_minutes,
       {", ".join(f"{name} AS m_{name}" for name in BOX_SCORE_MEASURES)}
FROM ({_VALID_LINES})"""

REJECTED_FACTS = f"""
SELECT if(game_date_est IS NULL, 'null_key', 'duplicate_key') AS problem, game_id,
       game_date_est AS dim_game_date, team_id AS dim_team_id, player_id AS dim_player_id,
       player_name AS dim_player_name, pts AS m_pts
FROM (({_DATED_LINES}) EXCEPT ({_VALID_LINES}))"""

FACTS_WITH_TEAMS = f"""
SELECT dim_game_date, dim_season, dim_team_id, dim_player_id, dim_player_name,
       dim_is_playing_at_home, m_pts, m_reb, m_ast, abbreviation, nickname, city
FROM ({FACTS}) JOIN teams ON team_id = dim_team_id"""

HOME_AWAY_ROLLUP = f"""
SELECT player_name AS dim_player_name, team_id = home_team_id AS dim_is_playing_at_home,
       count(*) AS num_games, sum(pts)::BIGINT AS total_points,
       count(*) FILTER (comment LIKE '%NWT%') AS bailed_num, bailed_num / num_games AS bail_pct
FROM ({_VALID_LINES}) GROUP BY player_name, team_id = home_team_id"""

SEASON_AVERAGES = f"""
SELECT player_id, season, count(*) AS gp, avg(l.pts) AS pts, avg(l.reb) AS reb, avg(l.ast) AS ast,
       CASE WHEN avg(l.pts) > 20 THEN 'star' WHEN avg(l.pts) > 15 THEN 'good'
            WHEN avg(l.pts) > 10 THEN 'average' ELSE 'bad' END AS scoring_class
FROM ({_VALID_LINES}) l WHERE l.pts IS NOT NULL AND season IS NOT NULL
GROUP BY player_id, season"""

TEAM_SEASONS = f"""
SELECT team_id, season,
       (SELECT min(t.nickname) FROM teams t WHERE t.team_id = l.team_id) AS nickname,
       count(DISTINCT game_id) AS games,
       count(DISTINCT game_id) FILTER (team_id = home_team_id) AS home_games,
       count(DISTINCT player_id) AS players, coalesce(sum(pts), 0)::BIGINT AS total_points,
       count(*) FILTER (comment LIKE '%DNP%') AS did_not_play,
       count(*) FILTER (comment LIKE '%DND%') AS did_not_dress,
       count(*) FILTER (comment LIKE '%NWT%') AS not_with_team
FROM ({_VALID_LINES}) l WHERE team_id IN (SELECT team_id FROM teams) GROUP BY team_id, season"""
