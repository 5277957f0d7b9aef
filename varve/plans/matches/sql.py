"""DuckDB reference queries that compute the match results directly from the raw tables."""

_WITH_MATCHES = """
WITH lines AS (SELECT * FROM match_details JOIN match_headers USING (match_id)),
awards AS (SELECT * FROM lines JOIN medals_matches_players USING (match_id, player_id)),
map_names AS (SELECT map_id, min(map_name) AS map_name FROM maps GROUP BY map_id)"""

LINES_WITH_AWARDS = f"""{_WITH_MATCHES}
SELECT match_id, player_id, medal_id, playlist_id, map_id, kills, medal_count
FROM lines LEFT JOIN medals_matches_players USING (match_id, player_id)"""

WINNERS = f"""{_WITH_MATCHES},
candidates(question, winner_id, value) AS (
    SELECT 'top_player', player_id, avg(kills) FROM lines GROUP BY player_id
    UNION ALL
    SELECT 'top_playlist', playlist_id, count(DISTINCT match_id) FROM lines GROUP BY playlist_id
    UNION ALL
    SELECT 'top_map', map_id, count(DISTINCT match_id) FROM lines GROUP BY map_id
    UNION ALL
    SELECT 'top_killing_spree_map', map_id, sum(medal_count)
    FROM awards JOIN medals USING (medal_id) WHERE medal_name = 'Killing Spree' GROUP BY map_id
)
SELECT question, winner_id, map_name AS winner_name, value::DOUBLE AS value
FROM candidates LEFT JOIN map_names ON map_id = winner_id AND question LIKE '%map'
WHERE winner_id IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY question ORDER BY value DESC, winner_id) = 1"""

ENRICHED_AWARDS = f"""{_WITH_MATCHES}
SELECT match_id, player_id, medal_id, medal_name, medal_count, map_id, map_name
FROM medals_matches_players JOIN match_headers USING (match_id)
LEFT JOIN medals USING (medal_id) LEFT JOIN map_names USING (map_id)"""

PLAYER_PROFILES = f"""{_WITH_MATCHES}
SELECT player_id, count(*) AS match_count, avg(kills) AS avg_kills,
       (SELECT coalesce(sum(medal_count), 0)::BIGINT FROM awards a
        WHERE a.player_id = l.player_id) AS total_medals,
       (SELECT count(DISTINCT medal_id) FROM awards a
        WHERE a.player_id = l.player_id) AS medal_types,
       (SELECT map_id FROM lines m WHERE m.player_id = l.player_id AND map_id IS NOT NULL
        GROUP BY map_id ORDER BY count(*) DESC, map_id LIMIT 1) AS top_map_id
FROM lines l GROUP BY player_id"""

PLAYLIST_MAP_TOTALS = f"""{_WITH_MATCHES}
SELECT playlist_id, map_id, map_name, count(DISTINCT match_id) AS match_count,
       count(DISTINCT player_id) AS players, coalesce(sum(kills), 0)::BIGINT AS total_kills,
       coalesce(sum(medal_count), 0)::BIGINT AS total_medals
FROM (FROM lines UNION ALL BY NAME SELECT * EXCLUDE (kills) FROM awards)
LEFT JOIN map_names USING (map_id) GROUP BY ALL"""

TOP_MAPS_BY_MEDAL = f"""{_WITH_MATCHES},
per_map AS (
    SELECT medal_name, map_id, sum(medal_count)::BIGINT AS won
    FROM awards JOIN medals USING (medal_id)
    WHERE medal_count IS NOT NULL AND medal_name IS NOT NULL AND map_id IS NOT NULL GROUP BY ALL
)
SELECT medal_name, map_id, map_name, won AS awards,
       sum(won) OVER (PARTITION BY medal_name)::BIGINT AS all_awards
FROM per_map LEFT JOIN map_names USING (map_id)
QUALIFY row_number() OVER (PARTITION BY medal_name ORDER BY won DESC, map_id) = 1"""

LINE_TOTALS = f"""{_WITH_MATCHES}
SELECT count(*) AS row_count, coalesce(sum(kills), 0) AS total_kills,
       (SELECT coalesce(sum(medal_count), 0) FROM awards) AS total_medals
FROM lines"""
