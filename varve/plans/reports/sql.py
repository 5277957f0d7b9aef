"""DuckDB reference query for the reports' key metrics, run directly on the raw sources."""

from varve.plans.games.sql import HOME_AWAY_ROLLUP
from varve.plans.hits_sql import WITH_HITS

KEY_METRICS = f"""{WITH_HITS}
SELECT 'active_days' AS report, asked::VARCHAR AS slice, user_id AS subject,
       (count(DISTINCT day) FILTER (day >= DATE '2023-01-01'))::DOUBLE AS value
FROM user_hits JOIN (VALUES (DATE '2023-01-02'), (DATE '2023-01-31')) days(asked) ON day <= asked
GROUP BY asked, user_id
UNION ALL
SELECT 'growth_ratio', asked::VARCHAR, player_name, points[-1] / if(points[1] = 0, 1, points[1])
FROM (
    SELECT asked, player_name, list(pts::DOUBLE ORDER BY season) AS points
    FROM player_seasons JOIN (VALUES (1997), (2001)) seasons(asked) ON season <= asked
    GROUP BY asked, player_name
) WHERE points[-1] > 20
UNION ALL
SELECT 'bail_pct', CASE dim_is_playing_at_home WHEN true THEN 'home' WHEN false THEN 'away' END,
       dim_player_name, bail_pct
FROM ({HOME_AWAY_ROLLUP})"""
