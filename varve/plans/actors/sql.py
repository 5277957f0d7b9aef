"""DuckDB reference queries that compute the actor results directly from the raw credits."""

_FILM_STRUCT = "{'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}"

_QUALITY_CLASS = """CASE WHEN avg(rating::DOUBLE) > 8 THEN 'star' WHEN avg(rating::DOUBLE) > 7 THEN 'good'
                 WHEN avg(rating::DOUBLE) > 6 THEN 'average' ELSE 'bad' END"""


def _states_sql(year: int, credit_filter: str = "true") -> str:
    return f"""
    WITH active AS (
        SELECT actorid, year, min(actor) AS actor, {_QUALITY_CLASS} AS quality_class, count(*) AS credits
        FROM actor_films WHERE year BETWEEN 1970 AND {year} AND {credit_filter}
        GROUP BY actorid, year
    )
    SELECT actorid, y::INT AS current_year,
           arg_max(actor, year) FILTER (actor IS NOT NULL) AS actorname,
           arg_max(quality_class, year) AS quality_class,
           max(year) = y AS is_active, sum(credits) AS credits
    FROM active JOIN range(1970, {year + 1}) years(y) ON year <= y
    GROUP BY actorid, y"""


def _transitions_sql(year: int) -> str:
    return f"""
    SELECT s.actorid, s.current_year, s.quality_class, s.is_active,
           p.quality_class AS previous_quality_class, p.is_active AS previous_is_active,
           coalesce(s.quality_class != p.quality_class OR s.is_active != p.is_active, false)::INT
               AS change_indicator
    FROM ({_states_sql(year)}) s
    LEFT JOIN ({_states_sql(year)}) p ON p.actorid = s.actorid AND p.current_year = s.current_year - 1
    """


def _history_sql(year: int, credit_filter: str = "true") -> str:
    return f"""
    SELECT actorid, arg_max(actorname, y) AS actorname, quality_class, is_active,
           min(y) AS start_date, max(y) AS end_date, {year} AS current_year
    FROM (
        SELECT *, current_year AS y, current_year - row_number() OVER (
            PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS island
        FROM ({_states_sql(year, credit_filter)})
    )
    GROUP BY actorid, quality_class, is_active, island"""


FILMS_PER_YEAR = f"""
SELECT actorid, year, min(actor) AS actor, list({_FILM_STRUCT} ORDER BY filmid) AS films,
       avg(rating::DOUBLE) AS avg_rating, {_QUALITY_CLASS} AS quality_class
FROM actor_films WHERE year IS NOT NULL GROUP BY actorid, year"""

ALL_SNAPSHOTS = f"""
SELECT s.actorid, actorname, list({_FILM_STRUCT} ORDER BY year, filmid) AS films,
       quality_class, is_active, current_year
FROM ({_states_sql(2022)}) s
JOIN actor_films f ON f.actorid = s.actorid AND f.year BETWEEN 1970 AND current_year
GROUP BY ALL"""

LATEST_SNAPSHOT = f"SELECT * FROM ({ALL_SNAPSHOTS}) WHERE current_year = 2022"

CHANGE_STREAKS = f"""
SELECT *, sum(change_indicator) OVER (PARTITION BY actorid ORDER BY current_year)::BIGINT
              AS streak_identifier
FROM ({_transitions_sql(2021)})"""

HISTORY_2021 = _history_sql(2021)

HISTORY_2022 = _history_sql(2022)

RESTATED_ROWS = f"""
WITH earlier AS (SELECT * EXCLUDE (actorname, current_year) FROM ({_history_sql(2022, "votes >= 50")})),
     later AS (SELECT * EXCLUDE (actorname, current_year) FROM ({HISTORY_2022}))
SELECT 'delete' AS change, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT 'insert', * FROM (FROM later EXCEPT FROM earlier)"""

INTERVAL_CHANGES_AFTER_ROLLBACK = f"""
SELECT actorid, quality_class, is_active, start_date, h.end_date AS old_end_date,
       if(start_date < 2022, least(h.end_date, 2021), NULL) AS end_date,
       if(start_date = 2022, 'withdrawn', if(h.end_date = 2022, 'shortened', 'kept')) AS change
FROM ({HISTORY_2022}) h"""

VALID_HISTORY_COUNTS = f"""
SELECT current_year, count(*) AS snapshot_rows, count(*) AS confirmed,
       0::BIGINT AS contradicted, 0::BIGINT AS uncovered, 0::BIGINT AS overlapping
FROM ({_states_sql(2022)}) GROUP BY current_year"""

STORED_YEARS = f"""
WITH history AS ({HISTORY_2022})
SELECT y::INT AS current_year, count(actorid) AS actors,
       count(*) FILTER (is_active) AS active_actors,
       count(*) FILTER (quality_class = 'star') AS star_actors,
       coalesce(sum(s.credits), 0)::BIGINT AS credits,
       (SELECT count(*) FROM history WHERE start_date <= y) AS history_rows,
       (SELECT count(*) FROM history WHERE start_date = y) AS opened_rows
FROM range(2020, 2023) years(y) LEFT JOIN ({_states_sql(2022)}) s ON s.current_year = y
GROUP BY y"""

CLASS_BEFORE_RELEASE = f"""
SELECT f.actorid, filmid, year, quality_class AS prior_quality_class,
       is_active AS prior_is_active, start_date AS prior_since
FROM actor_films f LEFT JOIN ({HISTORY_2022}) h
  ON h.actorid = f.actorid AND year::BIGINT - 1 BETWEEN start_date AND end_date"""

CLASS_TRANSITIONS = f"""
SELECT current_year, previous_quality_class AS from_class, previous_is_active AS from_active,
       quality_class AS to_class, is_active AS to_active,
       CASE WHEN previous_quality_class IS NULL THEN 'new'
            WHEN change_indicator = 1 THEN 'changed' ELSE 'unchanged' END AS change,
       count(*) AS actors
FROM ({_transitions_sql(2022)}) GROUP BY ALL"""
