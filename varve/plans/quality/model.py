"""Data quality checks on the raw sources: period ranges, foreign keys and late arrivals."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.audits import find_orphan_keys
from varve.operators.profiles import period_bounds
from varve.plans.hits import DAYS_LATE, IS_LATE

SourceReader = Callable[[str], DataFrame]

# The column that defines each source's load period.
PERIOD_COLUMNS = {
    "actor_films": "year",
    "player_seasons": "season",
    "games": "game_date_est",
    "web_events": "event_time",
}

# (child table, parent table, join key). The key has the same name in both tables.
FOREIGN_KEYS = (
    ("web_events", "devices", "device_id"),
    ("game_details", "games", "game_id"),
    ("game_details", "teams", "team_id"),
    ("match_details", "match_headers", "match_id"),
    ("medals_matches_players", "medals", "medal_id"),
    ("match_headers", "maps", "map_id"),
)


def compute_period_bounds(read: SourceReader) -> DataFrame:
    """Return each source's row counts and its period bounds as strings, truncated to seconds."""
    bound_exprs = [
        f"substring_index(string({bound}), '.', 1) AS {bound}"
        for bound in ("first_period", "last_period")
    ]
    bounds_dfs = (
        period_bounds(read(source), column).selectExpr(
            f"'{source}' AS source", *bound_exprs, "row_count", "null_periods"
        )
        for source, column in PERIOD_COLUMNS.items()
    )
    return reduce(DataFrame.union, bounds_dfs)


def broken_links(read: SourceReader) -> DataFrame:
    """Return the foreign key values missing from each parent table, with child row counts."""
    orphan_dfs = (
        find_orphan_keys(read(child), read(parent), column).selectExpr(
            f"'{child}.{column}' AS link", "*"
        )
        for child, parent, column in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, orphan_dfs)


def count_late_arrivals(hits_df: DataFrame) -> DataFrame:
    """Count each day's late hits (received after midnight) and users with only late hits."""
    per_user_df = hits_df.groupBy("day", "user_id").agg(
        F.expr("count(*) AS all_hits"),
        F.expr(f"count_if({IS_LATE}) AS late"),
        F.expr(f"max({DAYS_LATE}) AS days_late"),
    )
    agg_exprs = [
        "sum(all_hits) AS hits",
        "sum(late) AS late_hits",
        "count(user_id) AS active_users",
        "count(user_id) FILTER (WHERE late = all_hits) AS missed_users",
        "greatest(max(days_late), 0) AS max_days_late",
    ]
    return per_user_df.groupBy("day").agg(*map(F.expr, agg_exprs))
