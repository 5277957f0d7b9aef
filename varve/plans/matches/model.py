"""Match table specs and analytics transformations.

A *line* is a player's stat line: a match details row joined to its match header. Its *awards* are
the medals that the player won in that match, one row per medal type. Joining the two fans a line
out to one row per award, so each measure is aggregated at its own grain to avoid double counting.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.dedup import keep_first
from varve.operators.joins import join_small_lookup
from varve.sources.raw import SCHEMAS
from varve.sources.tables import TableSpec

LINE_KEY = ["match_id", "player_id"]
MATCH_BUCKETS = 16
SPREE_MEDAL = "Killing Spree"

# The three match fact tables, in Matches field order. Hot matches are stored in a separate
# partition because they would skew their buckets.
ORDINARY, HOT = 0, 1
MATCH_TABLES = tuple(
    TableSpec(
        name=name,
        schema={**SCHEMAS[name], "is_hot": "int"},
        partition_by="is_hot",
        bucket_by=("match_id",),
        buckets=MATCH_BUCKETS,
    )
    for name in ("match_headers", "match_details", "medals_matches_players")
)

LINES_WITH_AWARDS = TableSpec(
    name="match_lines_with_awards",
    schema={
        "match_id": "string",
        "player_id": "string",
        "medal_id": "string",
        "playlist_id": "string",
        "map_id": "string",
        "kills": "int",
        "medal_count": "int",
    },
)

WINNERS = TableSpec(
    name="match_winners",
    schema={
        "question": "string",
        "winner_id": "string",
        "winner_name": "string",
        "value": "double",
    },
)


@dataclass(frozen=True)
class Matches:
    """Match headers, player details and medals won, from raw sources or warehouse tables."""

    headers: DataFrame
    details: DataFrame
    medals_won: DataFrame

    def lines(self) -> DataFrame:
        """Join player details to match headers to add the playlist and map."""
        return self.details.join(self.headers, "match_id")

    def awards(self) -> DataFrame:
        """Inner join stat lines to awards, returning one row per award."""
        return self.lines().join(self.medals_won, LINE_KEY)

    def lines_with_awards(self) -> DataFrame:
        """Left join stat lines to awards; a line without awards appears once."""
        return self.lines().join(self.medals_won, LINE_KEY, "left")

    def line_totals(self) -> DataFrame:
        """Return one row per stat line, with its total medal count as ``medals``."""
        medal_totals = self.medals_won.groupBy(*LINE_KEY).agg(
            F.expr("sum(medal_count) AS medals")
        )
        return (
            self.lines()
            .join(medal_totals, LINE_KEY, "left")
            .selectExpr(
                *LINE_KEY, "playlist_id", "map_id", "kills", "nvl(medals, 0) AS medals"
            )
        )


def with_map_names(df: DataFrame, maps: DataFrame) -> DataFrame:
    """Add ``map_name``, preserving the row count by using the minimum name for each map."""
    map_names = maps.groupBy("map_id").agg(F.expr("min(map_name) AS map_name"))
    return join_small_lookup(df, map_names, ["map_id"], "left")


def with_medal_names(df: DataFrame, medals: DataFrame) -> DataFrame:
    """Add ``medal_name``, which is null for medals missing from the lookup table."""
    return join_small_lookup(df, medals, ["medal_id"], "left")


def enrich_awards(matches: Matches, medals: DataFrame, maps: DataFrame) -> DataFrame:
    """Add medal and map names to every award with a match header, even if it has no stat line."""
    match_awards = matches.medals_won.join(matches.headers, "match_id")
    return with_map_names(with_medal_names(match_awards, medals), maps).selectExpr(
        *LINE_KEY, "medal_id", "medal_name", "medal_count", "map_id", "map_name"
    )


def lines_with_sprees(matches: Matches, medals: DataFrame) -> DataFrame:
    """Return one row per stat line, with its Killing Spree count as ``sprees`` (null if none)."""
    awards = with_medal_names(matches.medals_won, medals).filter(
        F.col("medal_name") == SPREE_MEDAL
    )
    spree_totals = awards.groupBy(*LINE_KEY).agg(F.expr("sum(medal_count) AS sprees"))
    return matches.lines().join(spree_totals, LINE_KEY, "left")


def compute_winners(stat_lines: DataFrame, maps: DataFrame) -> DataFrame:
    """Find the top player by mean kills, the most played playlist and map, and the top spree map.

    Grouping sets by player and by match compute all four in one pass over the stat lines, which
    must include ``sprees``.
    """
    player_cols = ["player_id"]
    match_cols = ["match_id", "playlist_id", "map_id"]
    aggregated = stat_lines.groupingSets(
        [player_cols, match_cols], *player_cols, *match_cols
    ).agg(F.expr("avg(kills) AS mean_kills"), F.expr("sum(sprees) AS sprees"))
    scores = aggregated.selectExpr(
        """stack(4, 'top_player', player_id, NULL, mean_kills,
                    'top_playlist', playlist_id, NULL, 1D,
                    'top_map', map_id, map_id, 1D,
                    'top_killing_spree_map', map_id, map_id, double(sprees))
           AS (question, winner_id, map_id, score)"""
    ).filter("winner_id IS NOT NULL AND score IS NOT NULL")
    totals = scores.groupBy("question", "winner_id", "map_id").agg(
        F.expr("sum(score) AS value")
    )
    winners = keep_first(totals, ["question"], ["value DESC", "winner_id"])
    return with_map_names(winners, maps).selectExpr(
        "question", "winner_id", "map_name AS winner_name", "value"
    )


def build_player_profiles(matches: Matches) -> DataFrame:
    """Compute each player's match count, mean kills, medal counts and most played map."""
    awards = matches.medals_won.groupBy(*LINE_KEY).agg(
        F.expr("sum(medal_count) AS won"), F.expr("collect_list(medal_id) AS types")
    )
    stat_lines = matches.lines().join(awards, LINE_KEY, "left")
    # Exploding repeats a stat line per medal type; use only its first row to avoid double counting.
    first_row_filter = "FILTER (WHERE zeroifnull(place) = 0)"
    per_map = (
        stat_lines.selectExpr("*", "posexplode_outer(types) AS (place, medal_id)")
        .groupBy("player_id", "map_id")
        .agg(
            F.expr(f"count(*) {first_row_filter} AS lines"),
            F.expr(f"sum(kills) {first_row_filter} AS kills"),
            F.expr(f"count(kills) {first_row_filter} AS scored"),
            F.expr(f"sum(won) {first_row_filter} AS won"),
            F.expr("collect_set(medal_id) AS types"),
        )
    )
    return per_map.groupBy("player_id").agg(
        F.expr("sum(lines) AS match_count"),
        F.expr("try_divide(sum(kills), sum(scored)) AS avg_kills"),
        F.expr("zeroifnull(sum(won)) AS total_medals"),
        F.expr(
            "bigint(size(array_distinct(flatten(collect_list(types))))) AS medal_types"
        ),
        F.expr(
            "min_by(map_id, (-lines, map_id)) FILTER (WHERE map_id IS NOT NULL) AS top_map_id"
        ),
    )


def aggregate_playlist_map_totals(matches: Matches, maps: DataFrame) -> DataFrame:
    """Aggregate match, player, kill and medal counts by playlist and map."""
    agg_exprs = {
        "match_count": "count(DISTINCT match_id)",
        "players": "count(DISTINCT player_id)",
        "total_kills": "coalesce(sum(kills), 0)",
        "total_medals": "sum(medals)",
    }
    totals = (
        matches.line_totals()
        .groupBy("playlist_id", "map_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    return with_map_names(totals, maps).selectExpr(
        "playlist_id", "map_id", "map_name", *agg_exprs
    )


def find_top_maps_by_medal(
    matches: Matches, medals: DataFrame, maps: DataFrame
) -> DataFrame:
    """Find the map with the most awards for each medal name, breaking ties by lowest map ID."""
    per_map = (
        with_medal_names(matches.awards(), medals)
        .filter(
            "medal_name IS NOT NULL AND map_id IS NOT NULL AND medal_count IS NOT NULL"
        )
        .groupBy("medal_name", "map_id")
        .agg(F.expr("sum(medal_count) AS won"))
    )
    top_maps = per_map.groupBy("medal_name").agg(
        F.expr("min_by(map_id, (-won, map_id)) AS map_id"),
        F.expr("max(won) AS awards"),
        F.expr("sum(won) AS all_awards"),
    )
    return with_map_names(top_maps, maps).selectExpr(
        "medal_name", "map_id", "map_name", "awards", "all_awards"
    )
