"""Game fact table definitions, transformations from box score rows, and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.text import parse_minutes, contains_code
from varve.functions.tiers import assign_tier
from varve.operators.audits import key_violations
from varve.operators.dedup import keep_first
from varve.operators.joins import join_lookup, join_small_lookup
from varve.plans.players.model import POINTS_THRESHOLDS
from varve.sources.raw import BOX_SCORE_MEASURES, SCHEMAS
from varve.sources.tables import TableSpec

LINE_KEY = ("game_id", "team_id", "player_id")

# The fact table's primary key, and the matching source columns after joining the game headers.
FACT_KEY = ("dim_game_date", "dim_team_id", "dim_player_id")
DATED_KEY = ("game_date_est", "team_id", "player_id")

# Forward, centre and guard; players on the bench have no position.
START_POSITIONS = ("F", "C", "G")

# Maps each absence flag to the code in the comment column that sets it.
ABSENCE_CODES = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}

GAME_FACTS = TableSpec(
    name="fct_game_details",
    schema={
        "dim_game_date": "date",
        "dim_season": "int",
        "dim_team_id": "bigint",
        "dim_player_id": "bigint",
        "dim_player_name": "string",
        "dim_start_position": "string",
        "dim_is_playing_at_home": "boolean",
        **{f"dim_{flag}": "boolean" for flag in ABSENCE_CODES},
        "m_minutes": "double",
        **{f"m_{measure}": "int" for measure in BOX_SCORE_MEASURES},
    },
    key=FACT_KEY,
    partition_by="dim_season",
    shard_by=("dim_game_date",),
)

REJECTED_FACTS = TableSpec(
    name="fct_game_details_quarantine",
    schema={"problem": "string", "game_id": "bigint", **GAME_FACTS.schema},
    partition_by="dim_season",
    shard_by=("dim_game_date",),
)

TEAMS = TableSpec("teams", SCHEMAS["teams"])

_FACT_KEY_ALIASES = [f"{source} AS {name}" for source, name in zip(DATED_KEY, FACT_KEY)]


def join_game_headers(details: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per game, team and player, joined to the game's earliest header.

    Both sides are deduplicated before the join to avoid fan-out and skew from duplicate rows.
    Rows without a matching game are dropped.
    """
    return join_lookup(
        keep_first(details, LINE_KEY), keep_first(games, ["game_id"]), ["game_id"]
    )


def find_fact_key_violations(details: DataFrame, games: DataFrame) -> DataFrame:
    """Find null and duplicate fact keys in the raw sources, reading only the key columns."""
    game_dates = games.select("game_id", "game_date_est")
    box_scores = join_game_headers(details.select(*LINE_KEY), game_dates)
    return key_violations(box_scores.selectExpr(*_FACT_KEY_ALIASES), FACT_KEY)


def build_candidate_facts(box_scores: DataFrame) -> DataFrame:
    """Map dated box score rows to the fact schema, plus ``game_id`` and a ``problem`` column.

    ``problem`` holds the key violation, if any; every row of a duplicate key is flagged. The input
    must already be deduplicated, so rows sharing a key are one player's games on the same date.
    Rows with a null date are always rejected, and are also partitioned by game to avoid skew.
    """
    derived_columns = {
        f"dim_{flag}": contains_code("comment", code)
        for flag, code in ABSENCE_CODES.items()
    }
    derived_columns["m_minutes"] = parse_minutes("`min`")
    facts = box_scores.withColumns(derived_columns).selectExpr(
        "game_id",
        *_FACT_KEY_ALIASES,
        *(
            f"{name} AS dim_{name}"
            for name in ("season", "player_name", "start_position")
        ),
        "team_id = home_team_id AS dim_is_playing_at_home",
        *derived_columns,
        *(f"{measure} AS m_{measure}" for measure in BOX_SCORE_MEASURES),
    )
    key_window = (
        f"PARTITION BY {', '.join(FACT_KEY)}, if(dim_game_date IS NULL, game_id, NULL)"
    )
    problem_sql = f"""CASE WHEN dim_game_date IS NULL THEN 'null_key'
                       WHEN count(*) OVER ({key_window}) > 1 THEN 'duplicate_key' END"""
    return facts.withColumn("problem", F.expr(problem_sql))


def build_candidates_from_sources(details: DataFrame, games: DataFrame) -> DataFrame:
    """Build all candidate facts from the raw sources."""
    return build_candidate_facts(join_game_headers(details, games))


def filter_valid_facts(candidates: DataFrame) -> DataFrame:
    """Return the candidate facts that pass key validation."""
    return candidates.filter("problem IS NULL")


def rejected(candidates: DataFrame) -> DataFrame:
    """Return the candidate facts that fail key validation and should be quarantined."""
    return candidates.filter("problem IS NOT NULL")


def join_teams(facts: DataFrame, teams: DataFrame) -> DataFrame:
    """Join each fact to every matching team row, dropping facts without a match."""
    team_lookup = teams.withColumnRenamed("team_id", "dim_team_id")
    return join_small_lookup(facts, team_lookup, ["dim_team_id"])


def home_away_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate facts by player name and home/away, sorted by descending not-with-team rate."""
    agg_exprs = [
        "count(*) AS num_games",
        "sum(m_pts) AS total_points",
        "count_if(dim_not_with_team) AS bailed_num",
        "count_if(dim_not_with_team) / count(*) AS bail_pct",
    ]
    group_columns = ["dim_player_name", "dim_is_playing_at_home"]
    return (
        facts.groupBy(*group_columns)
        .agg(*map(F.expr, agg_exprs))
        .orderBy(F.desc("bail_pct"), *group_columns)
    )


def compute_season_averages(facts: DataFrame) -> DataFrame:
    """Compute each player's season averages over games played, and assign a scoring class."""
    games_played = facts.filter("m_pts IS NOT NULL AND dim_season IS NOT NULL")
    agg_exprs = [
        "count(*) AS gp",
        *(f"avg(m_{name}) AS {name}" for name in ("pts", "reb", "ast")),
    ]
    return (
        games_played.groupBy(
            F.expr("dim_player_id AS player_id"), F.expr("dim_season AS season")
        )
        .agg(*map(F.expr, agg_exprs))
        .withColumn("scoring_class", assign_tier("pts", POINTS_THRESHOLDS))
    )


def aggregate_team_seasons(facts: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate facts by season for each team in ``teams``; ``facts`` must include ``game_id``."""
    agg_exprs = [
        "count(DISTINCT game_id) AS games",
        "count(DISTINCT game_id) FILTER (WHERE dim_is_playing_at_home) AS home_games",
        "count(DISTINCT dim_player_id) AS players",
        "coalesce(sum(m_pts), 0) AS total_points",
        *(f"count_if(dim_{flag}) AS {flag}" for flag in ABSENCE_CODES),
    ]
    by_team_season = facts.groupBy(
        F.expr("dim_team_id AS team_id"), F.expr("dim_season AS season")
    )
    nicknames = teams.groupBy("team_id").agg(F.expr("min(nickname) AS nickname"))
    summary = join_small_lookup(
        by_team_season.agg(*map(F.expr, agg_exprs)), nicknames, ["team_id"]
    )
    return summary.selectExpr(
        "team_id", "season", "nickname", "* EXCEPT (team_id, season, nickname)"
    )
