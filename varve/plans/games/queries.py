"""Box score jobs and reports, each run end to end from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from varve.operators.audits import domain_violations
from varve.operators.dedup import find_duplicate_keys, keep_first
from varve.plans.games import jobs, model
from varve.sources.raw import SCHEMAS, read_source
from varve.sources.tables import Warehouse


def game_details_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the keys that violate the grain of one row per game, team and player."""
    return find_duplicate_keys(
        read_source(spark, source_dir, "game_details"), model.LINE_KEY
    )


def game_details_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate box scores, keeping one whole row per game, team and player."""
    return keep_first(read_source(spark, source_dir, "game_details"), model.LINE_KEY)


def game_details_earliest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one box score row per key, with the earliest date recorded for its game."""
    box_scores = model.join_game_headers(*_read_details_and_games(spark, source_dir))
    return box_scores.selectExpr("game_date_est", *SCHEMAS["game_details"])


def start_position_domain_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count start positions other than forward, centre and guard."""
    details = read_source(spark, source_dir, "game_details")
    return domain_violations(details, "start_position", model.START_POSITIONS)


def game_facts_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null and duplicate keys that would violate the fact table's primary key."""
    violations = model.find_fact_key_violations(
        *_read_details_and_games(spark, source_dir)
    )
    return violations.withColumnRenamed("row_count", "fact_count")


def game_facts_load(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Load and return the game fact table, partitioned by season; quarantine rejected rows."""
    warehouse = Warehouse(spark, table_dir)
    jobs.load_facts(*_read_details_and_games(spark, source_dir), warehouse)
    return warehouse.table(model.GAME_FACTS).read()


def game_facts_quarantine(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Load the game facts and return the quarantined rows with their game and rejection reason."""
    warehouse = Warehouse(spark, table_dir)
    jobs.load_facts(*_read_details_and_games(spark, source_dir), warehouse)
    rejected = warehouse.table(model.REJECTED_FACTS).read()
    return rejected.selectExpr(
        "problem", "game_id", *model.FACT_KEY, "dim_player_name", "m_pts"
    )


def game_facts_with_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the main game fact columns enriched with team abbreviation, nickname and city."""
    teams = read_source(spark, source_dir, "teams")
    return model.join_teams(_facts(spark, source_dir), teams).selectExpr(
        "dim_game_date",
        "dim_season",
        "dim_team_id",
        "dim_player_id",
        "dim_player_name",
        "dim_is_playing_at_home",
        "m_pts",
        "m_reb",
        "m_ast",
        "abbreviation",
        "nickname",
        "city",
    )


def player_home_away_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each player's games, points and not-with-team rate, split by home and away."""
    return model.home_away_rollup(_facts(spark, source_dir))


def player_seasons_from_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll game facts up to each player's averages and scoring class per season."""
    return model.compute_season_averages(_facts(spark, source_dir))


def team_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each team's season: games, players, points and absences."""
    return model.aggregate_team_seasons(
        _facts(spark, source_dir), read_source(spark, source_dir, "teams")
    )


def _read_details_and_games(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "game_details"), read_source(
        spark, source_dir, "games"
    )


def _facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.filter_valid_facts(
        model.build_candidates_from_sources(*_read_details_and_games(spark, source_dir))
    )
