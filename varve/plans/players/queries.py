"""Player jobs and reports, each run end to end from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from varve.operators.profiles import period_range
from varve.plans.players import jobs, model
from varve.sources.raw import read_source
from varve.sources.tables import Warehouse

LATEST_SEASON = 2001


def players_season_load(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON,
    table_dir: str | None = None,
) -> DataFrame:
    """Load the previous season, then load ``season`` incrementally and return its snapshot."""
    loader = jobs.build_players_load(
        _read_seasons(spark, source_dir), Warehouse(spark, table_dir)
    )
    loader.load(season - 1)
    loader.load(season)
    return loader.table.read([season])


def players_cumulative_backfill(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Backfill the players snapshots for all seasons in one job and return them."""
    warehouse = Warehouse(spark, table_dir)
    jobs.backfill(_read_seasons(spark, source_dir), warehouse)
    return warehouse.table(model.PLAYERS).read()


def players_season_replay(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Reset the players table, reload it by season with one restart, and summarize each load."""
    seasons_df = _read_seasons(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    warehouse.table(model.PLAYERS).reset()
    jobs.catch_up(seasons_df, warehouse, max_loads=1)
    jobs.catch_up(seasons_df, warehouse)
    return jobs.summarize_stored_seasons(warehouse)


def players_snapshot_lookup(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = 1997,
    player_name: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill all seasons, then read the players snapshot as of ``season``."""
    warehouse = Warehouse(spark, table_dir)
    jobs.backfill(_read_seasons(spark, source_dir), warehouse, at_least_through=season)
    return jobs.read_players_as_of(warehouse, season, player_name)


def player_history_unnest(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON,
    table_dir: str | None = None,
) -> DataFrame:
    """Load a season's snapshot and explode its history into one row per player and season."""
    loader = jobs.build_players_load(
        _read_seasons(spark, source_dir), Warehouse(spark, table_dir)
    )
    loader.load(season)
    return model.DIMENSION.unnest(loader.table.read([season]))


def star_player_growth(
    spark: SparkSession, source_dir: str, *, season: int = LATEST_SEASON
) -> DataFrame:
    """Rank star players by the ratio of latest-season to first-season points."""
    entries_df = model.entries(_read_seasons(spark, source_dir))
    return model.rank_scoring_growth(model.DIMENSION.snapshot(entries_df, season))


def players_scd_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of scoring class and activity through the last source season."""
    seasons_df = _read_seasons(spark, source_dir)
    _, last_season = period_range(seasons_df, "season")
    return model.history(
        seasons_df, LATEST_SEASON if last_season is None else last_season
    )


def players_scd_incremental(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON,
    table_dir: str | None = None,
) -> DataFrame:
    """Merge a season's stored players snapshot into the previous season's SCD Type 2 history."""
    seasons_df = _read_seasons(spark, source_dir)
    warehouse = Warehouse(spark, table_dir)
    jobs.load_history(seasons_df, warehouse, season - 1)
    jobs.build_players_load(seasons_df, warehouse).load(season)
    jobs.load_history(seasons_df, warehouse, season)
    return warehouse.table(model.PLAYERS_HISTORY).read([season])


def _read_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "player_seasons")
