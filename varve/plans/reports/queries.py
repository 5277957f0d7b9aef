"""Warehouse reports, run end to end from a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.plans.activity.jobs import build_users_load
from varve.plans.games.jobs import load_facts
from varve.plans.games.model import TEAMS
from varve.plans.hits import LATEST_DAY, read_hits
from varve.plans.players.jobs import build_players_load
from varve.plans.players.queries import LATEST_SEASON
from varve.plans.reports.jobs import Reports
from varve.session import run_concurrently
from varve.sources.raw import read_source
from varve.sources.tables import Warehouse


def warehouse_reports(
    spark: SparkSession,
    source_dir: str,
    *,
    earlier_day: date = date(2023, 1, 2),
    day: date = LATEST_DAY,
    earlier_season: int = 1997,
    season: int = LATEST_SEASON,
    player_name: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Load a warehouse, write its reports, and return key metrics for two days and two seasons."""
    warehouse = Warehouse(spark, table_dir)
    days = sorted({earlier_day, day})
    seasons = sorted({earlier_season, season})
    details_df, games_df, teams_df, seasons_df = (
        read_source(spark, source_dir, name)
        for name in ("game_details", "games", "teams", "player_seasons")
    )

    def load_users() -> None:
        for snapshot_day in days:
            build_users_load(read_hits(spark, source_dir), warehouse).rebuild(
                snapshot_day
            )

    def load_players() -> None:
        for snapshot_season in seasons:
            build_players_load(seasons_df, warehouse).backfill(
                snapshot_season, snapshot_season
            )

    def load_games() -> None:
        load_facts(details_df, games_df, warehouse)
        warehouse.table(TEAMS).replace(teams_df)

    run_concurrently(spark, load_users, load_players, load_games)
    reports = Reports(warehouse, player_name)
    reports.write(
        (warehouse.folder / "reports").new_subfolder(f"{day}-").path, day, season
    )
    return reports.key_figures(days, seasons)
