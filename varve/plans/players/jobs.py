"""Jobs that load and read the players table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.profiles import period_range
from varve.plans.periodic import (
    CumulativeLoad,
    find_missing_loads,
    count_by_period,
    read_previous_snapshot,
    read_snapshot,
)
from varve.plans.players import model
from varve.sources.tables import Warehouse


def build_players_load(seasons: DataFrame, warehouse: Warehouse) -> CumulativeLoad:
    """Build the loader that populates the players table from season rows."""
    table = warehouse.table(model.PLAYERS)
    return CumulativeLoad(
        table, model.DIMENSION, seasons, model.entries, model.with_idle_years
    )


def backfill(
    seasons: DataFrame, warehouse: Warehouse, at_least_through: int | None = None
) -> None:
    """Backfill all source seasons in one job, extending to ``at_least_through`` if it is later."""
    min_season, max_season = period_range(seasons, "season")
    if min_season is not None:
        end_season = (
            max_season
            if at_least_through is None
            else max(max_season, at_least_through)
        )
        build_players_load(seasons, warehouse).backfill(min_season, end_season)


def catch_up(
    seasons: DataFrame, warehouse: Warehouse, max_loads: int | None = None
) -> None:
    """Incrementally load the missing seasons in order, each from the previous snapshot.

    If a run is interrupted or stops after ``max_loads`` seasons, the next run resumes from there.
    """
    min_season, max_season = period_range(seasons, "season")
    if min_season is None:
        return
    loader = build_players_load(seasons, warehouse)
    for season, _ in find_missing_loads([loader], max_season, start=min_season)[
        :max_loads
    ]:
        loader.load(season)


def load_history(seasons: DataFrame, warehouse: Warehouse, season: int) -> None:
    """Merge a season's snapshot into the SCD Type 2 history; the initial load is a backfill."""
    history = warehouse.table(model.PLAYERS_HISTORY)
    if (previous := read_previous_snapshot(history, season)) is None:
        history.replace(model.history(seasons, season), [season])
    else:
        snapshot = read_snapshot(warehouse.table(model.PLAYERS), season)
        states = snapshot.selectExpr("*", "years_since_last_season = 0 AS is_active")
        history.replace(model.HISTORY.merge(previous, states, season), [season])


def read_players_as_of(
    warehouse: Warehouse, season: int, player_name: str | None = None
) -> DataFrame:
    """Read a season's snapshot, optionally for one player, scanning only that partition."""
    snapshot = warehouse.table(model.PLAYERS).read([season])
    return (
        snapshot
        if player_name is None
        else snapshot.filter(F.col("player_name") == player_name)
    )


def summarize_stored_seasons(warehouse: Warehouse) -> DataFrame:
    """Summarize each stored season, counting new, continuing, returning and inactive players."""
    is_active = "years_since_last_season = 0"
    previous_season = "try_element_at(season_stats.season, -2)"
    return count_by_period(
        warehouse.table(model.PLAYERS),
        "count(*) AS players",
        f"count_if({is_active} AND {previous_season} IS NULL) AS new_players",
        f"count_if({is_active} AND {previous_season} = current_season - 1) AS continuing",
        f"count_if({is_active} AND {previous_season} < current_season - 1) AS returned",
        f"count_if(NOT {is_active}) AS idle",
        "count_if(scoring_class = 'star') AS stars",
        "sum(size(season_stats.season)) AS history_entries",
    )
