"""Load jobs for the actors table and its SCD Type 2 history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from varve.operators.joins import join_small_lookup
from varve.plans.actors import model
from varve.plans.periodic import (
    CumulativeLoad,
    MissingPeriodError,
    find_missing_loads,
    count_by_period,
    read_previous_snapshot,
    read_snapshot,
)
from varve.sources.scratch import materialize
from varve.sources.tables import Table, Warehouse


def build_actors_load(credits: DataFrame, warehouse: Warehouse) -> CumulativeLoad:
    """Create the loader that builds the actors table from film credits."""
    return CumulativeLoad(
        warehouse.table(model.ACTORS), model.DIMENSION, credits, model.entries
    )


@dataclass(frozen=True)
class HistoryLoad:
    """Loader for the SCD Type 2 history, which stores one version per year."""

    table: Table
    actors: Table
    credits: DataFrame

    def latest(self) -> int | None:
        """Return the year of the latest complete history version, if any."""
        return self.table.latest()

    def load(self, year: int) -> None:
        """Write a year's history by merging its actors snapshot with the previous version."""
        if (previous := read_previous_snapshot(self.table, year)) is None:
            self.backfill(year)
        else:
            snapshot = read_snapshot(self.actors, year)
            self.table.replace(model.HISTORY.merge(previous, snapshot, year), [year])

    def backfill(self, year: int) -> None:
        """Build a history version from stored snapshots, or from credits if any year is missing."""
        if _missing_years(self.actors, year):
            self.table.replace(model.history(self.credits, year), [year])
        else:
            self.table.replace(_backfill_history(self.actors, year), [year])

    def restate(self, late_credits: DataFrame, year: int) -> DataFrame:
        """Rebuild a history version for actors with late-arriving credits and return the diff.

        ``self.credits`` must already include the late-arriving credits.
        """
        existing = read_snapshot(self.table, year)
        affected_actors = materialize(late_credits.select("actorid").distinct())
        self.table.replace(
            model.rebuild_actor_history(existing, self.credits, affected_actors, year),
            [year],
        )
        versions = existing, self.table.read([year])
        affected_histories = (
            join_small_lookup(df, affected_actors, ["actorid"], "left_semi")
            for df in versions
        )
        return model.HISTORY.difference(*affected_histories)


def build_history_load(credits: DataFrame, warehouse: Warehouse) -> HistoryLoad:
    """Create the loader for the actors history table."""
    tables = warehouse.table(model.ACTORS_HISTORY), warehouse.table(model.ACTORS)
    return HistoryLoad(*tables, credits)


def catch_up(
    credits: DataFrame,
    warehouse: Warehouse,
    target_year: int,
    max_loads: int | None = None,
) -> None:
    """Load the snapshot and then the history for each missing year through ``target_year``.

    If a run is interrupted or reaches ``max_loads`` writes, the next run resumes from there.
    """
    loaders = [
        build_actors_load(credits, warehouse),
        build_history_load(credits, warehouse),
    ]
    for year, loader in find_missing_loads(loaders, target_year)[:max_loads]:
        loader.load(year)


def rebuild_history(warehouse: Warehouse, year: int) -> None:
    """Rebuild the history version for ``year`` using only the stored actors snapshots."""
    history = _backfill_history(warehouse.table(model.ACTORS), year)
    warehouse.table(model.ACTORS_HISTORY).replace(history, [year])


def roll_back(warehouse: Warehouse, year: int) -> DataFrame:
    """Roll back to ``year`` and classify how each row of the pre-rollback history changed.

    Later history versions are dropped last, so an interrupted rollback can be safely rerun.
    """
    actors, history = map(warehouse.table, (model.ACTORS, model.ACTORS_HISTORY))
    old_history = history.read_latest()
    rebuild_history(warehouse, year)
    for table in (actors, history):
        table.drop([partition for partition in table.partitions() if partition > year])
    return model.classify_interval_changes(old_history, history.read([year]))


def restate(credits: DataFrame, late_credits: DataFrame, warehouse: Warehouse) -> None:
    """Restate the stored snapshots and the latest history for actors with late-arriving credits."""
    build_actors_load(credits, warehouse).restate(model.entries(late_credits))
    history_loader = build_history_load(credits, warehouse)
    if (year := history_loader.latest()) is not None:
        history_loader.restate(late_credits, year)


def stored_years_report(warehouse: Warehouse) -> DataFrame:
    """Return summary counts per year for the actors and history tables."""
    actor_counts = count_by_period(
        warehouse.table(model.ACTORS),
        "count(*) AS actors",
        "count_if(is_active) AS active_actors",
        "count_if(quality_class = 'star') AS star_actors",
        "sum(size(films.votes)) AS credits",
    )
    history_counts = count_by_period(
        warehouse.table(model.ACTORS_HISTORY),
        "count(*) AS history_rows",
        "count_if(start_date = current_year) AS opened_rows",
    )
    return actor_counts.join(history_counts, "current_year", "full").fillna(0)


def _missing_years(actors: Table, year: int) -> list[int]:
    return sorted(set(range(model.FIRST_YEAR, year + 1)) - set(actors.partitions()))


def _backfill_history(actors: Table, year: int) -> DataFrame:
    if missing := _missing_years(actors, year):
        raise MissingPeriodError(
            f"{actors.spec.name} has no complete load for {missing[0]}"
        )
    return model.HISTORY.backfill(actors.read(range(model.FIRST_YEAR, year + 1)), year)
