"""Shared logic for tables that are loaded incrementally by year, season or day."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.dates import ONE_DAY
from varve.operators.cumulative import CumulativeDimension
from varve.operators.joins import join_small_lookup
from varve.operators.profiles import period_range
from varve.sources.scratch import materialized
from varve.sources.tables import Table

Period = int | date

# Table metadata keys for the watermarks: the last day loaded and the last day backfilled.
LOADED_THROUGH = "loaded_through"
BACKFILLED_THROUGH = "backfilled_through"


class MissingPeriodError(LookupError):
    """Raised when a job requires a period that is not fully loaded."""


class PeriodicLoad(Protocol):
    """Interface for loading a table one period at a time."""

    table: Table

    def latest(self) -> Period | None:
        """Return the latest fully loaded period, based on the table's stored state."""

    def load(self, period: Period) -> None:
        """Load one period. If the table is empty, load all data through that period."""


@dataclass(frozen=True)
class CumulativeLoad:
    """Loader for a cumulative dimension.

    ``entries_of`` transforms rows of ``source``, which must contain the dimension's key columns,
    into entries. ``finish`` adds derived columns to a snapshot.
    """

    table: Table
    dimension: CumulativeDimension
    source: DataFrame
    entries_of: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda snapshot: snapshot

    @property
    def entries(self) -> DataFrame:
        """The dimension entries for the entire source."""
        return self.entries_of(self.source)

    def latest(self) -> int | None:
        """Return the period of the latest complete snapshot."""
        return self.table.latest()

    def load(self, period: int) -> None:
        """Write a period's snapshot by merging its entries into the previous snapshot.

        The initial snapshot is built from all entries to date, so a table may start in any period.
        """
        if (previous := read_previous_snapshot(self.table, period)) is not None:
            snapshot = self.dimension.advance(previous, self.entries, period)
        else:
            snapshot = self.dimension.snapshot(self.entries, period)
        self.table.replace(self.finish(snapshot), [period], joined_with=[period - 1])

    def backfill(self, start: int, end: int) -> None:
        """Write the snapshots for all periods from ``start`` to ``end``, inclusive, in one job."""
        period_col = self.dimension.period
        snapshots = self.dimension.snapshots(self.entries, end).filter(
            f"{period_col} >= {start}"
        )
        # Rebalance to write a few large files per period and spread a long history across tasks.
        self.table.replace(
            self.finish(snapshots).hint("rebalance", period_col), range(start, end + 1)
        )

    def restate(self, late_entries: DataFrame) -> None:
        """Rebuild the stored rows for keys with late entries, which must already be in the source.

        Snapshots from before the earliest late entry are not rewritten.
        """
        key_cols = list(self.dimension.key)
        period_col = self.dimension.period
        earliest, _ = period_range(late_entries, period_col)
        if earliest is None or not (
            stale := [p for p in self.table.partitions() if p >= earliest]
        ):
            return
        with materialized(late_entries.select(*key_cols).distinct()) as late_keys:
            affected = self.entries_of(
                join_small_lookup(self.source, late_keys, key_cols, "left_semi")
            )
            rebuilt = self.dimension.snapshots(affected, stale[-1]).filter(
                F.col(period_col).isin(stale)
            )
            unaffected = join_small_lookup(
                self.table.read(stale), late_keys, key_cols, "left_anti"
            )
            self.table.replace(
                unaffected.unionByName(self.finish(rebuilt).select(unaffected.columns)),
                stale,
            )


def read_snapshot(table: Table, period: Period) -> DataFrame:
    """Read a period's snapshot, raising ``MissingPeriodError`` if it is not fully loaded."""
    if period not in table.partitions():
        raise MissingPeriodError(f"{table.spec.name} has no complete load for {period}")
    return table.read([period])


def read_previous_snapshot(table: Table, period: Period) -> DataFrame | None:
    """Read the previous period's snapshot; return None if no earlier one exists, raise on a gap."""
    if not any(partition < period for partition in table.partitions()):
        return None
    return read_snapshot(table, period - _step(period))


def find_missing_loads(
    loaders: Sequence[PeriodicLoad], target: Period, start: Period | None = None
) -> list[tuple[Period, PeriodicLoad]]:
    """List the missing (period, loader) pairs through ``target``, by period and then input order.

    An empty table starts at the earliest resume point of the other tables. If all are empty, they
    start at ``start``, which defaults to ``target``.
    """
    step = _step(target)
    watermarks = [loader.latest() for loader in loaders]
    resume_points = [
        watermark + step for watermark in watermarks if watermark is not None
    ]
    period = (
        min(*resume_points, target)
        if resume_points
        else (target if start is None else start)
    )
    missing = []
    while period <= target:
        pending = (
            loader
            for loader, last in zip(loaders, watermarks)
            if last is None or last < period
        )
        missing += [(period, loader) for loader in pending]
        period += step
    return missing


def count_by_period(table: Table, *agg_exprs: str) -> DataFrame:
    """Evaluate SQL counts and sums for every stored period, zero-filling empty partitions."""
    column = table.spec.partition_by
    values = ", ".join(f"'{period}'" for period in table.partitions())
    periods = table.spark.sql(
        f"SELECT explode(CAST(array({values}) AS array<{table.spec.schema[column]}>)) AS {column}"
    )
    aggregated = table.read().groupBy(column).agg(*map(F.expr, agg_exprs))
    return periods.join(aggregated, column, "left").fillna(0)


def _step(period: Period) -> timedelta | int:
    return ONE_DAY if isinstance(period, date) else 1
