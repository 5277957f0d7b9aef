"""Daily loads, backfills and repairs of the date-list tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from varve.functions.dates import ONE_DAY, date_sql, days_between
from varve.operators.datelists import DateLists
from varve.operators.profiles import period_range
from varve.plans.activity import model
from varve.plans.hits import between, filter_on_day, filter_through_day
from varve.plans.periodic import (
    BACKFILLED_THROUGH,
    read_previous_snapshot,
    read_snapshot,
)
from varve.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class DateListLoad:
    """Loader for one date-list table; ``lists_of`` aggregates hits into its date lists."""

    table: Table
    shape: DateLists
    hits: DataFrame
    lists_of: Callable[[DataFrame], DataFrame]

    def latest(self) -> date | None:
        """Return the date of the latest complete snapshot, if any."""
        return self.table.latest()

    def backfilled_through(self) -> date | None:
        """Return the last backfilled date, if any."""
        watermark = self.table.notes().get(BACKFILLED_THROUGH)
        return date.fromisoformat(watermark) if watermark else None

    def load(self, day: date) -> None:
        """Write a day's snapshot incrementally from the previous snapshot and that day's hits."""
        if (previous := read_previous_snapshot(self.table, day)) is None:
            self.rebuild(day)
        else:
            previous_partitions = [day - ONE_DAY]
            new_lists = self.table.align(
                self.lists_of(filter_on_day(self.hits, day)), previous_partitions
            )
            date_lists = self.shape.prepend(previous, new_lists)
            self.table.replace(
                _with_snapshot_date(date_lists, day),
                [day],
                joined_with=previous_partitions,
            )

    def load_next(self) -> date | None:
        """Load the next day and return it, or None if the latest snapshot is missing or empty."""
        if (latest := self.latest()) is None or self.table.read([latest]).isEmpty():
            return None
        self.load(latest + ONE_DAY)
        return latest + ONE_DAY

    def rebuild(self, day: date | None = None) -> None:
        """Rebuild one snapshot from the full hit log; ``day`` defaults to the log's last day."""
        day = day or period_range(self.hits, "day")[1]
        if day is not None:
            date_lists = self.lists_of(filter_through_day(self.hits, day))
            self.table.replace(
                _with_snapshot_date(date_lists, day),
                [day],
                {BACKFILLED_THROUGH: str(day)},
            )

    def backfill(self, start_date: date, end_date: date) -> None:
        """Write the snapshots for an inclusive date range in one job."""
        snapshots = self.shape.snapshots(
            self.lists_of(filter_through_day(self.hits, end_date)), start_date, end_date
        )
        self.table.replace(
            snapshots,
            days_between(start_date, end_date),
            {BACKFILLED_THROUGH: str(end_date)},
        )

    def reload_from(self, start_date: date) -> None:
        """Recompute stored snapshots from ``start_date`` in one job, based on the preceding one."""
        if not (days := [day for day in self.table.partitions() if day >= start_date]):
            return
        if (previous := read_previous_snapshot(self.table, days[0])) is None:
            date_lists = self.lists_of(filter_through_day(self.hits, days[-1]))
        else:
            new_lists = self.lists_of(between(self.hits, days[0], days[-1]))
            date_lists = self.shape.prepend(
                previous, self.table.align(new_lists, [days[0] - ONE_DAY])
            )
        snapshots = self.shape.snapshots(date_lists, days[0], days[-1])
        self.table.replace(
            snapshots, days_between(days[0], days[-1]), joined_with=[days[0] - ONE_DAY]
        )

    def repair(self, late_hits: DataFrame, day: date) -> DataFrame:
        """Merge late-arriving hits into a stored snapshot; return it with per-key ``added_dates``."""
        existing = read_snapshot(self.table, day)
        late_lists = self.table.align(
            self.lists_of(filter_through_day(late_hits, day)), [day]
        )
        self.table.replace(
            _with_snapshot_date(self.shape.merge(existing, late_lists), day),
            [day],
            joined_with=[day],
        )
        join_keys = list(self.shape.key)
        dates_col = self.shape.dates
        previous_sizes = existing.selectExpr(
            *join_keys, f"size({dates_col}) AS size_before"
        )
        return (
            self.table.read([day])
            .join(previous_sizes, join_keys, "left")
            .selectExpr(
                *join_keys,
                dates_col,
                f"size({dates_col}) - nvl(size_before, 0) AS added_dates",
                "date",
            )
        )

    def totals(self, days: list[date]) -> DataFrame:
        """Return one row per key and ``load_day``, with its active day count as ``total``."""
        snapshots = self.table.read(days)
        return snapshots.selectExpr(
            "date AS load_day", f"size({self.shape.dates}) AS total"
        )


def build_users_load(hits: DataFrame, warehouse: Warehouse) -> DateListLoad:
    """Create the loader for active dates per user."""
    table = warehouse.table(model.USERS_CUMULATED)
    return DateListLoad(table, model.USER_LISTS, hits, model.user_lists)


def build_hosts_load(hits: DataFrame, warehouse: Warehouse) -> DateListLoad:
    """Create the loader for active dates per host."""
    table = warehouse.table(model.HOSTS_CUMULATED)
    return DateListLoad(table, model.HOST_LISTS, hits, model.host_lists)


def build_devices_load(
    hits: DataFrame, devices: DataFrame, warehouse: Warehouse
) -> DateListLoad:
    """Create the loader for active dates per user, device and browser."""
    table = warehouse.table(model.USER_DEVICES_CUMULATED)
    build_date_lists = partial(model.device_lists, devices=devices)
    return DateListLoad(table, model.DEVICE_LISTS, hits, build_date_lists)


def load_browser_maps(device_lists: DataFrame, warehouse: Warehouse, day: date) -> None:
    """Write each user's map of browser to active dates from the device lists as of ``day``."""
    browser_activity = _with_snapshot_date(model.browser_maps(device_lists), day)
    warehouse.table(model.USER_BROWSERS).replace(browser_activity, [day])


def _with_snapshot_date(snapshot: DataFrame, day: date) -> DataFrame:
    return snapshot.selectExpr("*", f"{date_sql(day)} AS date")
