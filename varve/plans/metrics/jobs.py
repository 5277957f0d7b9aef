"""Daily upserts, backfills and repairs of the monthly array tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.dates import date_sql, days_between, month_end, month_of
from varve.operators.dedup import upsert
from varve.operators.profiles import distinct_periods, period_range
from varve.operators.reduced import MonthlyArrays
from varve.plans.hits import between, filter_on_day, filter_through_day, filter_visits
from varve.plans.metrics import model
from varve.plans.periodic import BACKFILLED_THROUGH, LOADED_THROUGH
from varve.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class MonthlyLoad:
    """Loader for one monthly array table.

    ``hits`` holds the source hits, and ``count`` aggregates any subset of them into daily rows. If
    the table holds several metrics, the loader only updates those in ``metrics``, each of which has
    its own watermark (last loaded day).
    """

    table: Table
    shape: MonthlyArrays
    hits: DataFrame
    count: Callable[..., DataFrame]
    metrics: tuple[str, ...] = ()

    @property
    def scope(self) -> str:
        """The SQL predicate that selects the rows managed by this loader."""
        return (
            f"metric_name IN ({', '.join(map(repr, self.metrics))})"
            if self.metrics
            else "true"
        )

    def latest(self) -> date | None:
        """Return the last day loaded for all metrics; watermarks are committed with the rows."""
        return self._noted(LOADED_THROUGH)

    def backfilled_through(self) -> date | None:
        """Return the last day covered by a backfill."""
        return self._noted(BACKFILLED_THROUGH)

    def load(self, day: date) -> None:
        """Upsert one day's counts into its month partition.

        Skipped days are zero-filled, including those at the end of the previously loaded month. A
        metric that was never loaded is backfilled.
        """
        for watermark, loader in self._by_progress().items():
            if watermark is None:
                loader.backfill(day)
            else:
                loader._upsert_day(day, watermark)

    def backfill(self, end_day: date | None = None) -> None:
        """Build all months through ``end_day`` (default: the day of the latest hit) in one job.

        A metric loaded past that day is rebuilt through its watermark, so arrays never shrink.
        """
        if (end_day := end_day or period_range(self.hits, "day")[1]) is None:
            return
        for watermark, loader in self._by_progress().items():
            cutoff = max(end_day, watermark or end_day)
            metadata = loader._notes(LOADED_THROUGH, cutoff) | loader._notes(
                BACKFILLED_THROUGH, cutoff
            )
            df = self.shape.build(loader._days_of(self.hits), cutoff)
            self.table.replace(loader._with_others(df), notes=metadata)

    def reload_month(self, day: date) -> None:
        """Overwrite the month containing ``day`` from the current hits, even if there are none."""
        month = month_of(day)
        for watermark, loader in self._loaded().items():
            counts = loader._days_of(between(self.hits, month, month_end(month)))
            self.table.replace(
                loader._with_others(self.shape.build(counts, watermark), [month]),
                [month],
            )

    def reload_from(self, start_day: date) -> None:
        """Recompute the loaded days from ``start_day`` onward, leaving earlier days unchanged."""
        for watermark, loader in self._loaded().items():
            if months := sorted(
                {month_of(day) for day in days_between(start_day, watermark)}
            ):
                stored = self.shape.pad(
                    self.table.read(months).filter(loader.scope), watermark
                )
                rebuilt = self.shape.build(
                    loader._days_of(between(self.hits, start_day, watermark)), watermark
                )
                df = self.shape.combine(
                    self.shape.clear_from(stored, start_day).unionByName(rebuilt)
                )
                self.table.replace(loader._with_others(df, months), months)

    def repair(self, late_hits: DataFrame) -> None:
        """Recompute the loaded counts affected by late hits, which must already be in ``hits``.

        Distinct counts are not additive, and recomputing also makes the repair idempotent.
        """
        for watermark, loader in self._loaded().items():
            if days := distinct_periods(
                filter_through_day(late_hits, watermark), "day"
            ):
                loader._recount(late_hits, days, watermark)

    def totals(self, days: list[date]) -> DataFrame:
        """Return the month-to-date hit total per ``load_day`` and key, omitting zero totals."""
        hits_col = next(iter(self.shape.arrays))
        mtd_hits = f"slice({hits_col}, 1, dayofmonth(load_day))"
        return (
            self.table.read(map(month_of, days))
            .filter(self.scope)
            .selectExpr(
                "*", f"explode(array({', '.join(map(date_sql, days))})) AS load_day"
            )
            .filter(f"trunc(load_day, 'month') = {self.shape.month}")
            .selectExpr(
                "load_day",
                f"aggregate({mtd_hits}, 0L, (sum, slot) -> sum + slot) AS total",
            )
            .filter("total > 0")
        )

    def _upsert_day(self, day: date, watermark: date) -> None:
        month, cutoff = month_of(day), max(watermark, day)
        stored = self.table.read([month]).filter(self.scope)
        months = [month]
        df = self.shape.load_day(
            stored, self._days_of(filter_on_day(self.hits, day)), day, cutoff
        )
        if watermark < month_end(watermark) < day:
            partial_month = self.table.read([month_of(watermark)]).filter(self.scope)
            df = df.unionByName(self.shape.pad(partial_month, cutoff))
            months.append(month_of(watermark))
        metadata = self._notes(LOADED_THROUGH, cutoff)
        self.table.replace(
            self._with_others(df, months), months, metadata, joined_with=[month]
        )

    def _recount(self, late_hits: DataFrame, days: list[date], watermark: date) -> None:
        recomputed = self._days_of(
            self.hits.filter(f"day IN ({', '.join(map(date_sql, days))})")
        )
        affected = recomputed.join(
            self._days_of(late_hits), [*self.shape.key, "day"], "left_semi"
        )
        months = sorted({month_of(day) for day in days})
        stored = self.table.read(months).filter(self.scope)
        df = upsert(
            stored, self.shape.correct(stored, affected, watermark), self.table.spec.key
        )
        self.table.replace(self._with_others(df, months), months)

    def _days_of(self, hits: DataFrame) -> DataFrame:
        return self.count(hits, self.metrics) if self.metrics else self.count(hits)

    def _by_progress(self) -> dict[date | None, MonthlyLoad]:
        """Group the metrics by watermark and return one loader per group."""
        metric_groups = defaultdict(tuple)
        for metric in self.metrics:
            metric_groups[replace(self, metrics=(metric,)).latest()] += (metric,)
        loaders = {
            day: replace(self, metrics=names) for day, names in metric_groups.items()
        }
        return loaders or {self.latest(): self}

    def _loaded(self) -> dict[date, MonthlyLoad]:
        return {
            watermark: loader
            for watermark, loader in self._by_progress().items()
            if watermark
        }

    def _note_names(self, metadata_key: str) -> list[str]:
        return [f"{metric}_{metadata_key}" for metric in self.metrics] or [metadata_key]

    def _notes(self, metadata_key: str, day: date) -> dict[str, str]:
        return dict.fromkeys(self._note_names(metadata_key), str(day))

    def _noted(self, metadata_key: str) -> date | None:
        watermarks = list(map(self.table.notes().get, self._note_names(metadata_key)))
        return date.fromisoformat(min(watermarks)) if all(watermarks) else None

    def _with_others(
        self, df: DataFrame, months: list[date] | None = None
    ) -> DataFrame:
        return self.table.read(months).filter(f"NOT ({self.scope})").unionByName(df)


def build_user_metrics_load(
    hits: DataFrame, warehouse: Warehouse, metrics: Sequence[str] = ("site_hits",)
) -> MonthlyLoad:
    """Build the loader for the monthly arrays of the given user metrics."""
    if not metrics or not set(metrics) <= set(model.USER_METRICS):
        raise ValueError(
            f"choose metrics among {list(model.USER_METRICS)}, not {list(metrics)}"
        )
    table = warehouse.table(model.ARRAY_METRICS)
    user_hits = hits.filter("user_id IS NOT NULL")
    return MonthlyLoad(
        table, model.USER_ARRAYS, user_hits, model.user_days, tuple(metrics)
    )


def build_host_activity_load(hits: DataFrame, warehouse: Warehouse) -> MonthlyLoad:
    """Build the loader for the monthly arrays of hits and unique visitors per host."""
    table = warehouse.table(model.HOST_ACTIVITY)
    return MonthlyLoad(table, model.HOST_ARRAYS, filter_visits(hits), model.host_days)


def read_repaired_host_rows(late_hits: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read the host rows affected by late hits, with the late hit count as ``added_hits``."""
    grouped = filter_visits(late_hits).groupBy(
        "host", F.expr("trunc(day, 'month') AS month")
    )
    late_counts = grouped.agg(F.expr("count(*) AS added_hits"))
    return (
        warehouse.table(model.HOST_ACTIVITY).read().join(late_counts, ["host", "month"])
    )
