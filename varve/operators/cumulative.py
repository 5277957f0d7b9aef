"""Cumulative dimensions: one row per entity and period, with the entity's full history to date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CumulativeDimension:
    """Builds cumulative snapshots from per-period entries.

    *Entries* have one row per entity and period in which it was active: the ``key``, the integer
    ``period``, the ``attributes`` and a ``history`` array of that period's items. A *snapshot* has
    the same columns plus ``is_active``. It holds every entity seen so far, with the latest non-null
    value of each attribute and all items, oldest first.
    """

    key: tuple[str, ...]
    period: str
    attributes: tuple[str, ...]
    history: str

    def advance(
        self, previous: DataFrame, entries: DataFrame, period: int
    ) -> DataFrame:
        """Build a snapshot incrementally from the previous one and the given period's entries."""
        current = entries.filter(f"{self.period} = {period}")
        items = ", ".join(
            f"coalesce({side}.{self.history}, array())" for side in ("old", "new")
        )
        return (
            previous.alias("old")
            .join(current.alias("new"), list(self.key), "full")
            .selectExpr(
                *self.key,
                *(
                    f"coalesce(new.{name}, old.{name}) AS {name}"
                    for name in self.attributes
                ),
                f"concat({items}) AS {self.history}",
                f"new.{self.period} IS NOT NULL AS is_active",
                f"{period} AS {self.period}",
            )
        )

    def snapshot(self, entries: DataFrame, period: int) -> DataFrame:
        """Build a snapshot from scratch using all entries up to and including ``period``."""
        by_period = f"sort_array(collect_list(struct({self.period}, {self.history})))"
        agg_exprs = [
            *(
                f"max_by({name}, {self.period}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
                for name in self.attributes
            ),
            f"flatten({by_period}.{self.history}) AS {self.history}",
            f"max({self.period}) = {period} AS is_active",
            f"{period} AS {self.period}",
        ]
        entries_to_date = entries.filter(f"{self.period} <= {period}")
        return entries_to_date.groupBy(*self.key).agg(*map(F.expr, agg_exprs))

    def snapshots(self, entries: DataFrame, end_period: int) -> DataFrame:
        """Build the snapshots of all periods through ``end_period`` with a single shuffle."""
        return self._carry(entries, end_period, "sequence(active_in, holds_until)")

    def turning_points(self, entries: DataFrame, end_period: int) -> DataFrame:
        """Build snapshot rows only for active periods and both ends of each inactive range.

        Nothing changes in between, so these yield the same SCD Type 2 history as all snapshots.
        """
        periods_expr = (
            "array(active_in, least(active_in + 1, holds_until), holds_until)"
        )
        return self._carry(entries, end_period, f"array_distinct({periods_expr})")

    def unnest(self, snapshot: DataFrame) -> DataFrame:
        """Explode the history arrays into one flat row per item, with a 1-based ``position``."""
        items = snapshot.selectExpr(
            *self.key, f"posexplode({self.history}) AS (offset, item)"
        )
        return items.selectExpr(*self.key, "offset + 1 AS position", "item.*")

    def _carry(
        self, entries: DataFrame, end_period: int, periods_expr: str
    ) -> DataFrame:
        """Compute each active period's cumulative state and forward-fill it over ``periods_expr``.

        The window runs before the explode, so it processes far fewer rows than the result has.
        """
        window_spec = f"PARTITION BY {', '.join(self.key)} ORDER BY {self.period}"
        running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        states = entries.filter(f"{self.period} <= {end_period}").selectExpr(
            *self.key,
            *(
                f"last({name}) IGNORE NULLS {running_window} AS {name}"
                for name in self.attributes
            ),
            f"flatten(collect_list({self.history}) {running_window}) AS {self.history}",
            f"{self.period} AS active_in",
            f"lead({self.period}, 1, {end_period + 1}) OVER ({window_spec}) - 1 AS holds_until",
        )
        return states.selectExpr(
            "*", f"explode({periods_expr}) AS {self.period}"
        ).selectExpr(
            *self.key,
            *self.attributes,
            self.history,
            f"{self.period} = active_in AS is_active",
            self.period,
        )


def collect_items(
    facts: DataFrame,
    group: Sequence[str],
    history: str,
    fields: Sequence[str],
    order_by: str,
    aggregates: Sequence[str] = (),
) -> DataFrame:
    """Collect each group's facts into a sorted array of structs, plus any extra SQL aggregates."""
    item = f"struct({order_by} AS sort_key, struct({', '.join(fields)}) AS item)"
    agg_exprs = [f"sort_array(collect_list({item})).item AS {history}", *aggregates]
    return facts.groupBy(*group).agg(*map(F.expr, agg_exprs))
