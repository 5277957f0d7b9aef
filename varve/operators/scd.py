"""Type 2 slowly changing dimensions (SCD): one row per streak of periods with unchanged state."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Type2History:
    """Builds SCD Type 2 validity intervals from periodic snapshots.

    A change in any ``tracked`` column, including to or from null, starts a new interval. ``labels``
    are untracked and take their value from the interval's last period. ``start`` and ``end`` are
    inclusive integer periods. A history *version* is the history as of one period: its rows store
    that period in the ``period`` column, and its open rows end in that period.

    Snapshots have one row per key and period, so window size is bounded by the number of periods.
    """

    key: tuple[str, ...]
    tracked: tuple[str, ...]
    period: str
    start: str
    end: str
    labels: tuple[str, ...] = ()

    def change_streaks(self, snapshots: DataFrame) -> DataFrame:
        """Add the previous state, a ``change_indicator`` and a 0-based ``streak_identifier``."""
        window = self._in_order
        return (
            snapshots.selectExpr(
                "*",
                *(f"lag({name}) {window} AS previous_{name}" for name in self.tracked),
                f"lag({self.period}) {window} IS NULL AS is_first",
            )
            .selectExpr(
                "* EXCEPT (is_first)",
                f"if(is_first OR {self._same_state('', 'previous_')}, 0, 1) AS change_indicator",
            )
            .selectExpr("*", f"sum(change_indicator) {window} AS streak_identifier")
        )

    def backfill(self, snapshots: DataFrame, as_of: int) -> DataFrame:
        """Build the history from all snapshots up to and including ``as_of``, with a single sort.

        A missing period does not end a streak, so only its first and last rows are needed.
        """
        state = f"struct({', '.join(self.tracked)})"
        window = self._in_order
        boundaries = (
            snapshots.filter(f"{self.period} <= {as_of}")
            .selectExpr(
                "*",
                f"NOT {state} <=> lag({state}) {window} AS opens",
                f"NOT {state} <=> lead({state}) {window} AS closes",
            )
            .filter("opens OR closes")
        )
        intervals = boundaries.selectExpr(
            *self.key,
            *self._values,
            f"if(opens, {self.period}, lag({self.period}) {window}) AS {self.start}",
            f"{self.period} AS {self.end}",
            "closes",
        )
        return (
            intervals.filter("closes")
            .drop("closes")
            .withColumn(self.period, F.lit(as_of))
        )

    def merge(self, history: DataFrame, snapshot: DataFrame, period: int) -> DataFrame:
        """Merge the snapshot for ``period`` into the previous period's history version.

        Closed rows pass through without a shuffle. An open row is extended if its state is
        unchanged; otherwise it keeps its end period, which closes it. New states get a new row.
        """
        is_open = f"{self.end} = {period - 1}"
        closed_rows = history.filter(f"NOT {is_open}").drop(self.period)
        joined = (
            history.filter(is_open)
            .alias("old")
            .join(snapshot.alias("new"), [*self.key], "full")
        )

        has_old = f"old.{self.end} IS NOT NULL"
        has_new = f"new.{self.period} IS NOT NULL"
        is_unchanged = (
            f"({has_old} AND {has_new} AND {self._same_state('old.', 'new.')})"
        )
        expired = self._interval("old", f"old.{self.start}", f"old.{self.end}")
        current = self._interval(
            "new", f"if({is_unchanged}, old.{self.start}, {period})", f"{period}"
        )
        intervals_sql = f"if({has_old} AND NOT {is_unchanged}, {expired}, NULL), if({has_new}, {current}, NULL)"
        candidates = joined.selectExpr(*self.key, f"inline(array({intervals_sql}))")
        merged_rows = candidates.filter(f"{self.end} IS NOT NULL")
        return closed_rows.unionByName(merged_rows).withColumn(
            self.period, F.lit(period)
        )

    def state_at(self, df: DataFrame, history: DataFrame, period_col: str) -> DataFrame:
        """Join each row to the interval valid for its key at ``period_col`` (point-in-time join).

        Intervals are first exploded to one row per period. This allows an equi-join and
        avoids comparing every row of a hot key with all of that key's intervals.
        """
        return df.join(
            self._by_period(history, period_col), [*self.key, period_col], "left"
        )

    def difference(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the intervals to ``delete`` and ``insert`` to turn ``old`` into ``new``."""
        columns = [*self.key, *self.tracked, self.start, self.end]
        signed = old.selectExpr(*columns, "-1 AS sign").union(
            new.selectExpr(*columns, "1")
        )
        return (
            signed.groupBy(*columns)
            .agg(F.expr("sum(sign) AS balance"))
            .filter("balance != 0")
            .selectExpr("if(balance < 0, 'delete', 'insert') AS change", *columns)
        )

    def reconcile(self, history: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Count matches and each type of discrepancy between history and snapshots, per period."""
        state = f"struct({', '.join(self.tracked)})"
        join_keys = [*self.key, self.period]
        history_states = (
            self._by_period(history, self.period)
            .groupBy(*join_keys)
            .agg(F.expr("count(*) AS intervals"), F.expr(f"min({state}) AS claimed"))
        )
        agg_exprs = [
            "count(actual) AS snapshot_rows",
            "count_if(intervals = 1 AND claimed = actual) AS confirmed",
            "count_if(intervals = 1 AND NOT claimed <=> actual) AS contradicted",
            "count_if(intervals IS NULL) AS uncovered",
            "count_if(intervals > 1) AS overlapping",
        ]
        joined = snapshots.selectExpr(*join_keys, f"{state} AS actual").join(
            history_states, join_keys, "full"
        )
        return joined.groupBy(self.period).agg(*map(F.expr, agg_exprs))

    def _by_period(self, history: DataFrame, period_col: str) -> DataFrame:
        explode_expr = f"explode(sequence({self.start}, {self.end})) AS {period_col}"
        return history.selectExpr(
            *self.key, *self._values, self.start, self.end, explode_expr
        )

    @property
    def _values(self) -> tuple[str, ...]:
        return (*self.labels, *self.tracked)

    @property
    def _in_order(self) -> str:
        return f"OVER (PARTITION BY {', '.join(self.key)} ORDER BY {self.period})"

    def _same_state(self, left_prefix: str, right_prefix: str) -> str:
        return " AND ".join(
            f"{left_prefix}{name} <=> {right_prefix}{name}" for name in self.tracked
        )

    def _interval(self, alias: str, start: str, end: str) -> str:
        values = ", ".join(f"{alias}.{name}" for name in self._values)
        return f"struct({values}, {start} AS {self.start}, {end} AS {self.end})"
