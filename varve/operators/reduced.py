"""Reduced fact tables: one row per key and month, with one array element per day."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.dates import date_sql, month_end, month_of

MONTH_SLOTS = 31


@dataclass(frozen=True)
class MonthlyArrays:
    """Builds and updates monthly arrays of daily counts.

    ``arrays`` maps each array column to its daily measure. Daily input has one row per non-null
    ``key`` and ``day``, with those measures. Element i (1-based) holds day i of the ``month``, or 0
    if there was no activity. Arrays end at month end or on ``end_date``, whichever is earlier.
    """

    key: tuple[str, ...]
    month: str
    arrays: Mapping[str, str]

    def build(self, daily_df: DataFrame, end_date: date = date.max) -> DataFrame:
        """Build monthly arrays from all daily rows up to and including ``end_date``."""
        return self._pack(daily_df, end_date, idle="0")

    def load_day(
        self, monthly_df: DataFrame, daily_df: DataFrame, day: date, end_date: date
    ) -> DataFrame:
        """Upsert one day's measures, setting that day's element in every row of its month.

        Elements are indexed by date, so reloading a day is idempotent, skipped days
        stay 0, and later days keep their values.
        """
        length = min(max(end_date, day), month_end(day)).day

        def build_update_expr(array_col: str, measure: str) -> str:
            padded = (
                f"concat(coalesce({array_col}, array()), array_repeat(0L, {length}))"
            )
            prefix = f"slice({padded}, 1, {day.day - 1})"
            suffix = f"slice({padded}, {day.day + 1}, {length - day.day})"
            return f"concat({prefix}, array(coalesce({measure}, 0L)), {suffix}) AS {array_col}"

        return monthly_df.join(daily_df, list(self.key), "full").selectExpr(
            *self.key,
            f"{date_sql(month_of(day))} AS {self.month}",
            *(
                build_update_expr(array_col, measure)
                for array_col, measure in self.arrays.items()
            ),
        )

    def correct(
        self, monthly_df: DataFrame, daily_df: DataFrame, end_date: date
    ) -> DataFrame:
        """Overwrite the days present in ``daily_df`` and return only the affected monthly rows."""

        def build_correction_expr(array_col: str) -> str:
            zip_args = f"coalesce(old.{array_col}, array()), new.{array_col}"
            return f"zip_with({zip_args}, (held, given) -> coalesce(given, held, 0)) AS {array_col}"

        join_keys = [*self.key, self.month]
        corrections = self._pack(daily_df, end_date, idle="NULL")
        joined = corrections.alias("new").join(
            monthly_df.alias("old"), join_keys, "left"
        )
        return joined.selectExpr(*join_keys, *map(build_correction_expr, self.arrays))

    def pad(self, monthly_df: DataFrame, end_date: date) -> DataFrame:
        """Right-pad the arrays with zeros for any missing trailing days up to ``end_date``."""
        zeros = f"array_repeat(0L, {MONTH_SLOTS})"
        length = self._length(end_date)
        return monthly_df.withColumns(
            {
                name: F.expr(f"slice(concat({name}, {zeros}), 1, {length})")
                for name in self.arrays
            }
        )

    def clear_from(self, monthly_df: DataFrame, start_date: date) -> DataFrame:
        """Set the elements for ``start_date`` and all later days to 0."""
        clear_lambda = f"(held, slot) -> if(date_add({self.month}, slot) < {date_sql(start_date)}, held, 0)"
        return monthly_df.withColumns(
            {name: F.expr(f"transform({name}, {clear_lambda})") for name in self.arrays}
        )

    def combine(self, monthly_df: DataFrame) -> DataFrame:
        """Merge rows with the same key and month by summing their arrays element-wise."""
        return self.total(monthly_df, self.key)

    def total(self, monthly_df: DataFrame, group: Sequence[str]) -> DataFrame:
        """Sum the arrays element-wise per group and month, without exploding them."""

        def build_sum_expr(array_col: str) -> str:
            elements = ", ".join(
                f"sum(get({array_col}, {index}))" for index in range(MONTH_SLOTS)
            )
            return f"slice(array({elements}), 1, max(size({array_col}))) AS {array_col}"

        return monthly_df.groupBy(*group, self.month).agg(
            *map(F.expr, map(build_sum_expr, self.arrays))
        )

    def expand(self, monthly_df: DataFrame) -> DataFrame:
        """Explode the arrays to daily rows, including inactive days; other columns are repeated."""
        array_cols = ", ".join(self.arrays)
        exploded = monthly_df.selectExpr(
            "*", f"posexplode(arrays_zip({array_cols})) AS (offset, slot)"
        )
        return exploded.selectExpr(
            f"* EXCEPT ({self.month}, {array_cols}, offset, slot)",
            f"date_add({self.month}, offset) AS day",
            *(
                f"slot.{array_col} AS {measure}"
                for array_col, measure in self.arrays.items()
            ),
        )

    def _length(self, end_date: date) -> str:
        return f"dayofmonth(least(last_day({self.month}), {date_sql(end_date)}))"

    def _pack(self, daily_df: DataFrame, end_date: date, idle: str) -> DataFrame:
        # Use one aggregate per element to stay in whole-stage codegen, unlike collect_list.
        def build_array_expr(array_col: str, measure: str) -> str:
            elements = ", ".join(
                f"coalesce(max({measure}) FILTER (WHERE slot = {index + 1}), {idle})"
                for index in range(MONTH_SLOTS)
            )
            return (
                f"slice(array({elements}), 1, {self._length(end_date)}) AS {array_col}"
            )

        return (
            daily_df.filter(f"day <= {date_sql(end_date)}")
            .selectExpr(
                "*", f"trunc(day, 'month') AS {self.month}", "dayofmonth(day) AS slot"
            )
            .groupBy(*self.key, self.month)
            .agg(
                *(
                    F.expr(build_array_expr(array_col, measure))
                    for array_col, measure in self.arrays.items()
                )
            )
        )
