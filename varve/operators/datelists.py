"""Date lists: one row per key with the distinct days on which it was active, newest first."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.dates import date_sql


@dataclass(frozen=True)
class DateLists:
    """Operations on date lists, which are rows with a non-null ``key`` and a ``dates`` array.

    A list has at most one entry per calendar day, regardless of how many events its key has.
    """

    key: tuple[str, ...]
    dates: str

    def collect(self, events: DataFrame) -> DataFrame:
        """Build date lists from events with a non-null key and ``day``.

        Events are first aggregated into 64-day bitmaps with one bit per day. Unlike a set of dates,
        a bitmap is aggregated in place, which avoids sorting the events.
        """
        bitmaps = (
            events.selectExpr(*self.key, "unix_date(day) AS number")
            .groupBy(*self.key, F.expr("number - pmod(number, 64) AS base"))
            .agg(F.expr("bit_or(shiftleft(1L, pmod(number, 64))) AS word"))
        )
        set_bits = "filter(sequence(0, 63), bit -> getbit(word, bit) = 1)"
        days = f"transform({set_bits}, bit -> date_from_unix_date(base + bit))"
        newest_first = (
            f"sort_array(flatten(collect_list({days})), false) AS {self.dates}"
        )
        return bitmaps.groupBy(*self.key).agg(F.expr(newest_first))

    def prepend(self, lists: DataFrame, newer: DataFrame) -> DataFrame:
        """Prepend dates, which must be newer than all existing ones. Inactive keys are retained."""
        return self._join(lists, newer, "concat({new}, {old})")

    def merge(self, lists: DataFrame, other: DataFrame) -> DataFrame:
        """Merge in dates of any age, keeping the lists sorted. This is idempotent."""
        return self._join(lists, other, "sort_array(array_union({new}, {old}), false)")

    def combine(self, lists: DataFrame) -> DataFrame:
        """Merge each key's lists from separate loads into one. Assumes few lists per key."""
        days = f"array_distinct(flatten(collect_list({self.dates})))"
        return lists.groupBy(*self.key).agg(
            F.expr(f"sort_array({days}, false) AS {self.dates}")
        )

    def active_days(self, lists: DataFrame) -> DataFrame:
        """Explode to one row per key and active ``day``, with the prior one as ``previous_day``."""
        pairs = f"arrays_zip({self.dates}, slice({self.dates}, 2, size({self.dates})))"
        return lists.selectExpr(*self.key, f"inline({pairs}) AS (day, previous_day)")

    def snapshots(
        self, lists: DataFrame, start_date: date, end_date: date
    ) -> DataFrame:
        """Return the lists as of each ``date`` in an inclusive range, without a join or shuffle."""
        days = self._over_calendar(lists, start_date, end_date).filter(
            "last_active IS NOT NULL"
        )
        dates_as_of = f"slice({self.dates}, offset + 1, size({self.dates}))"
        return days.selectExpr(
            *self.key, f"{dates_as_of} AS {self.dates}", "day AS date"
        )

    def calendar(self, lists: DataFrame, start_date: date, end_date: date) -> DataFrame:
        """Return ``is_active`` and ``days_since_active`` for every key and ``day`` in a range."""
        return self._over_calendar(lists, start_date, end_date).selectExpr(
            *self.key,
            "day",
            "day <=> last_active AS is_active",
            "datediff(day, last_active) AS days_since_active",
        )

    def spells(self, lists: DataFrame) -> DataFrame:
        """Return streaks of consecutive active days and the gap before each (gaps and islands)."""
        boundaries = lists.selectExpr(
            *self.key,
            f"array_except({self.dates}, transform({self.dates}, d -> date_add(d, 1))) AS starts",
            f"array_except({self.dates}, transform({self.dates}, d -> date_sub(d, 1))) AS ends",
        )
        streaks = "arrays_zip(starts, ends, slice(ends, 2, size(ends)))"
        return boundaries.selectExpr(
            *self.key, f"inline({streaks}) AS (start_date, end_date, previous_end)"
        ).selectExpr(
            *self.key,
            "start_date",
            "end_date",
            "datediff(end_date, start_date) + 1 AS days",
            "datediff(start_date, previous_end) - 1 AS idle_days_before",
        )

    def _join(self, old: DataFrame, new: DataFrame, template: str) -> DataFrame:
        date_exprs = {
            side: f"coalesce({side}.{self.dates}, array())" for side in ("old", "new")
        }
        joined = old.alias("old").join(new.alias("new"), list(self.key), "full")
        return joined.selectExpr(
            *self.key, f"{template.format(**date_exprs)} AS {self.dates}"
        )

    def _over_calendar(
        self, lists: DataFrame, start_date: date, end_date: date
    ) -> DataFrame:
        """Return one row per key and day, with the latest active date so far and its list offset.

        Each active date is forward-filled until the next one. A trailing null entry covers the days
        before the key's first activity.
        """
        intervals = (
            f"arrays_zip({self.dates}, concat(array(CAST(NULL AS date)), {self.dates}))"
        )
        intervals = f"CAST({intervals} AS array<struct<active: date, following: date>>)"
        return (
            lists.selectExpr(
                *self.key, self.dates, f"posexplode({intervals}) AS (offset, stretch)"
            )
            .selectExpr(
                "* EXCEPT (stretch)",
                "stretch.active AS last_active",
                f"greatest(stretch.active, {date_sql(start_date)}) AS first_day",
                f"least(date_sub(stretch.following, 1), {date_sql(end_date)}) AS last_day",
            )
            .filter("first_day <= last_day")
            .selectExpr(
                "*", "explode(sequence(0, datediff(last_day, first_day))) AS step"
            )
            .selectExpr("*", "date_add(first_day, step) AS day")
        )
