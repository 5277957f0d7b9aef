"""Finalize daily host aggregates from a stream of hits and reconcile out-of-window visits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.dates import month_of
from varve.operators.dedup import upsert
from varve.operators.profiles import distinct_periods
from varve.plans.hits import DAYS_LATE, with_event_day, filter_visits
from varve.session import run_concurrently
from varve.sources.raw import SCHEMAS
from varve.sources.tables import Table, TableSpec, Warehouse
from varve.streaming.metrics import GRACE_DAYS
from varve.streaming.runner import MicroBatch, StreamJob

# Maximum number of days a client's date may be ahead of the collector's and still be accepted.
MAX_CLOCK_SKEW_DAYS = 1

# A day can receive no more on-time visits once a visit dated this many days later is accepted.
DAYS_UNTIL_CLOSED = GRACE_DAYS + MAX_CLOCK_SKEW_DAYS + 1

ACCEPTED_VISITORS = TableSpec(
    name="admitted_visitors",
    schema={
        "host": "string",
        "day": "date",
        "user_id": "decimal(20,0)",
        "hits": "bigint",
    },
    partition_by="day",
)

OUT_OF_WINDOW_VISITS = TableSpec(
    name="untimely_visits",
    schema={**SCHEMAS["web_events"], "day": "date", "month": "date"},
    partition_by="month",
)

# added_hits and added_visitors count only what merge_out_of_window_visits contributed.
CLOSED_HOST_DAYS = TableSpec(
    name="closed_host_days",
    schema={
        "host": "string",
        "day": "date",
        **dict.fromkeys(
            ("hits", "unique_visitors", "added_hits", "added_visitors"), "bigint"
        ),
        "month": "date",
    },
    key=("host", "day"),
    partition_by="month",
)

# Metadata key for the last closed day, in days since the Unix epoch.
_CLOSED_THROUGH = "closed_through"
_MONTH = "trunc(day, 'month') AS month"


class HostDayClose(StreamJob):
    """Append each host's daily hit and exact visitor counts once, after event time passes the day.

    A visit is out of window if it arrives after the grace period or exceeds the allowed clock skew;
    otherwise one future-dated hit would close every earlier day. An on-time visit whose file
    arrives after its day closed is also out of window. Regardless of batching, every visit is in a
    closed day, in an open day, or out of window. A batch reads back only the days it closes.
    """

    name = "host_day_close"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_visits(with_event_day(stream))

    def apply(self, batch: MicroBatch) -> None:
        accepted_table, closed_table = map(
            self.table, (ACCEPTED_VISITORS, CLOSED_HOST_DAYS)
        )
        prev_watermark = _get_last_closed_day(closed_table)
        is_on_time = f"{DAYS_LATE} BETWEEN -{MAX_CLOCK_SKEW_DAYS} AND {GRACE_DAYS}"
        is_accepted = F.expr(f"{is_on_time} AND unix_date(day) > {prev_watermark}")
        by_visitor = batch.rows.filter(is_accepted).groupBy("host", "day", "user_id")
        hit_counts_df = by_visitor.agg(F.expr("count(*) AS hits")).hint(
            "rebalance", "day"
        )
        out_of_window_df = batch.rows.filter(~is_accepted).selectExpr("*", _MONTH)
        run_concurrently(
            self.warehouse.spark,
            lambda: batch.append(accepted_table, hit_counts_df),
            lambda: batch.append(self.table(OUT_OF_WINDOW_VISITS), out_of_window_df),
        )

        # Advance the watermark last so a retried batch accepts the same visits as before.
        days = accepted_table.partitions()
        watermark = max(
            [prev_watermark, *(_to_epoch_day(day) - DAYS_UNTIL_CLOSED for day in days)]
        )
        to_close_df = accepted_table.read(
            day for day in days if prev_watermark < _to_epoch_day(day) <= watermark
        )
        host_days_df = _aggregate_host_days(to_close_df.selectExpr("*", "0 AS added"))
        batch.append(closed_table, host_days_df, {_CLOSED_THROUGH: watermark})


def merge_out_of_window_visits(warehouse: Warehouse) -> None:
    """Merge out-of-window visits into closed days. Visits for open days remain pending.

    Affected rows are recomputed from both accepted and out-of-window visits, so no visitor is
    double-counted and the merge is idempotent. Run it only while the stream is stopped.
    """
    accepted_table, out_of_window_table, closed_table = map(
        warehouse.table, (ACCEPTED_VISITORS, OUT_OF_WINDOW_VISITS, CLOSED_HOST_DAYS)
    )
    eligible_df = out_of_window_table.read().filter(
        f"unix_date(day) <= {_get_last_closed_day(closed_table)}"
    )
    reconciled_df = closed_table.read(out_of_window_table.partitions()).filter(
        "added_hits > 0"
    )
    deltas_df = eligible_df.selectExpr("day", "1L AS hits").union(
        reconciled_df.selectExpr("day", "-added_hits")
    )
    pending_df = (
        deltas_df.groupBy("day")
        .agg(F.expr("sum(hits) AS waiting"))
        .filter("waiting > 0")
    )
    if not (days := distinct_periods(pending_df, "day")):
        return
    months = {month_of(day) for day in days}
    late_df = out_of_window_table.read(months).filter(F.col("day").isin(days))
    on_time_df = accepted_table.read(days).join(
        late_df.select("host", "day").distinct(), ["host", "day"]
    )
    visitors_df = on_time_df.selectExpr("*", "0 AS added").unionByName(
        late_df.selectExpr("host", "day", "user_id", "1L AS hits", "1 AS added")
    )
    closed_table.replace(
        upsert(
            closed_table.read(months),
            _aggregate_host_days(visitors_df),
            closed_table.spec.key,
        ),
        months,
    )


def _aggregate_host_days(visitors_df: DataFrame) -> DataFrame:
    """Aggregate total and ``added`` counts by host and day. A visitor may have several rows."""
    sums = F.expr("sum(hits) AS hits"), F.expr("sum(added) AS added")
    return (
        visitors_df.groupBy("host", "day", "user_id")
        .agg(*sums)
        .groupBy("host", "day")
        .agg(
            F.expr("sum(hits) AS hits"),
            F.expr("count(*) AS unique_visitors"),
            F.expr("sum(added) AS added_hits"),
            F.expr("count_if(added = hits) AS added_visitors"),
        )
        .selectExpr("*", _MONTH)
    )


def _get_last_closed_day(closed_table: Table) -> int:
    return closed_table.notes().get(_CLOSED_THROUGH, _to_epoch_day(date.min) - 1)


def _to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days
