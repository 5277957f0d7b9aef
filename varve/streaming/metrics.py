"""Streaming jobs that maintain monthly metric arrays from hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.joins import join_small_lookup
from varve.operators.profiles import distinct_periods
from varve.plans.hits import DAYS_LATE, with_event_day, filter_visits
from varve.plans.metrics import model
from varve.session import run_concurrently
from varve.sources.raw import SCHEMAS
from varve.sources.scratch import temporary_tables
from varve.sources.tables import TableSpec, Warehouse
from varve.streaming.runner import MicroBatch, StreamJob

# Allowed lateness: hits are accepted up to this many days after their event date.
GRACE_DAYS = 1

SEEN_VISITORS = TableSpec(
    name="host_visitors_seen",
    schema={"host": "string", "day": "date", "user_id": "decimal(20,0)"},
    partition_by="day",
)

LATE_HITS = TableSpec("late_hits", SCHEMAS["web_events"])


class HostActivity(StreamJob):
    """Maintain hosts' monthly arrays, with exact visitor counts and no cutoff for late hits.

    A user increments the visitor count only if not already recorded for that host and day.
    """

    name = "host_activity"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_visits(with_event_day(stream)).selectExpr(
            "host", "day", "user_id"
        )

    def apply(self, batch: MicroBatch) -> None:
        activity_table, seen_table = map(
            self.table, (model.HOST_ACTIVITY, SEEN_VISITORS)
        )
        visitor_key = list(SEEN_VISITORS.schema)
        with temporary_tables() as materialize:
            hit_counts_df = materialize(batch.rows.groupBy(*visitor_key).count())
            seen_df = seen_table.read(distinct_periods(hit_counts_df, "day"))
            known_df = join_small_lookup(
                seen_df, hit_counts_df.select(*visitor_key), visitor_key, "left_semi"
            )
            flagged_df = materialize(
                hit_counts_df.join(
                    known_df.selectExpr("*", "true AS known"), visitor_key, "left"
                )
            )
            increments_df = flagged_df.groupBy("host", "day").agg(
                F.expr("sum(count) AS hits"),
                F.expr("count_if(known IS NULL) AS visitors"),
            )
            # Upsert the arrays first so a retry between these writes still sees the visitors as new.
            batch.upsert(activity_table, model.HOST_ARRAYS.build(increments_df))
            batch.append(
                seen_table, flagged_df.filter("known IS NULL").hint("rebalance", "day")
            )


class UserHitsWithCutoff(StreamJob):
    """Add hits within the grace period to users' monthly arrays and store late hits separately.

    Lateness is measured by the collector's timestamp, so results do not depend on processing time.
    """

    name = "user_hits"

    def __init__(self, warehouse: Warehouse, grace_days: int = GRACE_DAYS):
        super().__init__(warehouse)
        self.admitted = f"{DAYS_LATE} <= {grace_days}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_event_day(stream).filter("user_id IS NOT NULL")

    def apply(self, batch: MicroBatch) -> None:
        late_df = batch.rows.filter(f"NOT {self.admitted}")
        increments_df = model.USER_ARRAYS.build(
            model.user_days(batch.rows.filter(self.admitted))
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: batch.append(self.table(LATE_HITS), late_df),
            lambda: batch.upsert(self.table(model.ARRAY_METRICS), increments_df),
        )
