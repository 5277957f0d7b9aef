"""Ingest hits from a stream or CSV files into a date-partitioned log."""

from datetime import datetime, timedelta
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from varve.operators.conform import parse_text
from varve.plans.hits import HIT_KEY
from varve.session import cached, run_concurrently
from varve.sources.csv import CORRUPT_RECORD_COLUMN, read_csv_header, stream_csv
from varve.sources.folders import Folder
from varve.sources.raw import SCHEMAS
from varve.sources.scratch import checkpoint
from varve.sources.tables import TableSpec, Warehouse
from varve.streaming.runner import MicroBatch, StreamJob, run

# A batch's event times are truncated to time slices, then covered by a bounded number of ranges.
SLICE_MINUTES = 10
MAX_TIME_RANGES = 32

_EVENTS = SCHEMAS["web_events"]
_EVENT_DATE = "CAST(event_time AS date) AS event_date"

# Start of a hit's time slice in minutes since the Unix epoch, or null if event_time is null.
_SLICE_START = (
    "unix_date(CAST(event_time AS date)) * 1440L + (hour(event_time) * 60 + minute(event_time)) "
    f"DIV {SLICE_MINUTES} * {SLICE_MINUTES} AS slice_start"
)

LANDED_HITS = TableSpec(
    name="landed_hits",
    schema={**{name: _EVENTS[name] for name in HIT_KEY}, "event_date": "date"},
    partition_by="event_date",
    sort_by=("event_time",),
)
UNDATED_HITS = TableSpec("landed_hits_quarantine", _EVENTS)

INGESTED_EVENTS = TableSpec(
    name="ingested_events",
    schema={**_EVENTS, "event_date": "date"},
    partition_by="event_date",
)
REJECTED_LINES = TableSpec(
    name="ingested_events_quarantine",
    schema={"source_file": "string", "text": "string", "reason": "string"},
)


class HitLanding(StreamJob):
    """Append each hit to the log exactly once, no matter how late it is redelivered.

    Each batch is deduplicated against the stored hits in the same time ranges. Streaming state
    would evict old hits with a watermark and grow unbounded without one. Files are sorted by event
    time to enable data skipping, and only a short fingerprint of each stored hit is shuffled.
    """

    name = "hit_landing"

    def apply(self, batch: MicroBatch) -> None:
        quarantine_table = self.warehouse.table(UNDATED_HITS)
        observation = Observation()
        # Every batch scan reads all columns, so collect time slices and undated hits in one pass.
        # The quarantine write cannot serve as that pass, because a retried batch may skip it.
        sliced_df = batch.rows.selectExpr(*_EVENTS, _SLICE_START)
        observed_df = sliced_df.observe(
            observation, F.expr("collect_set(slice_start) AS starts")
        )
        undated_df = checkpoint(observed_df.filter("slice_start IS NULL"))
        run_concurrently(
            self.warehouse.spark,
            lambda: batch.append(quarantine_table, undated_df),
            lambda: self._land(batch, _collect_time_slices(observation)),
        )

    def _land(self, batch: MicroBatch, slices: list[datetime]) -> None:
        table = self.warehouse.table(LANDED_HITS)
        dated_df = batch.rows.filter("event_time IS NOT NULL").selectExpr(
            *HIT_KEY, _EVENT_DATE
        )
        existing_df = table.read({start.date() for start in slices}).filter(
            _time_range_filter_sql(slices)
        )
        incoming_df = dated_df.withColumn("digest", _hit_fingerprint()).dropDuplicates(
            ["digest"]
        )
        new_df = incoming_df.join(
            existing_df.select(_hit_fingerprint()), "digest", "left_anti"
        )
        batch.append(table, new_df.hint("rebalance", "event_date"))


def _hit_fingerprint() -> Column:
    """Build a fingerprint from a hit's event time and a null-aware 128-bit hash of its key."""
    hash_inputs = [expr for name in HIT_KEY for expr in (F.isnull(name), F.col(name))]
    hashes = (
        F.xxhash64(F.lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low")
    )
    return F.struct("event_time", *hashes).alias("digest")


def _collect_time_slices(observation: Observation) -> list[datetime]:
    """Return the sorted starts of non-empty slices. Their count is bounded by the time span."""
    return sorted(
        datetime(1970, 1, 1) + timedelta(minutes=start)
        for start in observation.get["starts"]
    )


def _time_range_filter_sql(slices: list[datetime]) -> str:
    """Build a SQL predicate covering the slices with a few ranges, split at the widest gaps."""
    if not slices:
        return "false"
    indices_by_gap = sorted(
        range(1, len(slices)), key=lambda i: slices[i - 1] - slices[i]
    )
    boundaries = [0, *sorted(indices_by_gap[: MAX_TIME_RANGES - 1]), len(slices)]
    slice_length = timedelta(minutes=SLICE_MINUTES, microseconds=-1)
    return " OR ".join(
        f"event_time BETWEEN TIMESTAMP_NTZ '{slices[start]}' "
        f"AND TIMESTAMP_NTZ '{slices[end - 1] + slice_length}'"
        for start, end in pairwise(boundaries)
    )


class CsvIngestJob(StreamJob):
    """Parse CSV hits to the schema, store valid rows and quarantine the rest with a reason."""

    def __init__(self, warehouse: Warehouse, inbox: Folder):
        super().__init__(warehouse)
        self.name = f"csv_ingest_{sha256(inbox.path.encode()).hexdigest()[:16]}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        raw_df = stream.selectExpr(*_EVENTS, CORRUPT_RECORD_COLUMN, "source_file")
        return parse_text(raw_df, _EVENTS, required=["received_at"]).selectExpr(
            *_EVENTS,
            _EVENT_DATE,
            "source_file",
            f"coalesce({CORRUPT_RECORD_COLUMN}, text) AS text",
            f"if({CORRUPT_RECORD_COLUMN} IS NULL, reason, 'wrong number of fields') AS reason",
        )

    def apply(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            valid_df = df.filter("reason IS NULL").hint("rebalance", "event_date")
            batch.append(
                self.warehouse.table(REJECTED_LINES), df.filter("reason IS NOT NULL")
            )
            batch.append(self.warehouse.table(INGESTED_EVENTS), valid_df)


def ingest_csv(inbox: str, warehouse: Warehouse) -> None:
    """Incrementally ingest new CSV files from the ``inbox`` folder.

    Columns are matched by name, but all files in an inbox must have the same header. Each inbox has
    its own checkpoint, so a new column layout only needs a new folder.
    """
    spark = warehouse.spark
    if header := read_csv_header(spark, inbox):
        if missing := [name for name in _EVENTS if name not in header]:
            raise ValueError(f"the files in {inbox} lack the columns {missing}")
        run(
            stream_csv(spark, inbox, header),
            [CsvIngestJob(warehouse, Folder.at(spark, inbox))],
        )
