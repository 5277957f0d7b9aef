"""Compaction of the small files that batch ingestion leaves in a date-partitioned log."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.dates import date_sql
from varve.sources.raw import SCHEMAS
from varve.sources.scratch import materialize
from varve.sources.tables import Table, TableSpec

TARGET_FILE_BYTES = 128 * 2**20

# Target number of rows per write task within a daily batch.
ROWS_PER_TASK = 5_000_000

HIT_LOG = TableSpec(
    name="hit_log",
    schema={**SCHEMAS["web_events"], "event_date": "date"},
    partition_by="event_date",
    sort_by=("event_time",),
)

ARRIVAL_DATE = "CAST(received_at AS date)"


def write_daily_batches(hits: DataFrame, log: Table) -> None:
    """Simulate daily ingestion into the log: each file holds one event date and arrival date."""
    df = hits.withColumnRenamed("day", "event_date")
    batch_sizes = df.groupBy(F.expr(ARRIVAL_DATE)).count().collect()
    log.replace(
        _deal(
            df,
            ARRIVAL_DATE,
            {day: -(-size // ROWS_PER_TASK) for day, size in batch_sizes},
        )
    )


def compact(log: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions with too many files for their size; return stats for every partition.

    Files are replaced atomically, and only if each partition's row count and checksum are
    unchanged, so an interrupted run cannot lose or duplicate rows. Old files written by this run
    are deleted immediately; others are left to the retention policy like any superseded load.
    """
    stats_before = materialize(
        _get_daily_file_stats(log).toDF("event_date", "files_before", "bytes_before")
    )
    targets = stats_before.selectExpr(
        "*", f"ceil(bytes_before / {target_bytes}) AS wanted"
    )
    days_to_compact = dict(
        targets.filter("files_before > wanted").select("event_date", "wanted").collect()
    )
    if days_to_compact:
        original = log.read(days_to_compact)
        audits = {
            "changed rows": lambda rewritten: _find_changed_days(original, rewritten)
        }
        log.replace(
            _deal(original, "event_date", days_to_compact),
            days_to_compact,
            audits=audits,
        )
        log.remove_own_unused_loads()
    stats_after = _get_daily_file_stats(log).selectExpr(
        "event_date", "files AS files_after"
    )
    columns = "event_date", "files_before", "files_after", "bytes_before"
    return stats_before.join(stats_after, "event_date").select(*columns)


def _get_daily_file_stats(log: Table) -> DataFrame:
    day = (
        F.regexp_extract("path", "event_date=([^/]+)/[^/]+$", 1)
        .cast("date")
        .alias("event_date")
    )
    return log.files().groupBy(day).agg(F.expr("count(*) AS files"), F.sum("length"))


def _deal(df: DataFrame, day: str, tasks_per_day: dict[date, int]) -> DataFrame:
    """Repartition each day's rows across its given number of tasks, capping its file count."""
    if not tasks_per_day:
        return df
    offsets = accumulate(tasks_per_day.values(), initial=0)
    partition_ranges = (
        f"{date_sql(d)}, array({offset}, {tasks_per_day[d]})"
        for d, offset in zip(tasks_per_day, offsets)
    )
    return (
        df.selectExpr(
            "*",
            f"map({', '.join(partition_ranges)})[{day}] AS share",
            "xxhash64(*) AS lot",
        )
        .repartitionById(
            sum(tasks_per_day.values()), F.expr("int(share[0] + pmod(lot, share[1]))")
        )
        .drop("share", "lot")
    )


def _find_changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    signed_hashes = [
        df.selectExpr(
            "event_date", f"{sign} AS sign", "CAST(xxhash64(*) AS decimal(20)) AS hash"
        )
        for df, sign in ((old, -1), (new, 1))
    ]
    delta_exprs = F.expr("sum(sign) AS added_rows"), F.expr(
        "sum(sign * hash) AS checksum_change"
    )
    daily_deltas = (
        signed_hashes[0].union(signed_hashes[1]).groupBy("event_date").agg(*delta_exprs)
    )
    return daily_deltas.filter("added_rows != 0 OR checksum_change != 0")
