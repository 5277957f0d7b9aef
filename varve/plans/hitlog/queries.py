"""Hit log jobs, each run end to end from a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.plans.hitlog import compaction, sessions
from varve.plans.hits import read_hits
from varve.sources.tables import Warehouse


def session_facts_load(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Sessionize the full hit log and write the sessions partitioned by start date."""
    warehouse = Warehouse(spark, table_dir)
    sessions.load_sessions(read_hits(spark, source_dir), warehouse)
    return warehouse.table(sessions.SESSION_FACTS).read()


def hit_log_compaction(
    spark: SparkSession,
    source_dir: str,
    *,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
    table_dir: str | None = None,
) -> DataFrame:
    """Write the hits in daily batches, compact small files, and return per-partition stats."""
    log = Warehouse(spark, table_dir).table(compaction.HIT_LOG)
    compaction.write_daily_batches(read_hits(spark, source_dir), log)
    file_stats = compaction.compact(log, target_bytes)
    hits_by_day = log.read().groupBy("event_date")
    return hits_by_day.agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr("count(DISTINCT host) AS hosts"),
        F.expr(f"count(DISTINCT {compaction.ARRIVAL_DATE}) AS deliveries"),
    ).join(file_stats, "event_date")
