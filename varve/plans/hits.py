"""Helpers for reading, filtering and deduplicating the hit log that feeds the web tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.dates import date_sql
from varve.sources.raw import read_source

# Default load and reporting date for the web queries.
LATEST_DAY = date(2023, 1, 31)

# Deduplication key: rows that match on these columns are deliveries of the same hit.
HIT_KEY = ("user_id", "device_id", "host", "event_time", "url")

# Number of days between a hit's event date and the date the collector received it.
DAYS_LATE = "coalesce(datediff(CAST(received_at AS date), day), 0)"
IS_LATE = f"{DAYS_LATE} > 0"


def read_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the timestamped hits from a source directory and add their event day."""
    return with_event_day(read_source(spark, source_dir, "web_events"))


def with_event_day(events: DataFrame) -> DataFrame:
    """Drop hits with a null ``event_time`` and add ``day``, the client-side event date.

    If the log is partitioned by ``event_date``, filters on ``day`` benefit from partition pruning.
    """
    day_sql = (
        "event_date" if "event_date" in events.columns else "CAST(event_time AS date)"
    )
    return events.filter("event_time IS NOT NULL").selectExpr("*", f"{day_sql} AS day")


def filter_through_day(hits: DataFrame, day: date) -> DataFrame:
    """Return the hits on or before the given day."""
    return hits.filter(f"day <= {date_sql(day)}")


def between(hits: DataFrame, start_day: date, end_day: date) -> DataFrame:
    """Return the hits within an inclusive date range."""
    return hits.filter(f"day BETWEEN {date_sql(start_day)} AND {date_sql(end_day)}")


def filter_on_day(hits: DataFrame, day: date) -> DataFrame:
    """Return the hits on the given day."""
    return hits.filter(f"day = {date_sql(day)}")


def normalize_keys(hits: DataFrame, *key: str) -> DataFrame:
    """Drop rows with any null key column and cast the keys to string, as IDs overflow bigint."""
    valid_hits = hits.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
    return valid_hits.withColumns(
        {name: F.expr(f"CAST({name} AS string)") for name in key}
    )


def filter_visits(hits: DataFrame) -> DataFrame:
    """Return the hits that count towards host traffic: those with a non-null host and user."""
    return hits.filter("host IS NOT NULL AND user_id IS NOT NULL")


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Remove duplicate deliveries of each hit, keeping only the key columns and ``day``."""
    return hits.selectExpr(*HIT_KEY, "day").distinct()
