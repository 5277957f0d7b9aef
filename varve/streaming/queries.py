"""Queries that replay a full source through each streaming job, including stops and restarts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.plans.actors.model import ACTORS_HISTORY
from varve.plans.actors.queries import LATEST_YEAR
from varve.plans.games.model import GAME_FACTS
from varve.plans.hits import LATEST_DAY
from varve.plans.metrics.model import ARRAY_METRICS, HOST_ACTIVITY
from varve.sources.raw import read_source
from varve.sources.tables import Warehouse
from varve.streaming import activity, actors, games, host_days, landing, metrics
from varve.streaming.replay import replay


def stream_hits_landing(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream of hits and append them to a date-partitioned log."""
    warehouse = Warehouse(spark, table_dir)
    replay(source_dir, "web_events", [landing.HitLanding(warehouse)])
    return warehouse.table(landing.LANDED_HITS).read()


def stream_user_datelists(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Maintain each user's list of active dates from a stream of hits."""
    warehouse = Warehouse(spark, table_dir)
    replay(source_dir, "web_events", [activity.UserDates(warehouse)])
    return warehouse.table(activity.CURRENT_USER_DATES).read()


def stream_device_bitmaps(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    table_dir: str | None = None
) -> DataFrame:
    """Maintain 32-day activity bitmaps per user, device and browser from a stream of hits."""
    warehouse = Warehouse(spark, table_dir)
    devices_df = read_source(spark, source_dir, "devices")
    replay(
        source_dir,
        "web_events",
        [activity.DeviceBitmapsJob(warehouse, devices_df, day)],
    )
    return warehouse.table(activity.CURRENT_DEVICE_BITMAPS).read()


def stream_host_activity(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Maintain hosts' monthly arrays of hit and exact visitor counts from a stream of hits."""
    warehouse = Warehouse(spark, table_dir)
    replay(source_dir, "web_events", [metrics.HostActivity(warehouse)])
    return warehouse.table(HOST_ACTIVITY).read()


def stream_array_metrics_cutoff(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Stream hits into users' monthly arrays, storing those more than a day late separately."""
    warehouse = Warehouse(spark, table_dir)
    replay(source_dir, "web_events", [metrics.UserHitsWithCutoff(warehouse)])
    return warehouse.table(ARRAY_METRICS).read()


def stream_host_day_close(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Emit each host's daily hit and visitor counts once, after event time passes the day."""
    warehouse = Warehouse(spark, table_dir)
    replay(source_dir, "web_events", [host_days.HostDayClose(warehouse)])
    closed_df = warehouse.table(host_days.CLOSED_HOST_DAYS).read()
    return closed_df.select("host", "day", "hits", "unique_visitors")


def set_aside_visits_repair(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Finalize daily host aggregates from a stream, then merge in their out-of-window visits."""
    warehouse = Warehouse(spark, table_dir)
    replay(source_dir, "web_events", [host_days.HostDayClose(warehouse)])
    host_days.merge_out_of_window_visits(warehouse)
    return warehouse.table(host_days.CLOSED_HOST_DAYS).read().drop("month")


def stream_game_facts(
    spark: SparkSession, source_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Maintain the game facts from a stream of box score lines with duplicates and corrections."""
    warehouse = Warehouse(spark, table_dir)
    headers_df = read_source(spark, source_dir, "games")
    replay(source_dir, "game_details", [games.GameFactsJob(warehouse, headers_df)])
    return warehouse.table(GAME_FACTS).read()


def stream_actors_scd(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = LATEST_YEAR,
    table_dir: str | None = None
) -> DataFrame:
    """Maintain the actors' SCD Type 2 history from film credits that may arrive out of order."""
    warehouse = Warehouse(spark, table_dir)
    replay(source_dir, "actor_films", [actors.ActorHistoryJob(warehouse, year)])
    return warehouse.table(ACTORS_HISTORY).read([year])
