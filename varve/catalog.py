"""Registry of queries and tables, with helpers to register sources and tables as SQL views."""

import inspect
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from varve.plans.activity import model as activity_model
from varve.plans.activity import queries as activity
from varve.plans.actors import model as actors_model
from varve.plans.actors import queries as actors
from varve.plans.daily import queries as daily
from varve.plans.daily.jobs import LOAD_LOG
from varve.plans.engagement import queries as engagement
from varve.plans.games import model as games_model
from varve.plans.games import queries as games
from varve.plans.hitlog import compaction, sessions
from varve.plans.hitlog import queries as hitlog
from varve.plans.learning import queries as learning
from varve.plans.matches import model as matches_model
from varve.plans.matches import queries as matches
from varve.plans.metrics import model as metrics_model
from varve.plans.metrics import queries as metrics
from varve.plans.players import model as players_model
from varve.plans.players import queries as players
from varve.plans.quality import queries as quality
from varve.plans.reports import queries as reports
from varve.sources.folders import Folder
from varve.sources.raw import SCHEMAS, read_source
from varve.sources.tables import Warehouse
from varve.streaming import activity as activity_streams
from varve.streaming import host_days, landing
from varve.streaming import metrics as metrics_streams
from varve.streaming import queries as streams

_QUERY_MODULES = (
    actors,
    players,
    games,
    matches,
    activity,
    metrics,
    daily,
    hitlog,
    reports,
    engagement,
    quality,
    learning,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

# User-facing tables only; the jobs' internal tables are excluded.
TABLES = (
    actors_model.ACTORS,
    actors_model.ACTORS_HISTORY,
    players_model.PLAYERS,
    players_model.PLAYERS_HISTORY,
    games_model.GAME_FACTS,
    games_model.REJECTED_FACTS,
    games_model.TEAMS,
    matches_model.LINES_WITH_AWARDS,
    matches_model.WINNERS,
    activity_model.USERS_CUMULATED,
    activity_model.USER_DEVICES_CUMULATED,
    activity_model.HOSTS_CUMULATED,
    activity_model.USER_BROWSERS,
    metrics_model.ARRAY_METRICS,
    metrics_model.HOST_ACTIVITY,
    LOAD_LOG,
    sessions.SESSION_FACTS,
    compaction.HIT_LOG,
    landing.LANDED_HITS,
    landing.UNDATED_HITS,
    landing.INGESTED_EVENTS,
    landing.REJECTED_LINES,
    activity_streams.CURRENT_USER_DATES,
    activity_streams.CURRENT_DEVICE_BITMAPS,
    metrics_streams.LATE_HITS,
    host_days.CLOSED_HOST_DAYS,
    host_days.OUT_OF_WINDOW_VISITS,
)


def get_query_parameters(query_name: str) -> dict[str, Callable[[str], Any]]:
    """Map each keyword-only parameter of a query to a function that parses it from a string."""
    parsers = {date: date.fromisoformat, int: int}
    return {
        parameter.name: parsers.get(parameter.annotation, str)
        for parameter in inspect.signature(QUERIES[query_name]).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def register_sources(spark: SparkSession, source_dir: str) -> None:
    """Register each source found in ``source_dir`` as a temporary view with the same name."""
    file_names = Folder.at(spark, source_dir).names()
    for name in SCHEMAS:
        if f"{name}.parquet" in file_names:
            read_source(spark, source_dir, name).createOrReplaceTempView(name)


def register_tables(warehouse: Warehouse) -> None:
    """Register each loaded table's current snapshot as a temporary view with the same name."""
    for table in map(warehouse.table, TABLES):
        if table.folder.exists():
            table.read().createOrReplaceTempView(table.spec.name)
