"""Browsing sessions: the grain between individual hits and daily activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.plans.hits import deduplicate_hits, normalize_keys
from varve.sources.tables import TableSpec, Warehouse

# A session ends when the gap between a user's consecutive hits on a host exceeds this timeout.
SESSION_TIMEOUT = "INTERVAL 30 MINUTES"

SESSION_FACTS = TableSpec(
    name="fct_sessions",
    schema={
        "user_id": "string",
        "host": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "session_date": "date",
        "hits": "bigint",
        "entry_url": "string",
        "exit_url": "string",
    },
    key=("user_id", "host", "session_start"),
    partition_by="session_date",
)


def sessionize(hits: DataFrame) -> DataFrame:
    """Group deduplicated hits into sessions per user and host, with entry and exit URLs.

    Hits are pre-aggregated into fixed time slots the length of the timeout, so no slot spans two
    sessions. The window runs over slots, which bounds its size by the time range even for a heavily
    skewed user. Ties on the first or last timestamp resolve to the smallest non-null URL.
    """
    elapsed_sql = "(event_time - TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    slotted_hits = normalize_keys(deduplicate_hits(hits), "user_id", "host").selectExpr(
        "user_id",
        "host",
        f"{elapsed_sql} DIV {SESSION_TIMEOUT} AS slot",
        "1L AS hits",
        "struct(event_time, url IS NULL AS lacks_url, url) AS opening",
        f"struct(-{elapsed_sql} AS latest_first, url IS NULL AS lacks_url, url, event_time) AS closing",
    )
    agg_exprs = [
        "sum(hits) AS hits",
        "min(opening) AS opening",
        "min(closing) AS closing",
    ]
    slot_window = "OVER (PARTITION BY user_id, host ORDER BY slot)"
    gap_sql = f"opening.event_time - lag(closing.event_time) {slot_window}"
    return (
        slotted_hits.groupBy("user_id", "host", "slot")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("*", f"{gap_sql} > {SESSION_TIMEOUT} AS starts_anew")
        .selectExpr("*", f"count_if(starts_anew) {slot_window} AS session")
        .groupBy("user_id", "host", "session")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "user_id",
            "host",
            "opening.event_time AS session_start",
            "closing.event_time AS session_end",
            "CAST(opening.event_time AS date) AS session_date",
            "hits",
            "opening.url AS entry_url",
            "closing.url AS exit_url",
        )
    )


def load_sessions(hits: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the session fact table from the full hit log."""
    warehouse.table(SESSION_FACTS).replace(
        sessionize(hits).hint("rebalance", "session_date")
    )
