from tests.comparing import assert_matches_sql, parametrize_query_sql_pairs
from varve.plans.activity.sql import DEVICE_BITMAPS
from varve.plans.actors.sql import HISTORY_2022
from varve.plans.games.sql import FACTS
from varve.plans.metrics.model import ARRAY_METRICS
from varve.plans.metrics.sql import (
    HOST_ARRAYS_OF_WHOLE_MONTHS,
    USER_ARRAYS_WITHIN_GRACE,
)
from varve.sources.raw import get_source_bytes
from varve.streaming import queries
from varve.streaming import sql as expected
from varve.streaming.host_days import CLOSED_HOST_DAYS, HostDayClose
from varve.streaming.replay import replay


@parametrize_query_sql_pairs(
    (queries.stream_hits_landing, expected.DISTINCT_HITS),
    (queries.stream_user_datelists, expected.CURRENT_USER_DATES),
    (queries.stream_device_bitmaps, DEVICE_BITMAPS),
    (queries.stream_host_activity, HOST_ARRAYS_OF_WHOLE_MONTHS),
    (queries.stream_array_metrics_cutoff, USER_ARRAYS_WITHIN_GRACE),
    (queries.stream_host_day_close, expected.CLOSED_HOST_DAYS),
    (queries.set_aside_visits_repair, expected.CORRECTED_HOST_DAYS),
    (queries.stream_game_facts, FACTS),
    (queries.stream_actors_scd, HISTORY_2022),
)
def test_replay_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_replay_uses_multiple_batches_and_is_idempotent(spark, tiny_dir, warehouse):
    for _ in range(2):
        result_df = queries.stream_array_metrics_cutoff(
            spark, tiny_dir, table_dir=warehouse.folder.path
        )
        assert_matches_sql(result_df, tiny_dir, USER_ARRAYS_WITHIN_GRACE)
        assert warehouse.table(ARRAY_METRICS).notes() == {"user_hits_batch": 2}


def test_smaller_batches_close_the_same_days(spark, tiny_dir, warehouse):
    batch_bytes = get_source_bytes(spark, tiny_dir, "web_events") // 2
    replay(tiny_dir, "web_events", [HostDayClose(warehouse)], batch_bytes)
    closed_table = warehouse.table(CLOSED_HOST_DAYS)
    assert closed_table.notes()["host_day_close_batch"] >= 4
    result_df = closed_table.read().select("host", "day", "hits", "unique_visitors")
    assert_matches_sql(result_df, tiny_dir, expected.CLOSED_HOST_DAYS)
