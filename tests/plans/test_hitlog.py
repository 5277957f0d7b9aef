from datetime import datetime, timedelta

import pytest

from tests.building import make_web_event, jan
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_query_sql_pairs,
)
from tests.stopping import Stopped, fail_before_publishing
from varve.plans.hitlog import compaction, queries, sessions
from varve.plans.hitlog import sql as expected
from varve.sources.tables import LoadRejected


@pytest.fixture
def log(hit_log, warehouse):
    table = warehouse.table(compaction.HIT_LOG)
    hits_df = hit_log(
        *(make_web_event(n, jan(1), days_late=n % 3) for n in range(30)),
        *[make_web_event(1, jan(2))] * 2
    )
    compaction.write_daily_batches(hits_df, table)
    return table


@parametrize_query_sql_pairs((queries.session_facts_load, expected.SESSIONS))
def test_sessions_match_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_session_splits_only_when_gap_exceeds_timeout_across_dst_change(hit_log):
    start = datetime(2022, 11, 5, 23, 45)
    timeout = timedelta(minutes=30)
    times = [start + step * timeout for step in range(7)]
    after_timeout = times[-1] + timeout + timedelta(microseconds=1)
    page_views = [
        *((time, "/b") for time in times),
        (start, None),
        (times[-1], "/a"),
        (after_timeout, None),
    ]
    hits_df = hit_log(
        *(
            make_web_event(1, jan(1), url=url) | {"event_time": time}
            for time, url in page_views * 2
        )
    )
    assert_rows_equal(
        sessions.sessionize(hits_df).drop("user_id", "host", "session_date"),
        [
            (start, times[-1], 9, "/b", "/a"),
            (after_timeout, after_timeout, 1, None, None),
        ],
    )


@parametrize_query_sql_pairs((queries.hit_log_compaction, expected.DAILY_CONTENTS))
def test_compaction_preserves_rows_and_writes_one_file_per_day(
    sample_results, sample_dir, query, sql
):
    report_df = sample_results(query)
    assert_matches_sql(report_df.select(report_df.columns[:5]), sample_dir, sql)
    assert report_df.filter("files_before < deliveries OR files_after != 1").isEmpty()


def test_interrupted_compaction_recovers_and_rewrites_only_fragmented_partitions(
    log, tmp_path
):
    rows = log.read().collect()
    untouched_files = log.read([jan(2)]).inputFiles()
    with fail_before_publishing(compaction.HIT_LOG), pytest.raises(Stopped):
        compaction.compact(log)
    assert_rows_equal(log.read(), rows)

    assert_rows_equal(
        compaction.compact(log).drop("bytes_before"), [(jan(1), 3, 1), (jan(2), 1, 1)]
    )

    assert_rows_equal(log.read(), rows)
    assert log.read([jan(2)]).inputFiles() == untouched_files
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_compaction_is_rejected_if_rows_change(log, monkeypatch):
    monkeypatch.setattr(compaction, "_deal", lambda df, *_: df.replace("/", "/other"))
    with pytest.raises(LoadRejected, match="changed rows"):
        compaction.compact(log)
