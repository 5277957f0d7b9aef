from datetime import date

import pytest

from tests.building import make_web_event, jan
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_query_sql_pairs,
)
from tests.stopping import Stopped, fail_before_publishing
from varve.plans.hits import deduplicate_hits, filter_on_day
from varve.plans.metrics import jobs, model, queries
from varve.plans.metrics import sql as expected

DECEMBER = date(2022, 12, 1)


@parametrize_query_sql_pairs(
    (queries.array_metrics_daily_upsert, expected.USER_ARRAYS_OF_JANUARY),
    (queries.host_activity_daily_upsert, expected.HOST_ARRAYS_OF_JANUARY),
    (queries.array_metrics_backfill, expected.USER_ARRAYS),
    (queries.host_activity_backfill, expected.HOST_ARRAYS),
    (queries.array_metrics_month_reload, expected.RELOADED_USER_ARRAYS),
    (queries.late_hits_reduced_repair, expected.REPAIRED_HOST_ARRAYS),
    (queries.metric_daily_totals, expected.DAILY_TOTALS),
    (queries.metric_array_length_audit, expected.ARRAY_LENGTHS),
    (queries.host_month_summary, expected.HOST_MONTHS),
    (queries.host_rolling_hits, expected.HOST_SERIES),
)
def test_query_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_upserts_match_backfill_across_month_boundary_reruns_and_gaps(
    hit_log, warehouse
):
    hits_df = hit_log(
        make_web_event(1, jan(0)),
        *(make_web_event(user, jan(1)) for user in (1, 1, 2, None)),
        make_web_event(3, jan(3))
    )
    for day in map(jan, (0, 1, 1, 3)):
        jobs.build_host_activity_load(filter_on_day(hits_df, day), warehouse).load(day)
    host_load = jobs.build_host_activity_load(hits_df, warehouse)
    incremental_df = host_load.table.read()
    assert host_load.latest() == jan(3)
    assert_rows_equal(
        incremental_df.drop("host"),
        [(DECEMBER, [0] * 30 + [1], [0] * 30 + [1]), (jan(1), [3, 0, 1], [2, 0, 1])],
    )
    host_load.backfill()
    assert_rows_equal(host_load.table.read(), incremental_df)


def test_upsert_preserves_other_months_and_metrics(hit_log, warehouse):
    hits_df = hit_log(
        make_web_event(1, jan(0)),
        make_web_event(1, jan(1), host=None),
        make_web_event(1, jan(2)),
    )
    table = warehouse.table(model.ARRAY_METRICS)
    jobs.build_user_metrics_load(hits_df, warehouse, list(model.USER_METRICS)).backfill(
        jan(1)
    )
    december_files = table.read([DECEMBER]).inputFiles()

    jobs.build_user_metrics_load(hits_df, warehouse).load(jan(2))

    metrics_df = table.read([jan(1)]).select("metric_name", "metric_array")
    assert_rows_equal(metrics_df, [("site_hits", [1, 1]), ("hosts_visited", [0])])
    assert table.read([DECEMBER]).inputFiles() == december_files


def test_unknown_metric_raises_value_error(hit_log, warehouse):
    with pytest.raises(ValueError, match="clicks"):
        jobs.build_user_metrics_load(hit_log(), warehouse, ["clicks"])


def test_empty_reload_clears_month_partition(hit_log, warehouse):
    jobs.build_user_metrics_load(
        hit_log(make_web_event(1, jan(0)), make_web_event(1, jan(1))), warehouse
    ).backfill()
    jobs.build_user_metrics_load(hit_log(), warehouse).reload_month(jan(1))
    assert_rows_equal(
        warehouse.table(model.ARRAY_METRICS).read().select("month_start"), [(DECEMBER,)]
    )


def test_interrupted_reload_preserves_existing_month_and_succeeds_on_retry(
    hit_log, warehouse
):
    hits_df = hit_log(make_web_event(1, jan(1)), make_web_event(1, jan(1), days_late=2))
    jobs.build_user_metrics_load(hits_df, warehouse).backfill()
    metrics_load = jobs.build_user_metrics_load(deduplicate_hits(hits_df), warehouse)
    with fail_before_publishing(model.ARRAY_METRICS), pytest.raises(Stopped):
        metrics_load.reload_month(jan(1))
    assert_rows_equal(metrics_load.table.read().select("metric_array"), [([2],)])
    metrics_load.reload_month(jan(1))
    assert_rows_equal(metrics_load.table.read().select("metric_array"), [([1],)])


def test_repair_deduplicates_visitors_and_is_idempotent(hit_log, warehouse):
    on_time_events = [
        make_web_event(1, jan(1)),
        make_web_event(1, jan(2)),
        make_web_event(1, jan(1), host="quiet"),
    ]
    late_events = [
        make_web_event(1, jan(1)),
        make_web_event(2, jan(1)),
        make_web_event(2, jan(2), host="new"),
        make_web_event(2, jan(3)),
    ]
    jobs.build_host_activity_load(hit_log(*on_time_events), warehouse).backfill()
    host_load = jobs.build_host_activity_load(
        hit_log(*on_time_events, *late_events), warehouse
    )
    for _ in range(2):
        host_load.repair(hit_log(*late_events))
        assert_rows_equal(
            host_load.table.read().drop("month"),
            [
                ("a.example", [3, 1], [2, 1]),
                ("quiet", [1, 0], [1, 0]),
                ("new", [0, 1], [0, 1]),
            ],
        )


def test_repair_handles_skipped_days_at_month_end(hit_log, warehouse):
    on_time_events = [
        make_web_event(1, jan(30)),
        make_web_event(1, jan(30), host="quiet"),
        make_web_event(1, jan(32)),
    ]
    for day in (jan(30), jan(32)):
        jobs.build_host_activity_load(hit_log(*on_time_events), warehouse).load(day)
    late_event = make_web_event(2, jan(31))
    host_load = jobs.build_host_activity_load(
        hit_log(*on_time_events, late_event), warehouse
    )

    host_load.repair(hit_log(late_event))

    january_df = host_load.table.read([jan(1)]).select("host", "hit_array")
    assert_rows_equal(
        january_df, [("a.example", [0] * 29 + [1, 1]), ("quiet", [0] * 29 + [1, 0])]
    )


def test_load_across_month_boundary_zero_fills_skipped_days(hit_log, warehouse):
    hits_df = hit_log(make_web_event(1, jan(30)), make_web_event(1, jan(32)))
    for load in (
        jobs.build_user_metrics_load(hits_df, warehouse),
        jobs.build_host_activity_load(hits_df, warehouse),
    ):
        load.load(jan(30))
        load.load(jan(32))
        assert sorted(row[-1] for row in load.table.read().collect()) == [
            [0] * 29 + [1, 0],
            [1],
        ]


def test_watermark_is_tracked_per_metric(hit_log, warehouse):
    hits_df = hit_log(*(make_web_event(1, jan(day)) for day in range(1, 8)))
    site_hits_load, hosts_visited_load, all_metrics_load = (
        jobs.build_user_metrics_load(hits_df, warehouse, metrics)
        for metrics in (["site_hits"], ["hosts_visited"], list(model.USER_METRICS))
    )
    site_hits_load.backfill(jan(6))
    hosts_visited_load.load(jan(2))
    site_hits_load.load(jan(3))
    all_metrics_load.load(jan(4))
    site_hits_load.backfill(jan(1))
    metrics_df = all_metrics_load.table.read().select("metric_name", "metric_array")
    assert_rows_equal(
        metrics_df, [("site_hits", [1] * 6), ("hosts_visited", [1, 1, 0, 1])]
    )
    assert (site_hits_load.latest(), all_metrics_load.latest()) == (jan(6), jan(4))
