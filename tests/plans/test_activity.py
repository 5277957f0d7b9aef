from decimal import Decimal

import pytest

from tests.building import make_web_event, jan
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_query_sql_pairs,
    plan,
)
from tests.stopping import Stopped, fail_before_publishing
from varve.plans.activity import jobs, model, queries
from varve.plans.activity import sql as expected
from varve.plans.hits import filter_on_day, read_hits
from varve.session import scoped_settings

HUGE_ID = 2**64 - 1


@pytest.fixture
def devices(source):
    device_browsers = [
        (1, "Chrome"),
        (1, "Chrome"),
        (2, "Chrome"),
        (2, "Edge"),
        (3, None),
    ]
    return source(
        "devices", [(Decimal(device), browser) for device, browser in device_browsers]
    )


@parametrize_query_sql_pairs(
    (queries.user_activity_flags, expected.USER_FLAGS),
    (queries.users_cumulated_daily_load, expected.USER_LISTS),
    (queries.hosts_cumulated_daily_load, expected.HOST_LISTS),
    (queries.user_devices_daily_load, expected.DEVICE_LISTS),
    (queries.user_devices_next_day, expected.DEVICE_LISTS_OF_NEXT_DAYS),
    (queries.users_cumulated_backfill, expected.USER_LISTS_OF_MONTH),
    (queries.user_devices_backfill, expected.DEVICE_LISTS_OF_WHOLE_LOG),
    (queries.late_hits_datelist_repair, expected.REPAIRED_USER_LISTS),
    (queries.device_datelist_int, expected.DEVICE_BITMAPS),
    (queries.host_datelist_int, expected.HOST_BITMAPS),
    (queries.user_browser_activity_map, expected.BROWSER_ENTRIES),
    (queries.host_activity_calendar, expected.HOST_CALENDAR),
)
def test_query_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_daily_loads_need_only_current_day_and_match_backfill(hit_log, warehouse):
    hits = hit_log(
        *(make_web_event(HUGE_ID, jan(day)) for day in (1, 1, 3)),
        make_web_event(None, jan(2)),
        make_web_event(5, None)
    )
    for day in map(jan, (1, 2, 3, 3)):
        jobs.build_users_load(filter_on_day(hits, day), warehouse).load(day)
    users_load = jobs.build_users_load(hits, warehouse)
    loaded = users_load.table.read()
    assert_rows_equal(
        loaded,
        [
            (str(HUGE_ID), [jan(1)], jan(1)),
            (str(HUGE_ID), [jan(1)], jan(2)),
            (str(HUGE_ID), [jan(3), jan(1)], jan(3)),
        ],
    )
    users_load.backfill(jan(1), jan(3))
    assert_rows_equal(users_load.table.read(), loaded)


def test_load_next_resumes_after_last_complete_day_and_keeps_all_keys(
    hit_log, devices, warehouse
):
    hits = hit_log(
        *(make_web_event(7, jan(1), device=device) for device in (1, 2, 3, 404, None))
    )
    devices_load = jobs.build_devices_load(hits, devices, warehouse)
    assert devices_load.load_next() is None and devices_load.table.partitions() == []

    devices_load.rebuild()
    with fail_before_publishing(model.USER_DEVICES_CUMULATED), pytest.raises(Stopped):
        devices_load.load_next()

    assert devices_load.load_next() == jan(2)
    keys = [("1", "Chrome"), ("2", "Chrome"), ("2", "Edge")]
    assert_rows_equal(
        devices_load.table.read_latest(),
        [("7", *key, [jan(1)], jan(2)) for key in keys],
    )


def test_repair_adds_late_dates_idempotently(hit_log, warehouse):
    users_load = jobs.build_users_load(
        hit_log(make_web_event(1, jan(1)), make_web_event(1, jan(5))), warehouse
    )
    users_load.rebuild(jan(5))
    late_hits = hit_log(
        make_web_event(1, jan(3)),
        make_web_event(1, jan(1)),
        make_web_event(2, jan(2)),
        make_web_event(2, jan(6)),
    )
    expected_dates = {"1": [jan(5), jan(3), jan(1)], "2": [jan(2)]}
    for days_added in (1, 0):
        repaired = users_load.repair(late_hits, jan(5))
        assert_rows_equal(
            repaired,
            [(user, days, days_added, jan(5)) for user, days in expected_dates.items()],
        )


def test_browser_map_merges_dates_across_devices(hit_log, devices, warehouse):
    hits = hit_log(
        make_web_event(7, jan(1), device=1),
        make_web_event(7, jan(2), device=1),
        make_web_event(7, jan(2), device=2),
    )
    jobs.load_browser_maps(model.device_lists(hits, devices), warehouse, jan(2))
    [row] = warehouse.table(model.USER_BROWSERS).read().collect()
    assert row.browser_activity == {"Chrome": [jan(2), jan(1)], "Edge": [jan(2)]}


def test_day_filter_is_pushed_down_and_columns_are_pruned(spark, tiny_dir):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        query_plan = plan(
            model.user_lists(filter_on_day(read_hits(spark, tiny_dir), jan(31)))
        )
    assert "GreaterThanOrEqual(event_time,2023-01-31T00:00)" in query_plan
    assert "LessThan(event_time,2023-02-01T00:00)" in query_plan
    assert (
        "ReadSchema: struct<user_id:decimal(20,0),event_time:timestamp_ntz>"
        in query_plan
    )
