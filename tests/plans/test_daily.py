import pytest

from tests.building import make_web_event, jan
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_query_sql_pairs,
    plan,
    plans_of_writes,
)
from tests.stopping import Stopped, fail_before_publishing
from varve.plans.activity.jobs import build_users_load
from varve.plans.activity.model import HOSTS_CUMULATED, USERS_CUMULATED
from varve.plans.daily import jobs, queries
from varve.plans.daily import sql as expected
from varve.plans.hits import IS_LATE, with_event_day
from varve.plans.metrics.jobs import build_user_metrics_load
from varve.session import map_concurrently
from varve.sources.tables import Warehouse


@pytest.fixture
def odd_sources(spark, source, tmp_path):
    """Return Parquet-backed events and their devices, covering nulls, duplicates, empty strings and a date gap."""
    events = [
        make_web_event(7, jan(-40), device=1),
        make_web_event(1, jan(30), device=1),
        *[make_web_event(1, jan(31), device=1)] * 2,
        make_web_event(None, jan(31), host="b.example", device=1),
        make_web_event(2, jan(31), host=None, device=2, days_late=2),
        make_web_event(3, jan(33), host=""),
        make_web_event(10**20 - 1, jan(33), device=9, days_late=1),
        make_web_event(4, jan(34), device=1),
        make_web_event(5, None, device=1),
    ]
    source("web_events", events).write.parquet(path := str(tmp_path / "log"))
    devices = [(1, "Chrome"), (1, "Chrome"), (1, ""), (2, None), (None, "Safari")]
    return with_event_day(spark.read.parquet(path)), source("devices", devices)


def count_event_log_scans(plans):
    return sum(
        "FileScan" in line and "event_time" in line
        for line in "".join(plans).splitlines()
    )


@parametrize_query_sql_pairs(
    (queries.web_tables_catch_up, expected.LOAD_LOG),
    (queries.web_tables_reload, expected.RELOAD_DELTAS),
    (queries.web_tables_reconciliation, expected.RECONCILED_USER_COUNTS),
)
def test_query_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_catch_up_recovers_from_partial_failure_and_logs_once(
    hit_log, source, warehouse
):
    hits_df = hit_log(
        make_web_event(1, jan(31)),
        make_web_event(1, jan(32)),
        make_web_event(2, jan(32)),
    )
    devices_df = source("devices", [])
    jobs.catch_up(hits_df, devices_df, warehouse, jan(31))
    with fail_before_publishing(HOSTS_CUMULATED), pytest.raises(Stopped):
        jobs.catch_up(hits_df, devices_df, warehouse, jan(32))
    users_table = warehouse.table(USERS_CUMULATED)
    hosts_table = warehouse.table(HOSTS_CUMULATED)
    assert (users_table.latest(), hosts_table.latest()) == (jan(32), jan(31))

    for _ in range(2):
        jobs.catch_up(hits_df, devices_df, warehouse, jan(32))

    assert users_table.unused_loads() == []
    assert_rows_equal(
        warehouse.table(jobs.LOAD_LOG).read(),
        [
            ("users_cumulated", jan(32), 2, 3),
            ("user_devices_cumulated", jan(32), 0, 0),
            ("hosts_cumulated", jan(32), 1, 2),
            ("array_metrics", jan(32), 2, 2),
            ("host_activity_reduced", jan(32), 1, 2),
        ],
    )


def test_catch_up_scans_event_log_once_for_all_days_and_tables(
    spark, odd_sources, warehouse
):
    jobs.catch_up(*odd_sources, warehouse, jan(29))
    with plans_of_writes(spark) as plans:
        for _ in range(2):
            jobs.catch_up(*odd_sources, warehouse, jan(31))
    assert count_event_log_scans(plans) == 1


def test_catch_up_of_lagging_and_empty_tables_matches_backfill(
    spark, odd_sources, warehouse
):
    users, user_metrics, devices, _, host_activity = loads = jobs.build_daily_loads(
        *odd_sources, warehouse
    )
    jobs.backfill([user_metrics, devices, host_activity], jan(30), jan(30))
    users.load(jan(31))

    jobs.catch_up(*odd_sources, warehouse, jan(33))

    backfill_loads = jobs.build_daily_loads(*odd_sources, Warehouse(spark))
    map_concurrently(spark, lambda load: load.load(jan(33)), backfill_loads)
    for load, backfilled in zip(loads, backfill_loads):
        assert_rows_equal(
            load.table.read(backfilled.table.partitions()), backfilled.table.read()
        )


def test_date_partitioned_log_is_read_directly_with_partition_pruning(
    spark, odd_sources, warehouse, tmp_path
):
    hits_df, devices_df = odd_sources
    path = str(tmp_path / "by_day")
    hits_df.withColumnRenamed("day", "event_date").write.parquet(
        path, partitionBy="event_date"
    )
    jobs.catch_up(hits_df, devices_df, warehouse, jan(30))
    with plans_of_writes(spark) as plans:
        jobs.catch_up(
            with_event_day(spark.read.parquet(path)), devices_df, warehouse, jan(31)
        )
    assert (
        sum(
            "PartitionFilters: [isnotnull(event_date" in plan_text
            for plan_text in plans
        )
        == 5
    )
    assert warehouse.table(USERS_CUMULATED).read([jan(31)]).count() == 3


def test_interrupted_reload_recovers_and_ignores_earlier_days(
    hit_log, source, warehouse
):
    devices_df = source("devices", [])
    original_df = hit_log(
        make_web_event(1, jan(30)),
        make_web_event(1, jan(31)),
        make_web_event(1, jan(32)),
    )
    jobs.backfill(
        jobs.build_daily_loads(original_df, devices_df, warehouse), jan(30), jan(32)
    )
    corrected_df = hit_log(
        make_web_event(9, jan(30)),
        make_web_event(2, jan(31)),
        make_web_event(1, jan(32)),
    )
    users, user_metrics, *_ = loads = jobs.build_daily_loads(
        corrected_df, devices_df, warehouse
    )

    with fail_before_publishing(USERS_CUMULATED), pytest.raises(Stopped):
        jobs.reload_from(loads, jan(31))
    jobs.reload_from(loads, jan(31))

    date_lists_df = users.table.read_latest().drop("date")
    assert_rows_equal(date_lists_df, [("1", [jan(32), jan(30)]), ("2", [jan(31)])])
    expected_metrics = [("1", [0] * 29 + [1, 0]), ("2", [0] * 30 + [1]), ("1", [1])]
    assert_rows_equal(
        user_metrics.table.read().select("user_id", "metric_array"), expected_metrics
    )


def test_reload_adds_one_event_log_scan_to_five_backfill_scans(spark, tiny_dir):
    with plans_of_writes(spark) as plans:
        queries.web_tables_reload(spark, tiny_dir)
    assert count_event_log_scans(plans) == 5 + 1


@pytest.mark.parametrize(
    "first", [jan(30), jan(31)], ids=["first snapshot", "later snapshot"]
)
def test_reload_with_late_arriving_events_matches_backfill(
    spark, odd_sources, warehouse, first
):
    hits_df, devices_df = odd_sources
    loads = jobs.build_daily_loads(
        hits_df.filter(f"NOT {IS_LATE}"), devices_df, warehouse
    )
    jobs.backfill(loads, jan(30), jan(33))

    jobs.reload(hits_df, devices_df, warehouse, first)

    backfill_loads = jobs.build_daily_loads(hits_df, devices_df, Warehouse(spark))
    jobs.backfill(backfill_loads, jan(30), jan(33))
    for load, backfilled in zip(loads, backfill_loads):
        assert_rows_equal(load.table.read(), backfilled.table.read())


def test_reload_is_noop_for_never_loaded_tables(spark, odd_sources, warehouse):
    with plans_of_writes(spark) as plans:
        jobs.reload(*odd_sources, warehouse, jan(31))
    assert plans == []


def test_summarize_loads_uses_one_shuffle_for_all_tables(odd_sources, warehouse):
    loads = jobs.build_daily_loads(*odd_sources, warehouse)
    jobs.backfill(loads[:-1], jan(31), jan(31))
    summary_df = jobs.summarize_loads(loads, [jan(31)])
    assert_rows_equal(
        summary_df.drop("load_day"),
        [
            ("users_cumulated", 3, 4),
            ("user_devices_cumulated", 4, 6),
            ("hosts_cumulated", 2, 4),
            ("array_metrics", 2, 4),
            ("host_activity_reduced", 0, 0),
        ],
    )
    assert plan(summary_df).count("Exchange") == 1


def test_reconciliation_counts_users_missing_from_each_table(hit_log, warehouse):
    build_users_load(
        hit_log(make_web_event(1, jan(1)), make_web_event(2, jan(1))), warehouse
    ).load(jan(2))
    build_user_metrics_load(
        hit_log(make_web_event(1, jan(1)), make_web_event(1, jan(2))), warehouse
    ).load(jan(2))
    assert_rows_equal(
        jobs.reconcile_users(warehouse), [(jan(1), 1, 1, 0), (jan(2), 0, 0, 1)]
    )
