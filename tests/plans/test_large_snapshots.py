"""Tests for bucketed snapshot loads, with size thresholds lowered to trigger bucketing."""

from functools import partial
from unittest.mock import Mock

import pytest

from tests.building import jan
from tests.comparing import assert_matches_sql, plan, has_bucketed_scans_without_shuffle
from varve.plans.activity.jobs import build_devices_load, build_users_load
from varve.plans.activity.sql import DEVICE_LISTS, USER_LISTS
from varve.plans.actors.jobs import build_actors_load
from varve.plans.actors.sql import LATEST_SNAPSHOT
from varve.plans.hits import with_event_day
from varve.plans.metrics.jobs import build_host_activity_load, build_user_metrics_load
from varve.plans.metrics.sql import HOST_ARRAYS_OF_JANUARY, USER_ARRAYS_OF_JANUARY
from varve.sources import tables
from varve.sources.raw import read_source

BUCKETS = 5
DAYS = [jan(29), jan(30), jan(31)]


def actors(read, warehouse):
    return build_actors_load(read("actor_films"), warehouse)


def users(read, warehouse):
    return build_users_load(with_event_day(read("web_events")), warehouse)


def devices(read, warehouse):
    return build_devices_load(
        with_event_day(read("web_events")), read("devices"), warehouse
    )


def user_arrays(read, warehouse):
    return build_user_metrics_load(with_event_day(read("web_events")), warehouse)


def host_arrays(read, warehouse):
    return build_host_activity_load(with_event_day(read("web_events")), warehouse)


@pytest.mark.parametrize(
    "set_up, periods, sql",
    [
        pytest.param(actors, [2020, 2021, 2022], LATEST_SNAPSHOT, id="actors"),
        pytest.param(users, DAYS, USER_LISTS, id="users"),
        pytest.param(devices, DAYS, DEVICE_LISTS, id="devices"),
        pytest.param(user_arrays, DAYS, USER_ARRAYS_OF_JANUARY, id="user arrays"),
        pytest.param(host_arrays, DAYS, HOST_ARRAYS_OF_JANUARY, id="host arrays"),
    ],
)
def test_incremental_load_does_not_shuffle_bucketed_snapshot(
    spark, sample_dir, warehouse, monkeypatch, set_up, periods, sql
):
    write_spy = Mock(wraps=tables.write_buckets)
    audit_spy = Mock(wraps=tables.key_violations)
    monkeypatch.setattr(tables, "buckets_for", lambda size: BUCKETS if size else None)
    monkeypatch.setattr(tables, "write_buckets", write_spy)
    monkeypatch.setattr(tables, "key_violations", audit_spy)
    load = set_up(partial(read_source, spark, sample_dir), warehouse)

    for period in periods:
        load.load(period)

    snapshot_df = load.table.read_latest()
    assert_matches_sql(snapshot_df, sample_dir, sql)
    assert len(snapshot_df.inputFiles()) == BUCKETS
    assert has_bucketed_scans_without_shuffle(plan(write_spy.call_args.args[0]))
    violations_df = audit_spy(*audit_spy.call_args.args, **audit_spy.call_args.kwargs)
    assert has_bucketed_scans_without_shuffle(plan(violations_df))
