import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import make_film_credit, make_web_event, jan, make_box_score
from tests.comparing import assert_rows_equal, plans_of_writes
from tests.stopping import fail_before_publishing
from varve.plans.actors.model import ACTORS_HISTORY, history
from varve.plans.games.model import GAME_FACTS, REJECTED_FACTS
from varve.plans.metrics.model import ARRAY_METRICS, HOST_ACTIVITY
from varve.sources.raw import stream_source
from varve.sources.scratch import checkpoint
from varve.streaming import activity, actors, games, host_days, landing, metrics
from varve.streaming.runner import MicroBatch, run


@pytest.fixture
def deliver(spark, source, tmp_path):
    """Add an input file and run the jobs, optionally failing one table's load and retrying."""
    input_dir = str(tmp_path / "inbox")

    def append_and_run(jobs, source_name, rows, fail_on=None):
        source(source_name, rows).coalesce(1).write.mode("append").parquet(input_dir)
        stream_df = stream_source(spark, input_dir, source_name)
        if fail_on:
            expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
            with fail_before_publishing(fail_on), expect_failure:
                run(stream_df, jobs)
        run(stream_df, jobs)

    return append_and_run


def test_redelivered_hits_are_deduplicated_regardless_of_delay(deliver, warehouse):
    jobs = [landing.HitLanding(warehouse)]
    first_batch = [make_web_event(None, jan(1), url=None)] * 2 + [
        make_web_event(1, None)
    ]
    deliver(jobs, "web_events", first_batch, fail_on=landing.LANDED_HITS)
    second_batch = [
        make_web_event(None, jan(1), url=url, days_late=400) for url in (None, "")
    ]
    deliver(jobs, "web_events", second_batch)

    landed_df = warehouse.table(landing.LANDED_HITS).read([jan(1)])
    assert_rows_equal(landed_df.select("url"), [(None,), ("",)])
    assert warehouse.table(landing.UNDATED_HITS).read().count() == 1


def test_dedup_prunes_landed_hits_by_time_and_projects_only_digests(
    spark, source, warehouse
):
    job = landing.HitLanding(warehouse)
    job.apply(
        MicroBatch(
            job.name,
            0,
            source(
                "web_events", [make_web_event(1, jan(1)), make_web_event(1, jan(2))]
            ),
        )
    )
    with plans_of_writes(spark) as plans:
        job.apply(
            MicroBatch(
                job.name,
                1,
                source(
                    "web_events", [make_web_event(1, jan(2)), make_web_event(2, jan(2))]
                ),
            )
        )
    [scan_plan] = [
        plan.rpartition("Exchange")[2] for plan in plans if "FileScan" in plan
    ]
    assert re.search(r"Project \[struct\(.*\) AS digest#\d+\]", scan_plan)
    assert "(1 paths)" in scan_plan and "GreaterThanOrEqual(event_time" in scan_plan
    assert warehouse.table(landing.LANDED_HITS).read().count() == 3


def test_landing_reads_a_batch_twice(spark, source, warehouse, tmp_path):
    hits = [
        make_web_event(1, jan(1)),
        make_web_event(2, jan(2)),
        make_web_event(3, None),
    ]
    input_dir = str(tmp_path / "inbox")
    source("web_events", hits).write.parquet(input_dir)
    query = landing.HitLanding(warehouse).start(
        stream_source(spark, input_dir, "web_events")
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        hits
    )


def test_retry_deduplicates_batch_committed_only_to_quarantine(deliver, warehouse):
    jobs = [landing.HitLanding(warehouse)]
    deliver(jobs, "web_events", [make_web_event(1, jan(1))])
    second_batch = [
        make_web_event(1, jan(1)),
        make_web_event(2, jan(1)),
        make_web_event(3, None),
    ]
    deliver(jobs, "web_events", second_batch, fail_on=landing.LANDED_HITS)
    assert_rows_equal(
        warehouse.table(landing.LANDED_HITS).read().select("user_id"), [(1,), (2,)]
    )
    assert_rows_equal(
        warehouse.table(landing.UNDATED_HITS).read().select("user_id"), [(3,)]
    )


def test_deduplicates_edge_case_timestamps_and_keeps_undated_duplicates(
    source, warehouse
):
    # Synthetic edge cases: datetime limits, time slice boundaries, and an hour that DST skips.
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(1970, 1, 1),
        datetime(2023, 3, 12, 2, 35),
        datetime.max,
    ]
    dated = [
        {**make_web_event(None, jan(1), host=None), "event_time": ts}
        for ts in timestamps
    ]
    undated = [make_web_event(None, None, url=None)] * 2
    job = landing.HitLanding(warehouse)
    for batch_id, rows in enumerate([undated, dated * 2, [], dated + undated]):
        job.apply(MicroBatch(job.name, batch_id, source("web_events", rows)))
    assert_rows_equal(
        warehouse.table(landing.LANDED_HITS).read().select("event_time"),
        zip(timestamps),
    )
    assert_rows_equal(
        warehouse.table(landing.UNDATED_HITS).read(), source("web_events", undated * 2)
    )


def test_deduplicates_hits_with_non_nullable_event_time(source, warehouse):
    job = landing.HitLanding(warehouse)
    hits_df = source("web_events", [make_web_event(1, None)])
    non_nullable_df = hits_df.selectExpr(
        "* EXCEPT (event_time)", "TIMESTAMP_NTZ '2023-01-01' AS event_time"
    )
    for batch_id in range(2):
        job.apply(MicroBatch(job.name, batch_id, checkpoint(non_nullable_df)))
    assert warehouse.table(landing.LANDED_HITS).read().count() == 1


def test_lost_checkpoint_raises_instead_of_skipping_batches(source, warehouse):
    table = warehouse.table(metrics.LATE_HITS)
    df = source("web_events", [make_web_event(1, jan(1))])
    MicroBatch("stream", 5, df).append(table, df)
    with pytest.raises(RuntimeError, match="progress was lost"):
        MicroBatch("stream", 0, df).append(table, df)


def test_visitors_and_hits_are_counted_once_across_batches_and_failures(
    deliver, warehouse
):
    jobs = [metrics.HostActivity(warehouse)]
    deliver(
        jobs,
        "web_events",
        [make_web_event(1, jan(1))] * 2,
        fail_on=metrics.SEEN_VISITORS,
    )
    deliver(
        jobs,
        "web_events",
        [make_web_event(1, jan(1)), make_web_event(2, jan(1))],
        fail_on=HOST_ACTIVITY,
    )
    deliver(jobs, "web_events", [make_web_event(None, jan(1))])
    activity_df = warehouse.table(HOST_ACTIVITY).read()
    assert_rows_equal(
        activity_df, [("a.example", jan(1), [4] + [0] * 30, [2] + [0] * 30)]
    )


def test_hits_past_grace_period_are_quarantined_and_retry_is_idempotent(
    deliver, warehouse
):
    hits = [
        make_web_event(1, jan(2), days_late=days, url=f"/{days}")
        for days in (-3, 0, 1, 2)
    ]
    deliver(
        [metrics.UserHitsWithCutoff(warehouse)],
        "web_events",
        hits,
        fail_on=metrics.LATE_HITS,
    )
    [metrics_row] = warehouse.table(ARRAY_METRICS).read().collect()
    assert metrics_row.metric_array == [0, 3] + [0] * 29
    assert_rows_equal(
        warehouse.table(metrics.LATE_HITS).read().select("url"), [("/2",)]
    )


def test_day_closes_once_and_future_event_time_closes_no_days(deliver, warehouse):
    jobs = [host_days.HostDayClose(warehouse)]
    closed_table = warehouse.table(host_days.CLOSED_HOST_DAYS)
    deliver(
        jobs,
        "web_events",
        [make_web_event(1, jan(1)), make_web_event(9, jan(40), days_late=-39)],
    )
    assert closed_table.read().isEmpty()

    hits_within_grace = [
        make_web_event(1, jan(1), days_late=1),
        make_web_event(2, jan(1), days_late=1),
        make_web_event(1, jan(4)),
    ]
    deliver(jobs, "web_events", hits_within_grace, fail_on=host_days.CLOSED_HOST_DAYS)
    deliver(
        jobs,
        "web_events",
        [make_web_event(3, jan(1), days_late=3), make_web_event(4, date(1969, 1, 1))],
    )

    assert_rows_equal(closed_table.read(), [("a.example", jan(1), 3, 2, 0, 0, jan(1))])
    out_of_window_df = warehouse.table(host_days.OUT_OF_WINDOW_VISITS).read()
    assert_rows_equal(out_of_window_df.select("user_id"), [(9,), (3,), (4,)])


def test_late_file_is_quarantined_and_merged_once(deliver, warehouse):
    jobs = [host_days.HostDayClose(warehouse)]
    closed_table = warehouse.table(host_days.CLOSED_HOST_DAYS)
    deliver(jobs, "web_events", [make_web_event(1, jan(1)), make_web_event(1, jan(10))])
    deliver(
        jobs,
        "web_events",
        [
            make_web_event(1, jan(1)),
            make_web_event(2, jan(1)),
            make_web_event(3, jan(10), days_late=5),
        ],
    )
    open_day_df = warehouse.table(host_days.ACCEPTED_VISITORS).read([jan(10)])
    hit_counts = [df.first().hits for df in (closed_table.read(), open_day_df)]
    assert [
        *hit_counts,
        warehouse.table(host_days.OUT_OF_WINDOW_VISITS).read().count(),
    ] == [1, 1, 3]

    for _ in range(2):
        host_days.merge_out_of_window_visits(warehouse)
    assert_rows_equal(closed_table.read().drop("host", "month"), [(jan(1), 3, 2, 2, 1)])

    deliver(jobs, "web_events", [make_web_event(1, jan(13)), make_web_event(2, jan(1))])
    host_days.merge_out_of_window_visits(warehouse)
    assert_rows_equal(
        closed_table.read().drop("host", "month"),
        [(jan(1), 4, 2, 3, 1), (jan(10), 2, 2, 1, 1)],
    )


def test_bitmaps_shift_and_include_pending_hits_as_date_advances(
    deliver, source, warehouse
):
    devices_df = source("devices", [(Decimal(5), "Chrome")])
    table = warehouse.table(activity.CURRENT_DEVICE_BITMAPS)
    for as_of, days, expected_bits in ((1, (1, 2, 6), "1"), (4, (4,), "1011")):
        job = activity.DeviceBitmapsJob(warehouse, devices_df, jan(as_of))
        deliver(
            [job], "web_events", [make_web_event(1, jan(day), device=5) for day in days]
        )
        assert table.read().first().activity_bitmap == expected_bits.ljust(32, "0")
    activity.DeviceBitmapsJob(warehouse, devices_df, jan(6)).resume()
    assert_rows_equal(
        table.read().select("activity_bitmap"), [("101011".ljust(32, "0"),)]
    )


def test_job_runs_with_processing_time_trigger(
    spark, source, warehouse, tmp_path_factory
):
    input_dir = str(tmp_path_factory.mktemp("inbox"))
    stream_df = stream_source(spark, input_dir, "web_events")
    query = activity.UserDates(warehouse).start(stream_df, every="100 milliseconds")
    try:
        for day in (jan(1), jan(2)):
            source("web_events", [make_web_event(1, day)]).write.mode("append").parquet(
                input_dir
            )
            query.processAllAvailable()
            assert (
                warehouse.table(activity.CURRENT_USER_DATES).read().first().last_active
                == day
            )
    finally:
        query.stop()


def test_stream_vacuums_loads_replaced_before_last_batch(deliver, warehouse):
    for day in (1, 2, 3):
        deliver(
            [activity.UserDates(warehouse)], "web_events", [make_web_event(1, jan(day))]
        )
    assert len(warehouse.table(activity.CURRENT_USER_DATES).unused_loads()) == 1


def test_data_files_contain_one_current_row_per_key_after_each_batch(
    spark, deliver, warehouse
):
    table = warehouse.table(activity.CURRENT_USER_DATES)
    active_days = set()
    for day in map(jan, (5, 1, 5)):
        deliver([activity.UserDates(warehouse)], "web_events", [make_web_event(1, day)])
        active_days.add(day)
        parquet_df = spark.read.parquet(*table.read().inputFiles())
        assert_rows_equal(
            parquet_df, [("1", sorted(active_days, reverse=True), max(active_days))]
        )


def test_corrected_box_score_rewrites_only_its_date_shard(deliver, source, warehouse):
    jobs = [
        games.GameFactsJob(
            warehouse, source("games", [(n, jan(n), 2022) for n in range(40)])
        )
    ]
    deliver(
        jobs, "game_details", [make_box_score(n, player=1, pts=9) for n in range(40)]
    )
    facts_table = warehouse.table(GAME_FACTS)
    files_before = set(facts_table.read().inputFiles())
    deliver(jobs, "game_details", [make_box_score(5, player=1, pts=7)])
    assert (
        len(files_before) == 8
        and len(files_before - set(facts_table.read([2022]).inputFiles())) == 1
    )
    assert facts_table.read().filter("m_pts = 7").first().dim_game_date == jan(5)


def test_facts_are_updated_and_retracted_across_seasons(deliver, source, warehouse):
    jobs = [
        games.GameFactsJob(
            warehouse, source("games", [(1, jan(1), 2022), (2, jan(1), None)])
        )
    ]
    facts_table = warehouse.table(GAME_FACTS)
    rejected_table = warehouse.table(REJECTED_FACTS)
    deliver(
        jobs,
        "game_details",
        [make_box_score(1, player=1, pts=9), make_box_score(1, player=2, pts=9)],
    )
    assert facts_table.read().count() == 2

    second_batch = [
        make_box_score(1, player=1, pts=7),
        make_box_score(2, player=2, pts=3),
    ]
    deliver(jobs, "game_details", second_batch, fail_on=GAME_FACTS)

    assert_rows_equal(facts_table.read().select("dim_player_id", "m_pts"), [(1, 7)])
    assert_rows_equal(
        rejected_table.read().select("game_id", "dim_player_id"), [(1, 2), (2, 2)]
    )


def test_credit_for_gap_year_merges_adjacent_intervals(deliver, warehouse):
    jobs = [actors.ActorHistoryJob(warehouse, 2002)]
    first_batch = [
        make_film_credit("a", "f1", 2000, 9),
        make_film_credit("a", "f3", 2002, 9),
        make_film_credit("b", "f1", 2002, 5),
    ]
    deliver(jobs, "actor_films", first_batch)
    assert warehouse.table(ACTORS_HISTORY).read().count() == 4

    deliver(
        jobs,
        "actor_films",
        [make_film_credit("a", "f2", 2001, 9)],
        fail_on=ACTORS_HISTORY,
    )

    intervals_df = (
        warehouse.table(ACTORS_HISTORY)
        .read()
        .select("actorid", "start_date", "end_date")
    )
    assert_rows_equal(intervals_df, [("a", 2000, 2002), ("b", 2002, 2002)])


def test_new_year_carries_forward_actors_without_new_credits(
    deliver, source, warehouse
):
    credits = [
        make_film_credit("a", "f1", 2001, 9),
        make_film_credit("b", "f1", 2001, 5),
        make_film_credit("a", "f2", 2002, 9),
    ]
    deliver([actors.ActorHistoryJob(warehouse, 2001)], "actor_films", credits[:2])
    deliver([actors.ActorHistoryJob(warehouse, 2002)], "actor_films", credits[2:])
    expected_df = history(source("actor_films", credits), 2002)
    assert_rows_equal(warehouse.table(ACTORS_HISTORY).read([2002]), expected_df)
