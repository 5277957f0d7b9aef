import pytest

from tests.building import make_film_credit
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_query_sql_pairs,
    plan,
    plans_of_writes,
)
from tests.stopping import Stopped, fail_before_publishing
from varve.plans.actors import jobs, model, queries
from varve.plans.actors import sql as expected
from varve.plans.periodic import MissingPeriodError


@pytest.fixture
def credits(source):
    return source(
        "actor_films",
        [
            make_film_credit("a", "f2", 1970, 8),
            make_film_credit("a", "f1", 1970, 9),
            make_film_credit("a", "f0", 1972, 6, actor="Renamed"),
            make_film_credit("b", "f1", 1971, None, actor=None),
        ],
    )


@parametrize_query_sql_pairs(
    (queries.actor_year_films, expected.FILMS_PER_YEAR),
    (queries.actors_yearly_load, expected.LATEST_SNAPSHOT),
    (queries.actors_cumulative_backfill, expected.ALL_SNAPSHOTS),
    (queries.actor_change_streaks, expected.CHANGE_STREAKS),
    (queries.actors_scd_backfill, expected.HISTORY_2021),
    (queries.actors_scd_incremental, expected.HISTORY_2022),
    (queries.actors_scd_restatement, expected.RESTATED_ROWS),
    (queries.actors_cumulative_restatement, expected.LATEST_SNAPSHOT),
    (queries.actors_scd_reconciliation, expected.VALID_HISTORY_COUNTS),
    (queries.actor_dimension_catch_up, expected.STORED_YEARS),
    (queries.actor_dimension_rollback, expected.INTERVAL_CHANGES_AFTER_ROLLBACK),
    (queries.actor_class_before_release, expected.CLASS_BEFORE_RELEASE),
    (queries.actor_class_transitions, expected.CLASS_TRANSITIONS),
)
def test_query_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_yearly_loads_need_only_current_year_and_match_backfill(credits, warehouse):
    for year in (1970, 1971, 1972, 1972):
        jobs.build_actors_load(credits.filter(f"year = {year}"), warehouse).load(year)
    loaded = warehouse.table(model.ACTORS).read()
    assert_rows_equal(
        loaded.filter("actorid = 'a'").selectExpr(
            "films.filmid", "quality_class", "is_active"
        ),
        [
            (["f1", "f2"], "star", True),
            (["f1", "f2"], "star", False),
            (["f1", "f2", "f0"], "bad", True),
        ],
    )
    jobs.build_actors_load(credits, warehouse).backfill(1970, 1972)
    assert_rows_equal(warehouse.table(model.ACTORS).read(), loaded)


def test_load_raises_when_previous_year_or_snapshot_is_missing(credits, warehouse):
    jobs.catch_up(credits, warehouse, 1970)
    with pytest.raises(
        MissingPeriodError, match="actors has no complete load for 1971"
    ):
        jobs.build_actors_load(credits, warehouse).load(1972)
    with pytest.raises(
        MissingPeriodError, match="actors has no complete load for 1971"
    ):
        jobs.build_history_load(credits, warehouse).load(1971)


def test_catch_up_resumes_partial_run_without_repeating_writes(credits, warehouse):
    actors = warehouse.table(model.ACTORS)
    history = warehouse.table(model.ACTORS_HISTORY)
    jobs.catch_up(credits, warehouse, 1970)
    jobs.catch_up(credits, warehouse, 1972, max_loads=1)
    assert (actors.latest(), history.latest()) == (1971, 1970)

    jobs.catch_up(credits, warehouse, 1972)
    jobs.catch_up(credits, warehouse, 1972)

    assert actors.partitions() == history.partitions() == [1970, 1971, 1972]
    assert actors.unused_loads() == history.unused_loads() == []
    assert_rows_equal(history.read([1972]), model.history(credits, 1972))

    before = history.read()
    jobs.build_history_load(credits.filter("false"), warehouse).load(1972)
    assert_rows_equal(history.read(), before)


def test_restatement_matches_rebuild_and_is_idempotent(credits, warehouse):
    late_credits = credits.filter("filmid = 'f0'")
    jobs.build_history_load(credits.exceptAll(late_credits), warehouse).backfill(1972)
    history_load = jobs.build_history_load(credits, warehouse)
    assert_rows_equal(
        history_load.restate(late_credits, 1972),
        [
            ("delete", "a", "star", False, 1971, 1972),
            ("insert", "a", "star", False, 1971, 1971),
            ("insert", "a", "bad", True, 1972, 1972),
        ],
    )
    assert history_load.restate(late_credits, 1972).isEmpty()
    assert_rows_equal(history_load.table.read(), model.history(credits, 1972))


def test_history_plan_does_not_collect_film_arrays(credits):
    assert "collect_list" not in plan(model.history(credits, 1972))


def test_snapshot_restatement_rewrites_only_from_late_credit_year_onward(
    credits, warehouse
):
    late_credits = credits.filter("actorid = 'b'")
    jobs.build_actors_load(credits.exceptAll(late_credits), warehouse).backfill(
        1970, 1972
    )
    actors_load = jobs.build_actors_load(credits, warehouse)
    first_year_files = actors_load.table.read([1970]).inputFiles()

    actors_load.restate(model.entries(late_credits))

    assert actors_load.table.read([1970]).inputFiles() == first_year_files
    rebuilt = model.DIMENSION.snapshots(actors_load.entries, 1972)
    assert_rows_equal(actors_load.table.read(), rebuilt.select(*model.ACTORS.schema))


def test_restatement_filters_to_affected_actors_before_aggregating(
    spark, credits, warehouse
):
    jobs.catch_up(credits, warehouse, 1972)
    with plans_of_writes(spark) as plans:
        jobs.restate(credits, credits.filter("actorid = 'b'"), warehouse)
    rebuild_plans = [query_plan for query_plan in plans if "LeftSemi" in query_plan]
    assert len(rebuild_plans) == 2
    assert all(
        query_plan.rindex("Aggregate") < query_plan.index("LeftSemi")
        for query_plan in rebuild_plans
    )


def test_interrupted_rollback_completes_on_retry_and_loading_resumes(
    credits, warehouse
):
    actors = warehouse.table(model.ACTORS)
    history = warehouse.table(model.ACTORS_HISTORY)
    jobs.catch_up(credits, warehouse, 1972)
    with pytest.raises(MissingPeriodError, match="1970"):
        jobs.roll_back(warehouse, 1971)
    jobs.build_actors_load(credits, warehouse).backfill(1970, 1972)
    retained_files = actors.read([1970, 1971]).inputFiles()

    with fail_before_publishing(model.ACTORS), pytest.raises(Stopped):
        jobs.roll_back(warehouse, 1971)
    assert jobs.roll_back(warehouse, 1971).filter("change = 'withdrawn'").count() == 2

    assert actors.read().inputFiles() == retained_files and history.partitions() == [
        1971
    ]
    jobs.catch_up(credits, warehouse, 1972)
    assert_rows_equal(history.read([1972]), model.history(credits, 1972))
