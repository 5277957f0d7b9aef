import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_query_sql_pairs,
)
from varve.plans.players import jobs, model, queries
from varve.plans.players import sql as expected


@pytest.fixture
def seasons(source):
    return source(
        "player_seasons",
        [
            {"player_name": "O'Back", "season": 1998, "pts": 0, "college": "First"},
            {"player_name": "O'Back", "season": 2001, "pts": 24},
            {"player_name": "Rookie", "season": 2001, "college": ""},
        ],
    )


@parametrize_query_sql_pairs(
    (queries.players_season_load, expected.SNAPSHOT_2001),
    (queries.players_cumulative_backfill, expected.ALL_SNAPSHOTS),
    (queries.players_season_replay, expected.SEASON_TRANSITIONS),
    (queries.players_snapshot_lookup, expected.SNAPSHOT_1997),
    (queries.player_history_unnest, expected.NUMBERED_SEASONS),
    (queries.star_player_growth, expected.STAR_GROWTH),
    (queries.players_scd_backfill, expected.HISTORY),
    (queries.players_scd_incremental, expected.HISTORY_2001),
)
def test_query_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_growth_ratio_is_sorted_descending_with_nulls_first(spark, sample_dir):
    ratios = [
        row.growth_ratio
        for row in queries.star_player_growth(spark, sample_dir).collect()
    ]
    non_null_ratios = [ratio for ratio in ratios if ratio is not None]
    assert None in ratios
    assert ratios == [None] * ratios.count(None) + sorted(non_null_ratios, reverse=True)


def test_partial_replay_resumes_and_matches_backfill(seasons, warehouse):
    table = warehouse.table(model.PLAYERS)
    jobs.catch_up(seasons, warehouse, max_loads=2)
    assert table.partitions() == [1998, 1999]

    jobs.catch_up(seasons, warehouse)

    replayed_df = table.read()
    assert table.unused_loads() == []
    assert_rows_equal(
        replayed_df.filter("college = 'First'").select(
            "scoring_class", "years_since_last_season"
        ),
        [("bad", 0), ("bad", 1), ("bad", 2), ("star", 0)],
    )
    jobs.backfill(seasons, warehouse)
    assert_rows_equal(table.read(), replayed_df)


def test_lookup_reads_one_season_partition_and_filters_by_player(seasons, warehouse):
    jobs.backfill(seasons, warehouse, at_least_through=2002)
    player_df = jobs.read_players_as_of(warehouse, 2002, "O'Back")
    assert_rows_equal(
        player_df.selectExpr("season_stats.pts", "years_since_last_season"),
        [([0, 24], 1)],
    )
    assert all("current_season=2002" in path for path in player_df.inputFiles())
