import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_query_sql_pairs,
    plan,
    plans_of_writes,
    run_sql,
)
from varve.plans.matches import jobs, model, queries
from varve.plans.matches import sql as expected
from varve.sources import buckets


@pytest.fixture
def matches(source):
    awards = [("m1", "ace", medal, 1) for medal in ("spree", "x", "y")]
    return model.Matches(
        source(
            "match_headers",
            [("m1", "duel", "b"), ("m2", None, "a"), ("empty", "z", "b")],
        ),
        source(
            "match_details", [("m1", "ace", 10), ("m2", "ace", 0), ("m1", "steady", 6)]
        ),
        source("medals_matches_players", [*awards, ("m2", "absent", "spree", 9)]),
    )


@pytest.fixture
def lookups(source):
    medals_df = source("medals", [("spree", "Killing Spree"), ("x", "killing spree")])
    return medals_df, source(
        "maps", [("b", "Bay"), ("b", "Basin"), ("duel", "Not a playlist")]
    )


@parametrize_query_sql_pairs(
    (queries.match_bucketed_join, expected.LINES_WITH_AWARDS),
    (queries.match_analytics_report, expected.WINNERS),
    (queries.medal_awards_enriched, expected.ENRICHED_AWARDS),
    (queries.match_player_profiles, expected.PLAYER_PROFILES),
    (queries.playlist_map_summary, expected.PLAYLIST_MAP_TOTALS),
    (queries.top_map_per_medal, expected.TOP_MAPS_BY_MEDAL),
)
def test_query_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_every_sort_layout_contains_full_dataset(spark, sample_dir):
    report = queries.match_sort_layouts(spark, sample_dir).collect()
    _, [totals] = run_sql(sample_dir, expected.LINE_TOTALS)
    min_bytes = min(row.bytes for row in report)
    assert [row.layout for row in report] == [
        ",".join(sort_cols) for sort_cols in queries.SORT_LAYOUTS
    ]
    assert {(row.row_count, row.total_kills, row.total_medals) for row in report} == {
        totals
    }
    assert min_bytes > 0 and all(
        row.is_smallest == (row.bytes == min_bytes) for row in report
    )


def test_winners_avoid_medal_join_fan_out_and_break_ties_by_lowest_id(matches, lookups):
    assert_rows_equal(
        model.compute_winners(model.lines_with_sprees(matches, lookups[0]), lookups[1]),
        [
            ("top_player", "steady", None, 6.0),
            ("top_playlist", "duel", None, 1.0),
            ("top_map", "a", None, 1.0),
            ("top_killing_spree_map", "b", "Basin", 1.0),
        ],
    )


def test_uses_bucketed_join_unless_bucket_exceeds_size_limit(
    matches, lookups, warehouse, monkeypatch
):
    for _ in range(2):
        jobs.write_bucketed_tables(matches, warehouse)

    with jobs.joined_matches(warehouse, model.Matches.lines_with_awards) as joined_df:
        assert "Exchange" not in plan(joined_df)
        assert plan(joined_df).count("16 out of 16") == 3
        assert_rows_equal(joined_df, matches.lines_with_awards())
    with jobs.joined_matches(
        warehouse, lambda match_data: model.enrich_awards(match_data, *lookups)
    ) as enriched_df:
        assert plan(enriched_df).count("BroadcastHashJoin") == 2

    with plans_of_writes(warehouse.spark) as plans:
        jobs.load_winners(*lookups, warehouse)
    assert [plan_text.count("FileScan") for plan_text in plans] == [3]

    monkeypatch.setattr(buckets, "MAX_BUCKET_BYTES", 1)
    with jobs.joined_matches(warehouse, model.Matches.lines_with_awards) as joined_df:
        assert "Bucketed: true" not in plan(joined_df)
        assert_rows_equal(joined_df, matches.lines_with_awards())


def test_shuffles_skewed_match_and_uses_bucketed_join_for_the_rest(
    matches, warehouse, monkeypatch
):
    monkeypatch.setattr(jobs, "HOT_MATCH_ROWS", 4)
    jobs.write_bucketed_tables(matches, warehouse)
    with jobs.joined_matches(warehouse, model.Matches.lines_with_awards) as joined_df:
        shuffles = [
            line for line in plan(joined_df).splitlines() if "hashpartitioning" in line
        ]
        assert plan(joined_df).count("16 out of 16") == 3
        assert len(shuffles) == 2 and all("player_id" in line for line in shuffles)
        assert_rows_equal(joined_df, matches.lines_with_awards())
