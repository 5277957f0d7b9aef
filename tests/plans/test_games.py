from tests.building import jan, make_box_score
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_query_sql_pairs,
    plans_of_writes,
)
from varve.plans.games import jobs, model, queries
from varve.plans.games import sql as expected


@parametrize_query_sql_pairs(
    (queries.game_details_duplicate_audit, expected.DUPLICATE_LINES),
    (queries.game_details_dedup, expected.DISTINCT_LINES),
    (queries.game_details_earliest, expected.EARLIEST_LINES),
    (queries.start_position_domain_audit, expected.INVALID_START_POSITIONS),
    (queries.game_facts_key_audit, expected.FACT_KEY_VIOLATIONS),
    (queries.game_facts_load, expected.FACTS),
    (queries.game_facts_quarantine, expected.REJECTED_FACTS),
    (queries.game_facts_with_teams, expected.FACTS_WITH_TEAMS),
    (queries.player_home_away_rollup, expected.HOME_AWAY_ROLLUP),
    (queries.player_seasons_from_facts, expected.SEASON_AVERAGES),
    (queries.team_season_summary, expected.TEAM_SEASONS),
)
def test_query_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_rollup_is_sorted_by_bail_pct_descending(spark, sample_dir):
    bail_pcts = [
        row.bail_pct
        for row in queries.player_home_away_rollup(spark, sample_dir).collect()
    ]
    assert bail_pcts == sorted(bail_pcts, reverse=True)


def test_fact_load_scans_game_details_once_with_three_shuffles(spark, tiny_dir):
    with plans_of_writes(spark) as plans:
        queries.game_facts_load(spark, tiny_dir)
    [plan_above_scan, _] = "".join(plans).split("game_details.parquet")
    assert plan_above_scan.count("Exchange") == 3


def test_fact_load_is_idempotent_and_quarantines_key_violations(source, warehouse):
    games_df = source(
        "games",
        [
            (1, jan(9), 2022, 2),
            (1, jan(1), 2022, 1),
            (2, jan(1), None, None),
            (3, None, 2022, 1),
        ],
    )
    details_df = source(
        "game_details",
        [
            make_box_score(1, player=1, pts=12),
            make_box_score(1, player=1, pts=10),
            make_box_score(2, player=2, pts=20),
            make_box_score(1, player=3),
            make_box_score(2, player=3),
            make_box_score(3, player=1),
            make_box_score(404, player=1),
        ],
    )
    for _ in range(2):
        jobs.load_facts(details_df, games_df, warehouse)

    facts_table = warehouse.table(model.GAME_FACTS)
    rejected_table = warehouse.table(model.REJECTED_FACTS)
    assert facts_table.partitions() == [None, 2022]
    assert_rows_equal(
        facts_table.read().select(
            "dim_player_id", "dim_game_date", "dim_is_playing_at_home", "m_pts"
        ),
        [(1, jan(1), True, 10), (2, jan(1), None, 20)],
    )
    assert_rows_equal(
        rejected_table.read().select("game_id", "dim_player_id", "problem"),
        [(1, 3, "duplicate_key"), (2, 3, "duplicate_key"), (3, 1, "null_key")],
    )
