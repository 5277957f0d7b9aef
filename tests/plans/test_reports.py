import pytest

from tests.building import jan
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_query_sql_pairs,
)
from varve.cli import main
from varve.plans.activity.sql import USER_FLAGS
from varve.plans.games.sql import HOME_AWAY_ROLLUP
from varve.plans.periodic import MissingPeriodError
from varve.plans.players.sql import STAR_GROWTH
from varve.plans.reports import queries
from varve.plans.reports import sql as expected
from varve.plans.reports.jobs import Reports


@parametrize_query_sql_pairs((queries.warehouse_reports, expected.KEY_METRICS))
def test_query_matches_sql(sample_results, sample_dir, query, sql):
    assert_matches_sql(sample_results(query), sample_dir, sql)


def test_reports_read_from_warehouse_without_source_data(
    spark, tiny_dir, warehouse, tmp_path
):
    queries.warehouse_reports(spark, tiny_dir, table_dir=warehouse.folder.path)
    paths_before = set((tmp_path / "tables").rglob("*"))

    period_args = ["--day", "2023-01-31", "--season", "2001"]
    main(
        [
            "reports",
            "--tables",
            warehouse.folder.path,
            *period_args,
            "--output",
            str(tmp_path),
        ]
    )

    for name, sql in (
        ("activity_flags", USER_FLAGS),
        ("star_growth", STAR_GROWTH),
        ("home_away_rollup", HOME_AWAY_ROLLUP),
    ):
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), tiny_dir, sql)
    facts_df = spark.read.parquet(str(tmp_path / "facts_with_teams"))
    name = facts_df.selectExpr("max(dim_player_name)").first()[0]
    player_reports = Reports(warehouse, name)
    assert_rows_equal(
        player_reports.facts_with_teams(),
        facts_df.filter(facts_df.dim_player_name == name),
    )
    assert all(
        "2023-01-02" in path
        for path in player_reports.activity_flags(jan(2)).inputFiles()
    )
    assert set((tmp_path / "tables").rglob("*")) == paths_before
    with pytest.raises(MissingPeriodError):
        player_reports.star_growth(1990)
