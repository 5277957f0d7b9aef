import shutil
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from varve.cli import main
from varve.plans.activity.sql import DEVICE_LISTS, USER_FLAGS
from varve.plans.actors.sql import INTERVAL_CHANGES_AFTER_ROLLBACK, HISTORY_2022
from varve.plans.games.sql import FACTS
from varve.plans.hitlog.sql import SESSIONS
from varve.plans.matches.sql import WINNERS
from varve.plans.metrics.sql import HOST_ARRAYS_OF_JANUARY, RELOADED_USER_ARRAYS
from varve.sources.raw import read_source
from varve.streaming.sql import DISTINCT_HITS, CORRECTED_HOST_DAYS


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*args):
        output_dir = str(tmp_path_factory.mktemp("result") / "rows")
        main([*args, "--output", output_dir])
        return spark.read.parquet(output_dir)

    return run_cli


@pytest.fixture
def sources_with_only(spark, tiny_dir, tmp_path):
    def write_filtered_source(name, condition):
        source_dir = tmp_path / "partial"
        df = read_source(spark, tiny_dir, name)
        df.filter(condition).write.parquet(f"{source_dir}/{name}.parquet")
        shutil.copy(Path(tiny_dir, "devices.parquet"), source_dir)
        return str(source_dir)

    return write_filtered_source


@pytest.fixture
def inbox_of(tiny_dir, tmp_path_factory):
    def create_input_dir(name):
        input_dir = tmp_path_factory.mktemp("inbox")
        shutil.copy(Path(tiny_dir, f"{name}.parquet"), input_dir)
        return str(input_dir)

    return create_input_dir


def test_queries_command_lists_names_and_descriptions(capsys):
    main(["queries"])
    assert "game_details_dedup             Keep one whole" in capsys.readouterr().out


def test_query_command_writes_output(result_of, tiny_dir):
    flags_df = result_of("query", "user_activity_flags", "--sources", tiny_dir)
    assert_matches_sql(flags_df, tiny_dir, USER_FLAGS)


def test_sql_command_queries_loaded_tables(result_of, tiny_dir, tmp_path):
    dir_args = ["--sources", tiny_dir, "--tables", str(tmp_path / "tables")]
    for year in ("2021", "2022"):
        main(["load-actors", *dir_args, "--to", year])
    statement = """SELECT * FROM actors_history_scd
                   WHERE current_year = 2022 AND actorid IN (SELECT actorid FROM actor_films)"""
    assert_matches_sql(result_of("sql", statement, *dir_args), tiny_dir, HISTORY_2022)


def test_load_matches_accepts_custom_bucket_count(result_of, tiny_dir, tmp_path):
    table_args = ["--tables", str(tmp_path / "tables")]
    main(["load-matches", "--sources", tiny_dir, *table_args, "--buckets", "3"])
    assert len(list((tmp_path / "tables" / "match_details").rglob("*.parquet"))) == 3
    assert_matches_sql(
        result_of("sql", "TABLE match_winners", *table_args), tiny_dir, WINNERS
    )


def test_stream_command_populates_target_table(result_of, inbox_of, tiny_dir, tmp_path):
    table_args = ["--tables", str(tmp_path / "tables")]
    main(
        [
            "stream-games",
            "--inbox",
            inbox_of("game_details"),
            "--sources",
            tiny_dir,
            *table_args,
        ]
    )
    assert_matches_sql(
        result_of("sql", "TABLE fct_game_details", *table_args), tiny_dir, FACTS
    )


def test_daily_loads_read_from_landed_hits(result_of, inbox_of, tiny_dir, tmp_path):
    table_args = ["--tables", str(tmp_path / "tables")]
    load_args = ["--sources", tiny_dir, *table_args, "--log", "landed_hits"]

    main(["stream-hits", "landing", "--inbox", inbox_of("web_events"), *table_args])
    main(["load-web", *load_args, "--to", "2023-01-30"])
    main(["next-device-day", *load_args])

    statement = "SELECT * FROM user_devices_cumulated WHERE date = '2023-01-31'"
    assert_matches_sql(result_of("sql", statement, *table_args), tiny_dir, DEVICE_LISTS)


def test_query_command_accepts_only_declared_parameters(result_of, tiny_dir):
    command = ["query", "actors_scd_backfill", "--sources", tiny_dir, "--set"]
    assert_matches_sql(result_of(*command, "year=2022"), tiny_dir, HISTORY_2022)
    with pytest.raises(SystemExit, match="season"):
        main([*command, "season=2022"])


def test_actors_are_restated_and_rolled_back(
    result_of, sources_with_only, tiny_dir, tmp_path
):
    table_args = ["--tables", str(tmp_path / "tables")]
    late_filter = "hash(filmid) % 5 = 0"
    partial_source_dir = sources_with_only("actor_films", f"NOT {late_filter}")
    main(
        [
            "backfill-actors",
            "--sources",
            partial_source_dir,
            *table_args,
            "--to",
            "2022",
        ]
    )
    main(["restate-actors", "--sources", tiny_dir, *table_args, "--late", late_filter])
    interval_changes_df = result_of("roll-back-actors", *table_args, "--to", "2021")
    assert_matches_sql(interval_changes_df, tiny_dir, INTERVAL_CHANGES_AFTER_ROLLBACK)


def test_web_tables_are_repaired_and_reloaded(
    result_of, sources_with_only, tiny_dir, tmp_path
):
    table_args = ["--tables", str(tmp_path / "tables")]
    event_date = "CAST(event_time AS date)"
    on_time_filter = (
        f"CAST(received_at AS date) <= {event_date} AND {event_date} != '2023-01-31'"
    )
    partial_source_dir = sources_with_only("web_events", on_time_filter)
    main(
        ["load-web", "--sources", partial_source_dir, *table_args, "--to", "2023-01-31"]
    )

    main(["repair-web", "--sources", tiny_dir, *table_args, "--since", "2023-01-01"])
    main(["reload-web", "--sources", tiny_dir, *table_args, "--since", "2023-01-31"])
    main(["reload-month", "--sources", tiny_dir, *table_args, "--day", "2023-01-09"])

    hosts_df = result_of("sql", "TABLE host_activity_reduced", *table_args)
    assert_matches_sql(
        hosts_df.filter("month = '2023-01-01'"), tiny_dir, HOST_ARRAYS_OF_JANUARY
    )
    january_filter = "month_start = DATE '2023-01-01'"
    users_df = result_of("sql", "TABLE array_metrics", *table_args).filter(
        january_filter
    )
    assert_matches_sql(
        users_df, tiny_dir, f"FROM ({RELOADED_USER_ARRAYS}) WHERE {january_filter}"
    )


def test_repair_host_days_merges_out_of_window_visits(
    result_of, inbox_of, tiny_dir, tmp_path
):
    table_args = ["--tables", str(tmp_path / "tables")]
    input_args = ["--inbox", inbox_of("web_events"), "--batch-bytes", "1"]
    main(["stream-hits", "host-days", *input_args, *table_args])
    main(["repair-host-days", *table_args])
    corrected_df = result_of("sql", "TABLE closed_host_days", *table_args).drop("month")
    assert_matches_sql(corrected_df, tiny_dir, CORRECTED_HOST_DAYS)


def test_landed_hits_are_compacted_and_sessionized(result_of, tiny_dir, tmp_path):
    table_args = ["--tables", str(tmp_path)]
    result_of(
        "query",
        "stream_hits_landing",
        "--sources",
        tiny_dir,
        f"--set=table_dir={tmp_path}",
    )
    report = result_of("compact-log", "landed_hits", *table_args).collect()
    assert (
        max(row.files_before for row in report)
        > max(row.files_after for row in report)
        == 1
    )
    assert_matches_sql(
        result_of("sql", "TABLE landed_hits", *table_args), tiny_dir, DISTINCT_HITS
    )

    main(["load-sessions", "--sources", tiny_dir, *table_args, "--log", "landed_hits"])
    assert_matches_sql(
        result_of("sql", "TABLE fct_sessions", *table_args), tiny_dir, SESSIONS
    )
