"""Load and query modelled tables from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from varve import catalog
from varve.functions.dates import date_sql
from varve.plans.activity.jobs import build_devices_load
from varve.plans.actors import jobs as actors
from varve.plans.actors.model import FIRST_YEAR
from varve.plans.daily import jobs as daily
from varve.plans.games.jobs import load_facts
from varve.plans.games.model import TEAMS
from varve.plans.hitlog import compaction, sessions
from varve.plans.hits import IS_LATE, with_event_day, deduplicate_hits
from varve.plans.matches import jobs as matches
from varve.plans.matches.model import MATCH_BUCKETS, MATCH_TABLES, Matches
from varve.plans.metrics.jobs import build_user_metrics_load
from varve.plans.players import jobs as players
from varve.plans.reports.jobs import Reports
from varve.session import build_session
from varve.sources.buckets import buckets_for
from varve.sources.raw import BATCH_BYTES, read_source, get_source_bytes, stream_source
from varve.sources.tables import Warehouse
from varve.streaming import host_days, landing, metrics
from varve.streaming.activity import DeviceBitmapsJob, UserDates
from varve.streaming.actors import ActorHistoryJob
from varve.streaming.games import GameFactsJob
from varve.streaming.runner import StreamJob, run

ROWS_SHOWN = 20

# Warehouse log tables that the daily loads can read instead of the raw source.
HIT_LOGS = {
    spec.name: spec
    for spec in (landing.LANDED_HITS, landing.INGESTED_EVENTS, compaction.HIT_LOG)
}

HIT_STREAMS = {
    "landing": landing.HitLanding,
    "user-dates": UserDates,
    "user-arrays": metrics.UserHitsWithCutoff,
    "host-arrays": metrics.HostActivity,
    "host-days": host_days.HostDayClose,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    arguments.command(arguments)


def load_actors(arguments: Arguments) -> None:
    """Load the actors table and its SCD Type 2 history through the given year."""
    actors.catch_up(
        _read_source(arguments, "actor_films"),
        _build_warehouse(arguments),
        arguments.to,
    )


def backfill_actors(arguments: Arguments) -> None:
    """Backfill yearly actor snapshots through the given year and rebuild the history."""
    warehouse = _build_warehouse(arguments)
    actors_load = actors.build_actors_load(
        _read_source(arguments, "actor_films"), warehouse
    )
    actors_load.backfill(FIRST_YEAR, arguments.to)
    actors.rebuild_history(warehouse, arguments.to)


def restate_actors(arguments: Arguments) -> None:
    """Restate the stored snapshots and the latest history for late-arriving credits."""
    credits = _read_source(arguments, "actor_films")
    actors.restate(credits, credits.filter(arguments.late), _build_warehouse(arguments))


def roll_back_actors(arguments: Arguments) -> None:
    """Roll back to the given year, rebuilding its history from stored snapshots only."""
    _write_or_show(
        actors.roll_back(_build_warehouse(arguments), arguments.to), arguments
    )


def load_players(arguments: Arguments) -> None:
    """Load the players table through the latest season in the source."""
    players.catch_up(
        _read_source(arguments, "player_seasons"), _build_warehouse(arguments)
    )


def load_games(arguments: Arguments) -> None:
    """Rebuild the game fact and quarantine tables, and overwrite the teams table."""
    warehouse = _build_warehouse(arguments)
    load_facts(
        _read_source(arguments, "game_details"),
        _read_source(arguments, "games"),
        warehouse,
    )
    warehouse.table(TEAMS).replace(_read_source(arguments, "teams"))


def load_matches(arguments: Arguments) -> None:
    """Write the bucketed match tables, their joined rows and the ranking winners."""
    warehouse = _build_warehouse(arguments)
    raw = Matches(*(_read_source(arguments, spec.name) for spec in MATCH_TABLES))
    max_bytes = max(
        get_source_bytes(warehouse.spark, arguments.sources, spec.name)
        for spec in MATCH_TABLES
    )
    num_buckets = arguments.buckets or buckets_for(max_bytes) or MATCH_BUCKETS
    matches.write_bucketed_tables(raw, warehouse, num_buckets)
    matches.load_lines_with_awards(warehouse)
    matches.load_winners(
        _read_source(arguments, "medals"), _read_source(arguments, "maps"), warehouse
    )


def load_web(arguments: Arguments) -> None:
    """Load the five daily web tables through the given date."""
    devices = _read_source(arguments, "devices")
    daily.catch_up(
        _read_hits(arguments), devices, _build_warehouse(arguments), arguments.to
    )


def reload_web(arguments: Arguments) -> None:
    """Reload the five daily web tables starting from the given date."""
    devices = _read_source(arguments, "devices")
    daily.reload(
        _read_hits(arguments), devices, _build_warehouse(arguments), arguments.since
    )


def repair_web(arguments: Arguments) -> None:
    """Merge late hits received since a date into the monthly arrays and latest date lists."""
    late_hits = _read_hits(arguments).filter(
        f"{IS_LATE} AND received_at >= {date_sql(arguments.since)}"
    )
    daily.repair(_build_daily_loads(arguments), late_hits)


def reload_month(arguments: Arguments) -> None:
    """Reload the user hit arrays for the given date's month from deduplicated hits."""
    metrics_load = build_user_metrics_load(
        deduplicate_hits(_read_hits(arguments)), _build_warehouse(arguments)
    )
    metrics_load.reload_month(arguments.day)


def load_sessions(arguments: Arguments) -> None:
    """Rebuild the browsing sessions fact table."""
    sessions.load_sessions(_read_hits(arguments), _build_warehouse(arguments))


def compact_log(arguments: Arguments) -> None:
    """Compact a hit log's small files one day at a time, without changing the data."""
    log_table = _build_warehouse(arguments).table(HIT_LOGS[arguments.log])
    _write_or_show(compaction.compact(log_table, arguments.file_bytes), arguments)


def reports(arguments: Arguments) -> None:
    """Write the reports for a loaded date and season, using only warehouse tables."""
    warehouse_reports = Reports(_build_warehouse(arguments), arguments.player)
    warehouse_reports.write(arguments.output, arguments.day, arguments.season)


def next_device_day(arguments: Arguments) -> None:
    """Advance the device table by one day from its latest snapshot."""
    devices = _read_source(arguments, "devices")
    day = build_devices_load(
        _read_hits(arguments), devices, _build_warehouse(arguments)
    ).load_next()
    print(f"loaded {day}" if day else "the table is empty; nothing to continue from")


def stream_hits(arguments: Arguments) -> None:
    """Stream hits from new Parquet files into the selected job."""
    _run_stream(
        arguments, "web_events", HIT_STREAMS[arguments.job](_build_warehouse(arguments))
    )


def repair_host_days(arguments: Arguments) -> None:
    """Merge out-of-window visits into the days already closed by the host-days stream."""
    host_days.merge_out_of_window_visits(_build_warehouse(arguments))


def stream_bitmaps(arguments: Arguments) -> None:
    """Stream hits from new Parquet files into the device bitmaps as of the given date."""
    job = DeviceBitmapsJob(
        _build_warehouse(arguments), _read_source(arguments, "devices"), arguments.to
    )
    _run_stream(arguments, "web_events", job)


def stream_games(arguments: Arguments) -> None:
    """Stream box score rows from new Parquet files into the game fact table."""
    job = GameFactsJob(_build_warehouse(arguments), _read_source(arguments, "games"))
    _run_stream(arguments, "game_details", job)


def stream_actors(arguments: Arguments) -> None:
    """Stream film credits from new Parquet files into the actor history as of the given year."""
    _run_stream(
        arguments,
        "actor_films",
        ActorHistoryJob(_build_warehouse(arguments), arguments.to),
    )


def ingest_csv(arguments: Arguments) -> None:
    """Ingest hits from new CSV files, casting columns and quarantining invalid rows."""
    landing.ingest_csv(arguments.inbox, _build_warehouse(arguments))


def queries(arguments: Arguments) -> None:
    """List the named queries and their parameters."""
    for name, query_fn in catalog.QUERIES.items():
        print(f"{name:30} {inspect.getdoc(query_fn).splitlines()[0]}")
        if parameters := catalog.get_query_parameters(name):
            print(f"{'':30} Takes {', '.join(parameters)}.")


def query(arguments: Arguments) -> None:
    """Run a named query against a source directory."""
    parsers = catalog.get_query_parameters(arguments.name)
    raw_params = dict(setting.partition("=")[::2] for setting in arguments.set)
    if unknown := sorted(raw_params.keys() - parsers.keys()):
        raise SystemExit(f"{arguments.name} takes {list(parsers)}, not {unknown}")
    params = {name: parsers[name](text) for name, text in raw_params.items()}
    result_df = catalog.QUERIES[arguments.name](
        build_session(), arguments.sources, **params
    )
    _write_or_show(result_df, arguments)


def sql(arguments: Arguments) -> None:
    """Run Spark SQL over the sources and the loaded tables."""
    if arguments.sources:
        catalog.register_sources(build_session(), arguments.sources)
    if arguments.tables:
        catalog.register_tables(_build_warehouse(arguments))
    _write_or_show(build_session().sql(arguments.statement), arguments)


def _read_source(arguments: Arguments, name: str) -> DataFrame:
    return read_source(build_session(), arguments.sources, name)


def _build_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(build_session(), arguments.tables)


def _read_hits(arguments: Arguments) -> DataFrame:
    if arguments.log:
        return with_event_day(
            _build_warehouse(arguments).table(HIT_LOGS[arguments.log]).read()
        )
    return with_event_day(_read_source(arguments, "web_events"))


def _build_daily_loads(arguments: Arguments) -> list[daily.DailyLoad]:
    return daily.build_daily_loads(
        _read_hits(arguments),
        _read_source(arguments, "devices"),
        _build_warehouse(arguments),
    )


def _run_stream(arguments: Arguments, source: str, job: StreamJob) -> None:
    stream = stream_source(
        build_session(), arguments.inbox, source, arguments.batch_bytes
    )
    run(stream, [job], arguments.every)


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(ROWS_SHOWN)


def _build_option_parser(
    flag: str, description: str, **kwargs: Any
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(flag, help=description, **kwargs)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    sources = _build_option_parser(
        "--sources", "folder of the raw Parquet sources", required=True
    )
    tables = _build_option_parser(
        "--tables", "folder of the modelled tables", required=True
    )
    to_year = _build_option_parser("--to", "a year", required=True, type=int)
    to_day = _build_option_parser(
        "--to", "a day, as YYYY-MM-DD", required=True, type=date.fromisoformat
    )
    log = _build_option_parser(
        "--log", "read hits from this table instead of the source", choices=HIT_LOGS
    )
    arrival_log_names = [
        name for name, spec in HIT_LOGS.items() if "received_at" in spec.schema
    ]
    arrival_log = _build_option_parser(
        "--log", "read hits from this table instead", choices=arrival_log_names
    )
    day = _build_option_parser(
        "--day", "as YYYY-MM-DD", required=True, type=date.fromisoformat
    )
    since = _build_option_parser(
        "--since", "a day, as YYYY-MM-DD", required=True, type=date.fromisoformat
    )
    late = _build_option_parser(
        "--late", "SQL condition that the late credits meet", required=True
    )
    buckets = _build_option_parser(
        "--buckets", "by default chosen from the sources' size", type=int
    )
    inbox = _build_option_parser(
        "--inbox", "folder in which new files arrive", required=True
    )
    stream_options = [
        inbox,
        tables,
        _build_option_parser(
            "--every", "keep running at this interval, such as '10 minutes'"
        ),
        _build_option_parser(
            "--batch-bytes", "most input for one batch", type=int, default=BATCH_BYTES
        ),
    ]
    output = _build_option_parser(
        "--output", "new Parquet folder for the result; without it, show its start"
    )
    options_by_command = {
        load_actors: [sources, tables, to_year],
        backfill_actors: [sources, tables, to_year],
        restate_actors: [sources, tables, late],
        roll_back_actors: [tables, to_year, output],
        load_players: [sources, tables],
        load_games: [sources, tables],
        load_matches: [sources, tables, buckets],
        load_web: [sources, tables, to_day, log],
        reload_web: [sources, tables, since, log],
        repair_web: [sources, tables, since, arrival_log],
        reload_month: [sources, tables, day, log],
        next_device_day: [sources, tables, log],
        load_sessions: [sources, tables, log],
        compact_log: [
            _build_option_parser("log", "the table to compact", choices=HIT_LOGS),
            tables,
            _build_option_parser(
                "--file-bytes",
                "target size",
                type=int,
                default=compaction.TARGET_FILE_BYTES,
            ),
            output,
        ],
        reports: [
            tables,
            day,
            _build_option_parser(
                "--season", "a loaded season", required=True, type=int
            ),
            _build_option_parser("--player", "report on the player of this name only"),
            _build_option_parser(
                "--output",
                "folder that gets a new subfolder for each report",
                required=True,
            ),
        ],
        stream_hits: [
            _build_option_parser("job", "what to feed", choices=HIT_STREAMS),
            *stream_options,
        ],
        repair_host_days: [tables],
        stream_bitmaps: [*stream_options, sources, to_day],
        stream_games: [*stream_options, sources],
        stream_actors: [*stream_options, to_year],
        ingest_csv: [inbox, tables],
        queries: [],
        query: [
            _build_option_parser(
                "name",
                "one of the named queries",
                choices=catalog.QUERIES,
                metavar="name",
            ),
            sources,
            _build_option_parser(
                "--set", "a parameter, as NAME=VALUE", action="append", default=[]
            ),
            output,
        ],
        sql: [
            _build_option_parser("statement", "a Spark SQL query"),
            _build_option_parser(
                "--sources", "offer the sources of this folder as views"
            ),
            _build_option_parser(
                "--tables", "offer the tables of this folder as views"
            ),
            output,
        ],
    }

    parser = argparse.ArgumentParser(prog="varve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, parents in options_by_command.items():
        name, help_text = command.__name__.replace("_", "-"), command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
    return parser
