"""Command-line interface: ``python -m kerbside <command>``."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date
from functools import partial
from pathlib import Path
from typing import Any, get_args

from pyspark.sql import DataFrame

from kerbside import catalog
from kerbside.plans.stages import STAGE_NAMES, STAGES, run_stages, initialise_database
from kerbside.reports.storage import compute_database_sizes
from kerbside.schemas import READINGS
from kerbside.session import build_session
from kerbside.settings import Settings
from kerbside.sources import feed
from kerbside.sources.database import Database
from kerbside.sources.files import SAVE_MODES
from kerbside.sources.inventory import list_table_files
from kerbside.sources.scratch import materialize
from kerbside.sources.sinks import resolve_sink
from kerbside.sources.statements import run_statement
from kerbside.streaming import loads, monitors, trips
from kerbside.streaming.live import LiveSystem
from kerbside.streaming.retention import DETAILED_TABLES, RetentionHandler
from kerbside.streaming.runner import follow

# Micro-batch handler factories by streaming job. Each takes the database and the settings.
_STREAM_HANDLERS = {
    "live": lambda _, settings: LiveSystem(settings.retention_days),
    "readings": lambda _, settings: partial(
        loads.store_polls, as_of=settings.as_of, active_days=settings.retention_days
    ),
    "sightings": lambda *_: loads.store_sightings,
    "route-activity": lambda *_: monitors.count_route_activity,
    "silences": lambda *_: monitors.track_silences,
    "slowdowns": lambda database, _: partial(
        monitors.raise_slowdown_alerts,
        usual=materialize(monitors.compute_baseline_speeds(database.read(READINGS))),
    ),
    "trips": lambda *_: trips.emit_trips,
}

# Required on the command line because their Python defaults are specific to the sample data.
_REQUIRED_OPTIONS = ("agency", "cutoff", "left", "origin", "right", "since")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbside").setLevel(
        logging.WARNING if arguments.quiet else logging.INFO
    )
    arguments.command(arguments)


def _init(arguments: argparse.Namespace) -> None:
    created_tables = initialise_database(
        _open_database(arguments), _load_settings(arguments).agency
    )
    print("created:", ", ".join(created_tables) or "nothing")


def _run(arguments: argparse.Namespace) -> None:
    if not arguments.stages:
        raise SystemExit("choose at least one stage, or --all")
    database = _open_database(arguments)
    responses = (
        feed.read_landing_responses(database.spark, arguments.landing)
        if arguments.landing
        else None
    )
    executed_stages = run_stages(
        database,
        responses,
        _load_settings(arguments),
        arguments.stages,
        arguments.run_id,
    )
    print("ran:", ", ".join(executed_stages) or "nothing")


def _stream(arguments: argparse.Namespace) -> None:
    database = _open_database(arguments)
    settings = _load_settings(arguments)
    initialise_database(database, settings.agency)
    if arguments.job == "trips":
        stream = database.spark.readStream.schema(READINGS.schema).parquet(
            arguments.landing
        )
    else:
        stream = feed.stream_landing_responses(database.spark, arguments.landing)
    handler = _STREAM_HANDLERS[arguments.job](database, settings)
    if arguments.purge and arguments.job in DETAILED_TABLES:
        time_column = "read_time" if arguments.job == "trips" else "fetched_at"
        tables = DETAILED_TABLES[arguments.job]
        handler = RetentionHandler(
            handler, tables, settings.as_of, settings.retention_days, time_column
        )
    follow(stream, database, arguments.job, handler, arguments.every).awaitTermination()


def _query(arguments: argparse.Namespace) -> None:
    query = catalog.get_all_queries()[arguments.name]
    parameters = inspect.signature(query).parameters
    defaults = {"as_of": date.today(), "settings": Settings()}
    options = {name: value for name, value in defaults.items() if name in parameters}
    for name, text in arguments.set:
        if name not in parameters:
            raise SystemExit(f"{arguments.name} has no option {name!r}")
        annotation = parameters[name].annotation
        options[name] = (
            text
            if annotation is str or str in get_args(annotation)
            else _parse_literal(text)
        )
    for name in _REQUIRED_OPTIONS:
        if (
            name in parameters
            and name not in options
            and parameters[name].default is not None
        ):
            raise SystemExit(f"{arguments.name} needs --set {name}=...")
    _write_output(
        query(build_session(arguments.master), arguments.database, **options), arguments
    )


def _sql(arguments: argparse.Namespace) -> None:
    parameters = {name: _parse_literal(text) for name, text in arguments.set}
    statement = arguments.file or arguments.text
    _write_output(
        run_statement(_open_database(arguments), statement, parameters), arguments
    )


def _sizes(arguments: argparse.Namespace) -> None:
    files = list_table_files(build_session(arguments.master), arguments.warehouse)
    _write_output(compute_database_sizes(files), arguments)


def _list(_: argparse.Namespace) -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:30} {inspect.getdoc(query).splitlines()[0]}")


def _open_database(arguments: argparse.Namespace) -> Database:
    return Database(build_session(arguments.master), arguments.database)


def _load_settings(arguments: argparse.Namespace) -> Settings:
    """Load settings from the config file, if any, and apply command-line overrides."""
    settings = Settings.from_file(arguments.config) if arguments.config else Settings()
    overrides = {
        field.name: getattr(arguments, field.name) for field in fields(Settings)
    }
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _write_output(df: DataFrame, arguments: argparse.Namespace) -> None:
    if sink := resolve_sink(arguments.output, arguments.table, arguments.mode):
        sink(df)
    else:
        df.show(truncate=False)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _parse_literal(text: str) -> Any:
    """Parse a TOML literal (number, date, time, list or string), falling back to the raw text."""
    try:
        return tomllib.loads(f"value = {text}")["value"]
    except tomllib.TOMLDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Transit data jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--quiet", action="store_true", help="log warnings only")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    database_parser = argparse.ArgumentParser(add_help=False)
    database_parser.add_argument(
        "--database", required=True, help="folder that holds the tables"
    )

    settings_parser = argparse.ArgumentParser(add_help=False, parents=[database_parser])
    settings_parser.add_argument(
        "--config", help="TOML file with the four settings below"
    )
    settings_parser.add_argument(
        "--agency", help="agency to add to a database that has none"
    )
    settings_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the day that counts as today"
    )
    settings_parser.add_argument(
        "--retention-days", type=int, help="days of readings to keep"
    )
    settings_parser.add_argument(
        "--walking-distance-m", type=float, help="longest walk between stops"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    sink_group = output_parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--output", help="folder for the result; else its first rows are shown"
    )
    sink_group.add_argument(
        "--table", help="name in the session's catalog for the result"
    )
    output_parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="error",
        help="what to do if folder or table exists",
    )

    options_parser = argparse.ArgumentParser(
        add_help=False, parents=[database_parser, output_parser]
    )
    options_parser.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    def add_command(
        name: str, handler: Any, description: str, *parents: Any
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command(
        "init", _init, "create the tables that a database lacks", settings_parser
    )

    run_parser = add_command(
        "run",
        _run,
        "run load, build and clean-up stages in their fixed order",
        settings_parser,
    )
    run_parser.add_argument("--landing", help="folder of landed feed responses")
    run_parser.add_argument(
        "--run-id", help="name under which a stopped run skips its finished stages"
    )
    run_parser.add_argument(
        "--all", dest="stages", action="store_const", const=list(STAGE_NAMES)
    )
    for stage in STAGES:
        run_parser.add_argument(
            "--" + stage.name.replace("_", "-"),
            dest="stages",
            action="append_const",
            const=stage.name,
            help=stage.purpose,
        )

    stream_parser = add_command(
        "stream",
        _stream,
        "follow a landing folder with a streaming job",
        settings_parser,
    )
    stream_parser.add_argument("job", choices=_STREAM_HANDLERS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder of feed responses; for trips, of Parquet readings",
    )
    stream_parser.add_argument(
        "--every", help="as in '1 minute'; else take what is there and end"
    )
    stream_parser.add_argument(
        "--purge",
        action="store_true",
        help="apply retention while running; live always does",
    )

    query_parser = add_command(
        "query", _query, "run a ready-made query", options_parser
    )
    query_parser.add_argument(
        "name", choices=catalog.get_all_queries(), metavar="name", help="see: list"
    )

    sql_parser = add_command(
        "sql", _sql, "run a SQL query over the tables", options_parser
    )
    statement_group = sql_parser.add_mutually_exclusive_group(required=True)
    statement_group.add_argument("--text")
    statement_group.add_argument("--file", type=Path)

    sizes_parser = add_command(
        "sizes",
        _sizes,
        "report the disk space of the databases in a folder",
        output_parser,
    )
    sizes_parser.add_argument("warehouse")

    add_command("list", _list, "list the ready-made queries")
    return parser
