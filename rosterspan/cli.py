"""Crew standby planning on Spark: the daily run, backfills, streaming jobs and ad hoc queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from rosterspan.catalog import QUERIES, STREAM_JOBS
from rosterspan.plans.availability.runs import Run, Runs, date_range
from rosterspan.plans.documents import corpus, profiles
from rosterspan.plans.maintenance.incremental import CurrentStatuses
from rosterspan.plans.publishing.extracts import quotas_with_seniority
from rosterspan.plans.publishing.jobs import backfill, load_runs, run_daily
from rosterspan.plans.publishing.products import Outlet
from rosterspan.rules import DEFAULT_RULES, load_rules
from rosterspan.session import build_session
from rosterspan.sources.database import Database, DatabaseTable
from rosterspan.sources.tables import Tables, read_stream
from rosterspan.streaming.statuses import LiveAvailability

_SOURCE_HELP = "folder with one <table>.parquet per source table"
_SCANNERS = {"corpus": corpus.scan_tree, "profiles": profiles.scan_folder}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _run_daily(options: argparse.Namespace) -> None:
    """Compute and publish tomorrow's availability, preferences and slots."""
    label_options = {
        "labels": dict(options.label),
        "plain_labels": options.plain_labels,
    }
    sink = replace(
        _create_sink(options), dated_feeds=options.dated_feeds, **label_options
    )
    started_at = (
        datetime.now(UTC).replace(tzinfo=None, microsecond=0)
        if options.stamp_now
        else None
    )
    run_daily(
        _tables(options),
        replace(_run(options), started=started_at),
        sink,
        options.rules,
        options.feeds_only,
    )


def _run_backfill(options: argparse.Namespace) -> None:
    """Rebuild the history tables for past run dates."""
    dates = [day for days in options.dates for day in days]
    backfill(
        _tables(options),
        dates,
        _create_sink(options),
        options.rules,
        options.dates_per_plan,
        options.name,
    )


def _run_correction(options: argparse.Namespace) -> None:
    """Overwrite a run date's history with results from a later snapshot that includes late-arriving data."""
    runs = Runs([replace(_run(options), as_of=options.as_of)])
    load_runs(
        _tables(options), runs, _create_sink(options), options.rules, options.withdraw
    )


def _run_upsert(options: argparse.Namespace) -> None:
    """Upsert the source's activity_status into the current status table as a single change batch."""
    tables = _tables(options)
    CurrentStatuses(tables.spark, options.output).apply(tables["activity_status"])


def _run_extract_quotas(options: argparse.Namespace) -> None:
    """Save the target day's quotas with seniority as a new Parquet table."""
    quotas_with_seniority(
        _tables(options), _run(options).target_day, options.rules
    ).write.parquet(options.output)


def _run_scan(options: argparse.Namespace) -> None:
    """Ingest a directory of labelled texts or JSON profiles into a new Parquet table."""
    _SCANNERS[options.kind](_create_session(options), options.folder).write.parquet(
        options.output
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates its stored result as files arrive in the inbox directory."""
    tables = _tables(options)
    job_class = STREAM_JOBS[options.job]
    run_kwargs = {"run": _run(options)} if job_class is LiveAvailability else {}
    job = job_class(tables, options.output, rules=options.rules, **run_kwargs)
    streams = (
        read_stream(
            tables.spark, name, f"{options.inbox}/{name}", options.files_per_batch
        )
        for name in job.streams
    )
    job.start(
        *streams, every=options.every, state_partitions=options.state_partitions
    ).awaitTermination()


def _run_query(options: argparse.Namespace) -> None:
    """Run one query, and show its first rows, show its plan or save it as Parquet."""
    query = QUERIES[options.name]
    defaults = _get_parameter_defaults(query)
    query_kwargs = (
        {"rules": options.rules}
        if "rules" in inspect.signature(query).parameters
        else {}
    )
    for name, text in options.set:
        if name not in defaults:
            raise SystemExit(
                f"{options.name} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        query_kwargs[name] = _parse_parameter_value(defaults[name], text)
    result_df = query(_create_session(options), options.source, **query_kwargs)
    if options.explain:
        result_df.explain("formatted")
    elif options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


def _list(options: argparse.Namespace) -> None:
    """List the queries with their parameters."""
    for name, query in QUERIES.items():
        print(
            f"{name}({', '.join(_get_parameter_defaults(query))})\n    {inspect.getdoc(query).splitlines()[0]}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterspan", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    kv_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    rules_args, output_args, date_args, history_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    rules_args.add_argument(
        "--rules",
        type=load_rules,
        default=DEFAULT_RULES,
        help="TOML file of changed rules",
    )
    input_args = argparse.ArgumentParser(add_help=False, parents=[rules_args])
    source_group = input_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help=_SOURCE_HELP)
    source_group.add_argument(
        "--database",
        type=Database.from_file,
        help="TOML file of a database's connection settings",
    )
    input_args.add_argument(
        "--table",
        help="one table's own source: a Parquet path, or FILE.toml[#TABLE]",
        **kv_kwargs,
    )
    output_args.add_argument(
        "--output", required=True, help="folder for what the job stores"
    )
    date_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="default: today in the snapshot's time zone",
    )
    history_args.add_argument(
        "--history-database",
        type=Database.from_file,
        help="load history there and not into Parquet",
    )
    history_args.add_argument(
        "--history-table",
        help="a result's table there; default: <result>_history",
        **kv_kwargs,
    )

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--conf",
            help="a Spark setting in place of the recommended one",
            **kv_kwargs,
        )
        subparser.set_defaults(command=command)
        return subparser

    daily_cmd = add_command(
        "daily", _run_daily, input_args, output_args, date_args, history_args
    )
    daily_cmd.add_argument(
        "--feeds-only",
        action="store_true",
        help="write no history tables and no reports",
    )
    daily_cmd.add_argument(
        "--dated-feeds", action="store_true", help="put the feeds under the target day"
    )
    daily_cmd.add_argument(
        "--label",
        help="the heading of COLUMN in all reports, or of RESULT.COLUMN",
        **kv_kwargs,
    )
    daily_cmd.add_argument(
        "--plain-labels",
        action="store_true",
        help="head the other columns with their own names",
    )
    daily_cmd.add_argument(
        "--stamp-now",
        action="store_true",
        help="show the time of this run as the last update",
    )

    backfill_cmd = add_command(
        "backfill", _run_backfill, input_args, output_args, history_args
    )
    backfill_cmd.add_argument(
        "dates",
        nargs="+",
        type=_parse_date_range,
        help="run dates, or ranges like 2024-03-07..2024-03-12",
    )
    backfill_cmd.add_argument(
        "--dates-per-plan",
        type=int,
        default=7,
        help="dates that share one scan of the sources",
    )
    backfill_cmd.add_argument(
        "--name", help="a restart under the same name skips the dates that are done"
    )

    correct_cmd = add_command(
        "correct", _run_correction, input_args, output_args, date_args, history_args
    )
    correct_cmd.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="in UTC, like 2024-01-15T23:00",
    )
    correct_cmd.add_argument(
        "--withdraw",
        type=_parse_date_range,
        default=[],
        help="a run date or range to empty in the same load",
    )

    add_command("upsert", _run_upsert, input_args, output_args)
    add_command(
        "extract-quotas", _run_extract_quotas, input_args, output_args, date_args
    )

    scan_cmd = add_command("scan", _run_scan, output_args)
    scan_cmd.add_argument("kind", choices=_SCANNERS)
    scan_cmd.add_argument("folder")

    stream_cmd = add_command("stream", _run_stream, input_args, output_args, date_args)
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of Parquet files per streamed table",
    )
    stream_cmd.add_argument(
        "--every",
        help="keep running at this interval, like '1 minute'; default: catch up and stop",
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    stream_cmd.add_argument("--state-partitions", type=int)

    query_cmd = add_command("query", _run_query, rules_args)
    query_cmd.add_argument("--source", required=True, help=_SOURCE_HELP)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_cmd.add_argument("--set", help="a parameter of the query", **kv_kwargs)
    action_group = query_cmd.add_mutually_exclusive_group()
    action_group.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    action_group.add_argument("--explain", action="store_true")

    add_command("list", _list)
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session("rosterspan", dict(options.conf))


def _tables(options: argparse.Namespace) -> Tables:
    source_overrides = {name: _parse_table_source(text) for name, text in options.table}
    return Tables(
        _create_session(options), options.database or options.source, source_overrides
    )


def _create_sink(options: argparse.Namespace) -> Outlet:
    return Outlet(
        options.output,
        history_database=options.history_database,
        history_tables=dict(options.history_table),
    )


def _parse_table_source(text: str) -> str | DatabaseTable:
    config_path, _, table = text.partition("#")
    return (
        DatabaseTable(Database.from_file(config_path), table or None)
        if config_path.endswith(".toml")
        else text
    )


def _run(options: argparse.Namespace) -> Run:
    today = datetime.now(ZoneInfo(options.rules.snapshot_zone)).date()
    return Run.on(options.run_date or today, options.rules)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_date_range(text: str) -> list[date]:
    start, _, end = text.partition("..")
    return date_range(date.fromisoformat(start), date.fromisoformat(end or start))


def _get_parameter_defaults(query: Callable) -> dict[str, object]:
    """Return the default values of the parameters that ``--set`` can override."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty and name != "rules"
    }


def _parse_parameter_value(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_parameter_value(default[0], part) for part in text.split(",")
        )
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    return int(text) if isinstance(default, int) else text
