"""Command-line interface: `python -m starloom <command> --help`."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import Folder
from starloom.operators.profile import text_profile
from starloom.operators.quality import EmptyTableError, require_non_empty
from starloom.plans import recovery, revenue, staging, star_run
from starloom.plans.arrivals import load_code_labels
from starloom.plans.arrivals_lake import LakeSources, build_lake
from starloom.plans.star_tables import ALL_TABLES, SONGPLAYS, STAGING_SONGS
from starloom.queries import all_queries
from starloom.schema import TableSpec
from starloom.session import build_session
from starloom.sources.delimited import Dialect, read_fields, read_text_columns
from starloom.sources.files import FileSet, read_whole_files
from starloom.sources.json_records import JsonFeed, read_path_file
from starloom.streaming.listening import load_new_logs
from starloom.warehouse import Mode, Warehouse

CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _run_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the star schema from JSON logs and song files."""
    warehouse = Warehouse(spark, args.warehouse)
    star_run.run_star(
        warehouse,
        FileSet(args.logs, args.log_prefix),
        FileSet(args.songs, args.song_prefix),
        run_time=args.run_time,
        run_id=args.run_id,
        path_file=args.path_file,
        strict=args.strict,
        rebuild_time=not args.append_time,
        stop_after=args.stop_after,
    )
    return star_run.count_table_rows(warehouse)


def _run_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream log files that this command has not yet processed into the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    songs_df = warehouse.table(STAGING_SONGS.name).read()
    load_new_logs(
        warehouse.create(SONGPLAYS), FileSet(args.logs, args.log_prefix), songs_df
    )


def _run_create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create tables from JSON spec files, defaulting to the seven star schema tables."""
    warehouse = Warehouse(spark, args.warehouse)
    specs = [
        TableSpec.from_json(Folder(spark, path).read_text())
        for path in args.declarations
    ]
    for spec in specs or ALL_TABLES:
        warehouse.create(spec)


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a table with rows from JSON or delimited files."""
    table = Warehouse(spark, args.warehouse).table(args.table)
    files = FileSet(args.files, args.prefix)
    if args.run_time:
        files = files.for_run(args.run_time)
    if args.format == "delimited":
        dialect = Dialect(args.delimiter, args.header_lines)
        staging.stage_delimited(table, files, dialect, strict=args.strict)
    else:
        json_paths = read_path_file(spark, args.path_file) if args.path_file else None
        feed = JsonFeed(table.spec, json_paths, whole_files=args.format == "json-files")
        staging.stage_json(table, files, feed, strict=args.strict)


def _run_truncate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate a table, keeping its definition."""
    Warehouse(spark, args.warehouse).table(args.table).truncate()


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the result of a SQL query into a warehouse table."""
    table = Warehouse(spark, args.warehouse).table(args.table)
    table.load(args.statement, args.mode, load_id=args.load_id, strict=args.strict)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the warehouse tables."""
    return Warehouse(spark, args.warehouse).sql(args.statement)


def _run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if any of the listed tables is empty."""
    warehouse = Warehouse(spark, args.warehouse)
    require_non_empty({name: warehouse.table(name).read() for name in args.tables})


def _run_rejects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a table's quarantined records, or a quarantine summary for all tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.table:
        return warehouse.table(args.table).quarantine()
    return star_run.summarize_quarantine(warehouse)


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Repair quarantined log records and idempotently load their plays into the fact table."""
    replay_table = recovery.replay_quarantine(Warehouse(spark, args.warehouse))
    return replay_table.read().select(*recovery.REPLAY_REPORT_TYPES)


def _run_reclaim(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table into a single load and print the directories that can be deleted."""
    for obsolete_dir in Warehouse(spark, args.warehouse).reclaim():
        print(obsolete_dir)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile CSV files: infer column types and count nulls, values and duplicates."""
    return text_profile(
        read_text_columns(spark, FileSet(args.files), Dialect(args.delimiter))
    )


def _run_revenue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Aggregate revenue from payment files by calendar month."""
    files = FileSet(args.files)
    column_names = revenue.PAYMENTS.columns
    raw_df = read_fields(spark, files, column_names, revenue.PAYMENT_DIALECT)
    return revenue.aggregate_revenue_by_calendar_month(
        revenue.repair_payments(raw_df)
    ).orderBy("year", "month")


def _run_sas(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read sas7bdat files, recording failures in the warehouse's unreadable_files table."""
    return staging.read_sas_records(
        Warehouse(spark, args.warehouse), FileSet(args.files)
    )


def _run_lake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the nine border arrival tables from a Parquet table and five file sets."""
    file_sets = (FileSet(getattr(args, name)) for name in LakeSources._fields[1:])
    sources = LakeSources(spark.read.parquet(args.arrivals), *file_sets)
    return build_lake(Warehouse(spark, args.warehouse), sources, args.country)


def _run_labels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load code lists from format definition files into the code_labels table."""
    files_df = read_whole_files(spark, FileSet(args.files))
    return load_code_labels(
        Warehouse(spark, args.warehouse), files_df, args.strict
    ).read()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query against a directory of datasets."""
    return all_queries()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: CommandHandler, *positional: str
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many result rows to print"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        return subparser.add_argument

    add_arg = add_command("build", _run_build, "warehouse", "logs", "songs")
    add_arg("--log-prefix", default="", help="such as 'log_data/{year}/{month}/'")
    add_arg("--song-prefix", default="")
    add_arg(
        "--run-time",
        type=dt.datetime.fromisoformat,
        help="fills the prefixes, names the run",
    )
    add_arg("--run-id", help="start a run again under its id to finish it")
    add_arg("--path-file", help="JSON paths that fill the columns of staging_events")
    add_arg("--strict", action="store_true", help="fail on a bad record")
    add_arg(
        "--append-time",
        action="store_true",
        help="extend `time` instead of rebuilding it",
    )
    add_arg("--stop-after", choices=star_run.PHASES)
    add_command("catch-up", _run_catch_up, "warehouse", "logs")(
        "--log-prefix", default=""
    )
    add_command("create", _run_create, "warehouse")("declarations", nargs="*")
    add_arg = add_command("stage", _run_stage, "warehouse", "table", "files")
    add_arg(
        "--format",
        choices=["json-lines", "json-files", "delimited"],
        default="json-lines",
    )
    add_arg(
        "--prefix", default="", help="only files whose key starts with this template"
    )
    add_arg("--run-time", type=dt.datetime.fromisoformat, help="fills the prefix")
    add_arg(
        "--path-file", help="JSON paths that fill the columns; without it, names do"
    )
    add_arg("--delimiter", default=",")
    add_arg("--header-lines", type=int, default=1)
    add_arg("--strict", action="store_true", help="fail on a bad record")
    add_command("truncate", _run_truncate, "warehouse", "table")
    add_arg = add_command("load", _run_load, "warehouse", "table", "statement")
    add_arg("--mode", type=Mode, choices=list(Mode), default=Mode.APPEND)
    add_arg("--load-id", help="a load that has finished under this id is not repeated")
    add_arg("--strict", action="store_true", help="fail on a row that does not fit")
    add_command("sql", _sql, "warehouse", "statement")
    add_command("check", _run_check, "warehouse")("tables", nargs="*")
    add_command("rejects", _run_rejects, "warehouse")("table", nargs="?")
    add_command("replay", _run_replay, "warehouse")
    add_command("reclaim", _run_reclaim, "warehouse")
    add_command("profile", _run_profile, "files")("--delimiter", default=",")
    add_command("revenue", _run_revenue, "files")
    add_command("sas", _run_sas, "warehouse", "files")
    add_arg = add_command("lake", _run_lake, "warehouse", *LakeSources._fields)
    add_arg(
        "--country",
        required=True,
        help="the country whose temperatures describe the ports",
    )
    add_arg = add_command("labels", _run_labels, "warehouse", "files")
    add_arg("--strict", action="store_true", help="fail on an absent or unclosed block")
    add_arg = add_command("query", _run_query)
    add_arg("name", choices=all_queries(), metavar="name")
    add_arg("data_dir")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(args.master), args)
    except (EmptyTableError, FileNotFoundError, LookupError) as error:
        raise SystemExit(f"starloom: {error}") from error
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=80)
