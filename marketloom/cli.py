"""Analytics for online marketplace data, from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from marketloom.entry_points import entry_points
from marketloom.errors import MarketloomError
from marketloom.jobs import extract, load, refresh, reports
from marketloom.schemas import CLEAN_SCHEMAS, EXTRACT_SCHEMAS
from marketloom.session import build_session
from marketloom.sources.csv_files import build_extract_manifest
from marketloom.sources.parquet import replace_table
from marketloom.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On a ``MarketloomError``, exit with its message and no stack trace."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except MarketloomError as error:
        raise SystemExit(f"marketloom: {error}") from error


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in entry_points().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = entry_points()[options.job]
    job_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    if job_kwargs and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"marketloom: {options.job} stores nothing by itself; use --save to keep its result"
        )
    result = job(build_session(), options.data_dir, **job_kwargs)
    (replace_table(result, options.save) if options.save else result).show(
        MAX_DISPLAY_ROWS, truncate=60
    )


def _profile(options: argparse.Namespace) -> None:
    manifest = build_extract_manifest(options.input_dir, dict(options.file))
    manifest |= {table: f"{options.input_dir}/{table}.csv" for table in options.also}
    for report in extract.profile_extract(
        build_session(), manifest, options.output_dir, options.single_line
    ):
        report.show(MAX_DISPLAY_ROWS, truncate=160)


def _convert(options: argparse.Namespace) -> None:
    manifest = build_extract_manifest(options.input_dir, dict(options.file))
    extract.convert_extract(
        build_session(), manifest, options.output_dir, options.single_line
    )


def _refresh(options: argparse.Namespace) -> None:
    refresh.full_refresh(
        build_session(),
        options.input_dir,
        options.output_dir,
        _build_warehouse(options),
        file_names=dict(options.file),
        single_line=options.single_line,
        stop_after=options.stop_after,
        start_over=options.start_over,
        compressed=not options.plain_csv,
    )


def _load(options: argparse.Namespace) -> None:
    verification_df = load.load_warehouse(
        build_session(), options.clean_dir, _build_warehouse(options)
    )
    verification_df.show(MAX_DISPLAY_ROWS)
    load.require_matching_counts(verification_df)


def _run_queries(options: argparse.Namespace) -> None:
    script = options.script.read_text(encoding="utf-8")
    if options.in_database and not options.jdbc:
        raise SystemExit("marketloom: --in-database needs --jdbc")
    query_args = (
        build_session(),
        _build_warehouse(options),
        options.output_dir,
        script,
    )
    if options.in_database:
        results = reports.execute_database_queries(*query_args)
    else:
        results = reports.execute_warehouse_queries(*query_args, tuple(CLEAN_SCHEMAS))
    for name, result in results.items():
        print(name)
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    if options.jdbc:
        jdbc_config = json.loads(options.jdbc.read_text(encoding="utf-8"))
        url = jdbc_config.pop("url")
        partitioning = jdbc_config.pop("partitioning", {})
        return JdbcWarehouse(url, jdbc_config, partitioning=partitioning)
    return CatalogWarehouse(options.database, options.tables)


def _parse_file_override(text: str) -> tuple[str, str]:
    table, _, file_name = text.partition("=")
    if table not in EXTRACT_SCHEMAS or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME with a table out of {', '.join(EXTRACT_SCHEMAS)}"
        )
    return table, file_name


def _build_parser() -> argparse.ArgumentParser:
    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument("input_dir", help="folder of the nine CSV files")
    csv_parser.add_argument("output_dir")
    csv_parser.add_argument(
        "--file",
        type=_parse_file_override,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="if not <table>.csv",
    )
    csv_parser.add_argument(
        "--single-line",
        choices=EXTRACT_SCHEMAS,
        action="append",
        default=[],
        metavar="TABLE",
        help="a table without line breaks inside fields, so that one huge file can be split",
    )

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    target_group = warehouse_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--tables",
        metavar="FOLDER",
        help="keep the cleaned tables here, in Spark's catalog",
    )
    target_group.add_argument(
        "--jdbc",
        type=Path,
        metavar="FILE",
        help="JSON with url, JDBC options and partitioning",
    )
    warehouse_parser.add_argument(
        "--database",
        default="marketloom",
        help="name in the catalog (default: %(default)s)",
    )

    parser = argparse.ArgumentParser("marketloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="name the jobs that 'run' knows").set_defaults(
        command=_list_jobs
    )

    run_cmd = commands.add_parser(
        "run", help="run one job on raw Parquet tables and show its result"
    )
    run_cmd.add_argument("job", choices=entry_points(), metavar="job")
    run_cmd.add_argument("data_dir", help="folder of raw_<table>.parquet")
    run_cmd.add_argument(
        "--output-dir",
        help="where the job keeps its tables, model or stream checkpoint",
    )
    run_cmd.add_argument(
        "--save", metavar="PATH", help="store the whole result here as Parquet"
    )
    run_cmd.set_defaults(command=_run_job)

    profile_cmd = commands.add_parser(
        "profile",
        parents=[csv_parser],
        help="show shapes, gaps and first rows of CSV input",
    )
    profile_cmd.add_argument(
        "--also",
        action="append",
        default=[],
        metavar="TABLE",
        help="a further <table>.csv",
    )
    profile_cmd.set_defaults(command=_profile)

    convert_cmd = commands.add_parser(
        "convert", parents=[csv_parser], help="turn CSV input into raw Parquet tables"
    )
    convert_cmd.set_defaults(command=_convert)

    refresh_cmd = commands.add_parser(
        "refresh",
        parents=[csv_parser, warehouse_parser],
        help="clean, load, segment and report",
    )
    refresh_cmd.add_argument("--stop-after", choices=refresh.STAGES, default="report")
    refresh_cmd.add_argument(
        "--start-over",
        action="store_true",
        help="also redo the stages that are finished",
    )
    refresh_cmd.add_argument(
        "--plain-csv", action="store_true", help="write the cleaned CSV without gzip"
    )
    refresh_cmd.set_defaults(command=_refresh)

    load_cmd = commands.add_parser(
        "load",
        parents=[warehouse_parser],
        help="load a folder of cleaned CSV and verify it",
    )
    load_cmd.add_argument("clean_dir", help="folder of the eight <table>_clean outputs")
    load_cmd.set_defaults(command=_load)

    ask_cmd = commands.add_parser(
        "ask", parents=[warehouse_parser], help="run a SQL script on the loaded tables"
    )
    ask_cmd.add_argument("script", type=Path)
    ask_cmd.add_argument("output_dir")
    ask_cmd.add_argument(
        "--in-database",
        action="store_true",
        help="have the database run the script, in its own dialect",
    )
    ask_cmd.set_defaults(command=_run_queries)
    return parser
