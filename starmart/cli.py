"""Turn a messy title catalogue into an audited star schema and the figures of its dashboard."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.discovery import discover_queries
from starmart.functions.dates import DEFAULT_DATE_FORMATS
from starmart.plans.audit.handover import (
    audit_csv_export,
    resolve_csv_star_paths,
    read_csv_star,
)
from starmart.plans.audit.repair import repair_star
from starmart.plans.audit.report import audit_mart, audit_star, export_and_validate
from starmart.plans.dashboard.drillthrough import refresh_drillthrough
from starmart.plans.dashboard.refresh import refresh_dashboard
from starmart.plans.exchange.inputs import UnreadableCsvError, read_catalog
from starmart.plans.exchange.load import ingest_deliveries, load_deliveries
from starmart.plans.maintenance.stored_star import StoredStar
from starmart.plans.model.build import rebuild_star, count_rows_and_keys
from starmart.runtime import files
from starmart.runtime.session import build_session
from starmart.sources import star_files, tables
from starmart.star import Star
from starmart.streaming import cards, loading, monitors

AUDIT_FAILED, INPUT_MISSING = 1, 2
MAX_DISPLAY_ROWS = 50

# Each streaming job: how it starts, the table that it follows, and the readers of any fixed inputs.
STREAMS = {
    "csv-load": (loading.start_csv_load, "catalog_csv"),
    "key-check": (loading.start_key_check, "mart_fact", tables.read_mart),
    "catalog-state": (monitors.start_catalog_state, "catalog_changes"),
    "genre-trend": (monitors.start_genre_trend, "catalog_raw"),
    "quality-monitor": (monitors.start_quality_monitor, "catalog_changes"),
    "kpi-cards": (cards.start_kpi_cards, "catalog_changes", tables.read_catalog),
}

ARGUMENT_HELP = {
    "deliveries": "a CSV file or a folder of them",
    "source": "the raw catalogue: Parquet, or CSV if the path ends in .csv",
    "changes": "the feed of changes, as Parquet",
    "star": "a folder written by build, export or refresh, one of eight <table>.csv files, or a data folder",
    "folder": "a folder with mart_source.csv and one CSV file per table of the star",
    "data_dir": "a folder of tables, each at <name>.parquet",
    "target": "the folder to write to",
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Read delivered CSV files into a raw catalogue as Parquet, and set bad records aside."""
    stored = ingest_deliveries(spark, args.deliveries, args.target)
    for name in ("accepted", "rejected"):
        print(f"{stored[name].count()} records {name}")
    unusual = stored["files"].filter(
        "size(unknown_columns) + size(missing_columns) > 0"
    )
    if not unusual.isEmpty():
        unusual.select("file_name", "unknown_columns", "missing_columns").show(
            MAX_DISPLAY_ROWS, truncate=False
        )


def load(spark: SparkSession, args: Namespace) -> None:
    """Read delivered CSV files, set bad records aside, and export their star as CSV."""
    _show(load_deliveries(spark, args.deliveries, args.target, args.date_formats))


def build(spark: SparkSession, args: Namespace) -> None:
    """Build a catalogue's star as Parquet."""
    _show(
        count_rows_and_keys(
            rebuild_star(spark, args.source, args.target, args.date_formats)
        )
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a star as CSV for BI tools."""
    star_files.export_star(_load_star_schema(spark, args.star), args.target)


def publish(spark: SparkSession, args: Namespace) -> int:
    """Build a catalogue's star, export it as CSV and check the exported files."""
    return _get_audit_exit_code(
        export_and_validate(
            read_catalog(spark, args.source), args.target, args.date_formats
        )
    )


def audit(spark: SparkSession, args: Namespace) -> int:
    """Audit any star against its source and store the report."""
    missing = [] if files.exists(spark, args.source) else [args.source]
    try:
        star = _load_star_schema(spark, args.star)
    except tables.MissingTablesError as problem:
        missing += problem.names
    if missing:
        raise tables.MissingTablesError(missing)
    return _get_audit_exit_code(
        audit_star(read_catalog(spark, args.source), star, args.target)
    )


def handover(spark: SparkSession, args: Namespace) -> int:
    """Audit a folder of nine plain CSV files, with a stored check for the presence of each."""
    checks = audit_csv_export(spark, args.folder, args.target)
    _show(checks)
    verdict = checks.filter("check_name = 'verdict'").first()
    return (
        INPUT_MISSING if verdict is None else 0 if verdict["passed"] else AUDIT_FAILED
    )


def verify(spark: SparkSession, args: Namespace) -> int:
    """Audit the mart of a data folder and store the report."""
    return _get_audit_exit_code(audit_mart(spark, args.data_dir, args.target))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of a damaged star that passes every key check."""
    _show(repair_star(_load_star_schema(spark, args.star), args.target))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Store every card and chart for every setting of the slicers."""
    _show(refresh_dashboard(_load_star_schema(spark, args.star), args.target))


def drillthrough(spark: SparkSession, args: Namespace) -> None:
    """Store the figures that a click on any genre, country, director or actor shows."""
    _show(refresh_drillthrough(_load_star_schema(spark, args.star), args.target))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge changes into a stored star, building it from the source on the first run."""
    stored = StoredStar(spark, args.target, date_formats=args.date_formats)
    stored.seed(read_catalog(spark, args.source))
    stored.merge_monthly(
        spark.read.schema(schemas.CHANGES_SCHEMA).parquet(args.changes)
    )
    _show(count_rows_and_keys(stored.star()))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job."""
    start, followed, *readers = STREAMS[args.job]
    rows = tables.stream_table(spark, args.data_dir, followed)
    fixed_inputs = [read(spark, args.data_dir) for read in readers]
    start(rows, *fixed_inputs, args.target, args.every).awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load each CSV file that appears in a folder exactly once."""
    running = loading.start_folder_load(
        spark, args.deliveries, args.target, args.every, date_formats=args.date_formats
    )
    running.awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder; `list` shows the names."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _load_star_schema(spark: SparkSession, folder: str) -> Star:
    if files.exists(spark, tables.get_table_path(folder, "mart_fact")):
        return tables.read_mart(spark, folder)
    if (stored := StoredStar(spark, folder)).is_seeded():
        return stored.star()
    if files.find_last_glob_match(spark, f"{folder}/dim_*/*.csv"):
        return star_files.load_exported_star(spark, folder)
    if any(
        files.exists(spark, path)
        for path in resolve_csv_star_paths(spark, folder).values()
    ):
        return read_csv_star(spark, resolve_csv_star_paths(spark, folder))
    return star_files.read_star(spark, folder)


def _show(table: DataFrame) -> None:
    table.show(MAX_DISPLAY_ROWS, truncate=60)


def _get_audit_exit_code(report: dict[str, DataFrame]) -> int:
    for name, table in report.items():
        print(name)
        _show(table)
    return 0 if report["verdict"].first()["passed"] else AUDIT_FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run, *arguments: str, **choices: Sequence[str]) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, values in choices.items():
            command.add_argument(
                name, choices=values, metavar=name, help=", ".join(values)
            )
        for name in arguments:
            command.add_argument(name, help=ARGUMENT_HELP[name])
        if run in (load, build, publish, refresh, watch):
            accepted = 'the accepted formats of date_added, such as "MMMM d, yyyy" yyyy-MM-dd d/M/yyyy'
            command.add_argument(
                "--date-formats", nargs="+", default=DEFAULT_DATE_FORMATS, help=accepted
            )
        return command

    add(ingest, "deliveries", "target")
    add(load, "deliveries", "target")
    add(build, "source", "target")
    add(export, "star", "target")
    add(publish, "source", "target")
    add(audit, "source", "star", "target")
    add(handover, "folder", "target")
    add(verify, "data_dir", "target")
    add(repair, "star", "target")
    add(dashboard, "star", "target")
    add(drillthrough, "star", "target")
    add(refresh, "source", "changes", "target")
    for streaming in (
        add(stream, "data_dir", "target", job=list(STREAMS)),
        add(watch, "deliveries", "target"),
    ):
        streaming.add_argument(
            "--every", help='keep running at an interval such as "1 minute"'
        )
    querying = add(query, "data_dir", name=sorted(discover_queries()))
    querying.add_argument("--output", help="a new folder for the result as Parquet")
    commands.add_parser("list", help="Show the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for a failed audit and 2 for missing or unreadable input."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:30}{function.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    settings = {
        name: value
        for name, _, value in (setting.partition("=") for setting in args.conf)
    }
    try:
        return args.run(build_session(settings=settings), args) or 0
    except (
        tables.MissingTablesError,
        star_files.UnfinishedStarError,
        UnreadableCsvError,
    ) as problem:
        print(problem, file=sys.stderr)
        return INPUT_MISSING
