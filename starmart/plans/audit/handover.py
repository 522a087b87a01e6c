"""Audit a star schema and its source, exported by an external system as nine plain CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import integrity
from starmart.operators.reshape import create_single_row_df
from starmart.plans.audit.report import audit_star
from starmart.plans.exchange.inputs import load_csv, read_catalog
from starmart.runtime import files
from starmart.runtime.output import write_and_reload
from starmart.runtime.parallel import run_concurrently
from starmart.sources.tables import MART_TABLES, require_paths
from starmart.star import Star

SOURCE_TABLE = "mart_source"


def resolve_csv_star_paths(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Resolve each table's CSV path, trying its own name (e.g. `fact_title.csv`) and falling back to its mart name."""

    def resolve_path(table_name: str) -> str:
        preferred_path = f"{input_dir}/{table_name}.csv"
        return (
            preferred_path
            if files.exists(spark, preferred_path)
            else f"{input_dir}/{MART_TABLES[table_name]}.csv"
        )

    return {table_name: resolve_path(table_name) for table_name in schemas.STAR_SCHEMAS}


def read_csv_star(spark: SparkSession, paths: Mapping[str, str]) -> Star:
    """Load the eight CSV files into a `Star`, parsing each once regardless of its size or column order."""
    require_paths(spark, paths)
    tables = run_concurrently(
        spark,
        paths,
        lambda name: load_csv(
            spark, paths[name], schemas.STAR_SCHEMAS[name], schemas.STAR_HEADERS
        ),
    )
    return Star(tables.get)


def audit_csv_export(spark: SparkSession, input_dir: str, report_dir: str) -> DataFrame:
    """Check that each expected file exists, write the results as `files`, and run the audit if none is missing."""
    star_paths = resolve_csv_star_paths(spark, input_dir)
    paths = {
        SOURCE_TABLE: f"{input_dir}/{SOURCE_TABLE}.csv",
        **{MART_TABLES[table_name]: path for table_name, path in star_paths.items()},
    }
    missing_files = [
        name for name, path in paths.items() if not files.exists(spark, path)
    ]
    missing_files_df = create_single_row_df(
        spark, F.explode(F.lit(missing_files).cast("array<string>")).alias("file")
    )
    file_checks_df = write_and_reload(
        integrity.check_violations_by_name(missing_files_df, "file", paths),
        report_dir,
        "files",
    )
    if missing_files:
        return file_checks_df
    report = audit_star(
        read_catalog(spark, paths[SOURCE_TABLE]),
        read_csv_star(spark, star_paths),
        report_dir,
    )
    return file_checks_df.unionByName(integrity.with_verdict_row(report["checks"]))
