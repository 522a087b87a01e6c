"""Read and write a star schema as Parquet or CSV, with one subdirectory per table."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.cleaning import nullify_missing_tokens
from starmart.runtime import files
from starmart.runtime.output import safe_overwrite_writer
from starmart.runtime.parallel import run_concurrently
from starmart.sources.csv_tables import read_csv, write_csv
from starmart.sources.tables import require_paths
from starmart.star import Star

STATUS_FILE = "_status"
WRITING, COMPLETE = "writing", "complete"


class UnfinishedStarError(RuntimeError):
    """Raised when a write is still in progress, or the last write was interrupted and must be rerun."""


def _write_tables(
    star: Star, star_dir: str, write_fn: Callable[[DataFrame, str], object]
) -> None:
    """Overwrite all eight tables. The status file prevents readers from loading a mix of old and new tables."""
    tables = star.tables()
    spark = star.fact.sparkSession
    files.write_text(spark, f"{star_dir}/{STATUS_FILE}", WRITING)
    run_concurrently(
        spark, tables, lambda name: write_fn(tables[name], f"{star_dir}/{name}")
    )
    files.write_text(spark, f"{star_dir}/{STATUS_FILE}", COMPLETE)


def _get_table_paths(spark: SparkSession, star_dir: str) -> dict[str, str]:
    status_path = f"{star_dir}/{STATUS_FILE}"
    if (
        files.exists(spark, status_path)
        and files.read_text(spark, status_path) != COMPLETE
    ):
        raise UnfinishedStarError(f"The star in {star_dir} was not written to the end.")
    return {name: f"{star_dir}/{name}" for name in schemas.STAR_SCHEMAS}


def write_star(star: Star, star_dir: str) -> None:
    """Write the star schema as Parquet, overwriting existing tables. Safe to rerun after an interruption."""
    _write_tables(
        star, star_dir, lambda df, path: safe_overwrite_writer(df, path).parquet(path)
    )


def read_star(spark: SparkSession, star_dir: str) -> Star:
    """Read a star schema written by `write_star`."""
    paths = _get_table_paths(spark, star_dir)
    require_paths(spark, paths)
    return Star(
        lambda name: spark.read.schema(schemas.STAR_SCHEMAS[name]).parquet(paths[name])
    )


def export_star(star: Star, star_dir: str, bom: bool = True) -> None:
    """Export the star schema as CSV for BI tools, overwriting any previous export."""
    _write_tables(
        star, star_dir, lambda df, path: write_csv(df, path, schemas.STAR_HEADERS, bom)
    )


def load_exported_star(spark: SparkSession, star_dir: str) -> Star:
    """Load a star schema exported by `export_star`."""
    return load_csv_star(spark, _get_table_paths(spark, star_dir))


def load_csv_star(spark: SparkSession, paths: Mapping[str, str]) -> Star:
    """Load a star schema from one CSV file or directory per table. Missing-value tokens are read as nulls."""
    require_paths(spark, paths)
    return Star(
        lambda name: read_csv(
            spark, paths[name], schemas.STAR_SCHEMAS[name], schemas.STAR_HEADERS
        )
    )


def simulate_csv_round_trip(star: Star) -> Star:
    """Return the star schema as it would be after a CSV export and reload, without any file I/O."""
    return Star(lambda name: nullify_missing_tokens(star.table(name)))
