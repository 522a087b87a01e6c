"""Readers for the Parquet tables in a data directory, each stored as a file or directory named `<name>.parquet`."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.runtime import files
from starmart.runtime.parallel import rebalance_scan
from starmart.star import Star

# Maps each table of the mart (the published star schema) to its name in the data directory.
MART_TABLES = {
    "fact_title": "mart_fact",
    "dim_type": "mart_type",
    "dim_rating": "mart_rating",
    "dim_date": "mart_date",
    "bridge_genre": "mart_genre",
    "bridge_country": "mart_country",
    "bridge_director": "mart_director",
    "bridge_actor": "mart_actor",
}

TABLE_SCHEMAS = {
    "catalog_raw": schemas.CATALOG_SCHEMA,
    "catalog_csv": schemas.CSV_RECORDS_SCHEMA,
    "catalog_changes": schemas.CHANGES_SCHEMA,
    "mart_source": schemas.CATALOG_SCHEMA,
    **{
        mart_name: schemas.STAR_SCHEMAS[name] for name, mart_name in MART_TABLES.items()
    },
}


class MissingTablesError(FileNotFoundError):
    """Raised when any of a job's input tables are missing or only partially written."""

    def __init__(self, names: Iterable[str]):
        self.names = list(names)
        super().__init__(f"Missing tables: {', '.join(self.names)}")


def require_paths(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Fail fast if any path does not exist, reporting all missing tables in one error."""
    missing = [name for name, path in paths.items() if not files.exists(spark, path)]
    if missing:
        raise MissingTablesError(missing)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def require_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise `MissingTablesError` if any of the named tables are missing from the data directory."""
    require_paths(spark, {name: get_table_path(data_dir, name) for name in names})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalog, rebalanced so that text processing uses all cores."""
    return rebalance_scan(read_table(spark, data_dir, "catalog_raw"))


def read_raw_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of the delivered CSV files, rebalanced so that parsing uses all cores."""
    return rebalance_scan(read_table(spark, data_dir, "catalog_csv"))


def read_mart(spark: SparkSession, data_dir: str) -> Star:
    """Read the published star schema from the data directory."""
    return Star(lambda name: read_table(spark, data_dir, MART_TABLES[name]))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a plain path to a single file; a glob matches either a file or a directory.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))
