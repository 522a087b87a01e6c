"""CSV queries over a data directory whose `catalog_csv` table has one row per delivered CSV record."""

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.profiling import profile_values
from starmart.operators.reshape import union_with_label
from starmart.plans.exchange import deliveries
from starmart.plans.exchange.load import load_records
from starmart.runtime.output import write_and_reload
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.csv_tables import read_csv, write_csv
from starmart.sources.star_files import export_star, load_exported_star
from starmart.sources.tables import (
    MART_TABLES,
    read_catalog,
    read_raw_csv_records,
    read_mart,
    require_tables,
)


def catalog_csv_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end load job on the deliveries and return the row count of each exported table."""
    return load_records(
        read_raw_csv_records(spark, data_dir), new_scratch_path(spark, "load")
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deliveries, quarantining invalid records, and return the typed catalog."""
    records = read_raw_csv_records(spark, data_dir)
    return deliveries.ingest(records, new_scratch_path(spark, "ingest"))["accepted"]


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return them with their source location and rejection reason."""
    validated = deliveries.validate_records(read_raw_csv_records(spark, data_dir))
    return write_and_reload(
        deliveries.get_rejected_records(validated),
        new_scratch_path(spark, "ingest"),
        "rejected",
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to reveal schema drift."""
    return deliveries.infer_file_schemas(read_raw_csv_records(spark, data_dir))


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw catalog as CSV and read it back."""
    export_dir = new_scratch_path(spark, "catalog-csv")
    write_csv(read_catalog(spark, data_dir), export_dir, schemas.CATALOG_HEADERS)
    return read_csv(spark, export_dir, schemas.CATALOG_SCHEMA, schemas.CATALOG_HEADERS)


def star_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart as CSV, reload it and profile every reloaded column."""
    require_tables(spark, data_dir, MART_TABLES.values())
    export_dir = new_scratch_path(spark, "mart-csv")
    export_star(read_mart(spark, data_dir), export_dir)
    reloaded = load_exported_star(spark, export_dir).tables()
    profiles = {
        MART_TABLES[name]: profile_values(table) for name, table in reloaded.items()
    }
    return union_with_label(profiles, "table_name").drop("column_no", "n_null")
