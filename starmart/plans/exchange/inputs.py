"""Strict input readers for jobs that need every row and do not quarantine invalid records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.plans.exchange.deliveries import is_data
from starmart.runtime.parallel import rebalance_scan
from starmart.runtime.scratch import Workspace, materialize
from starmart.sources.csv_columns import infer_file_layouts, split_columns
from starmart.sources.csv_records import read_records
from starmart.sources.tables import require_paths


class UnreadableCsvError(ValueError):
    """Raised when a CSV file is missing a column or contains an invalid record."""


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw catalog as CSV if the path ends in `.csv`, otherwise as Parquet."""
    require_paths(spark, {path: path})
    if path.endswith(".csv"):
        return load_csv(spark, path, schemas.CATALOG_SCHEMA, schemas.CATALOG_HEADERS)
    return rebalance_scan(spark.read.schema(schemas.CATALOG_SCHEMA).parquet(path))


def load_csv(
    spark: SparkSession, path: str, schema: StructType, headers: Mapping[str, str]
) -> DataFrame:
    """Parse a CSV file or directory once, with one task per block, and return the materialized rows.

    Columns are matched by name using the `headers` mapping, and extra columns are ignored. Records with missing
    trailing fields are accepted. Integers may end in `.0`, which some tools write in columns containing nulls.
    """
    typed_columns, cast_errors = [], []
    for field in schema:
        text = (
            F.regexp_replace(field.name, r"\.0\z", "")
            if field.dataType == schemas.INTEGER
            else F.col(field.name)
        )
        typed_columns.append(text.try_cast(field.dataType).alias(field.name))
        cast_errors.append(
            F.when(
                text.isNotNull() & text.try_cast(field.dataType).isNull(),
                f"bad {field.name}",
            )
        )
    reason = F.coalesce("reason", *cast_errors)
    location = F.format_string("%s, record %d:", "file_name", "record_no")
    error = F.when(
        reason.isNotNull(), F.concat_ws(" ", location, reason, "missing_columns")
    ).alias("problem")

    with Workspace(spark, "csv") as workspace:
        records = read_records(spark, path, workspace)
        layouts = workspace.save(infer_file_layouts(records, schema.names, headers))
        parsed = materialize(
            split_columns(records.filter(is_data()), schema.names, layouts).select(
                *typed_columns, error
            )
        )
    n_errors, sample_error = parsed.agg(F.count("problem"), F.min("problem")).first()
    if n_errors:
        raise UnreadableCsvError(
            f"{n_errors} records cannot be loaded, such as {sample_error}"
        )
    return parsed.drop("problem")
