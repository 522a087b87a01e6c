"""Parse and validate the records of delivered CSV files into catalog rows.

Validation depends only on a record's own text and its file's header, so one large file parallelizes as well
as many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_fields import is_integer
from starmart.runtime.output import write_and_reload, write_tables
from starmart.runtime.scratch import Workspace
from starmart.schemas import CATALOG_SCHEMA, CATALOG_HEADERS, CSV_RECORDS_SCHEMA
from starmart.sources.csv_columns import infer_file_layouts, split_columns


def is_data() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return (F.col("record_no") != 0) & (F.col("csv_text") != "")


def validate_records(records: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Parse the data records with `split_columns` and set a rejection `reason` on the invalid ones."""
    year_error = F.when(~is_integer(F.col("release_year")), "bad_year")
    parsed = split_columns(records.filter(is_data()), CATALOG_SCHEMA.names, layouts)
    return parsed.withColumn("reason", F.coalesce("reason", year_error))


def detect_catalog_layouts(records: DataFrame) -> DataFrame:
    """Return each file's catalog column positions, along with its missing and unknown columns."""
    return infer_file_layouts(records, CATALOG_SCHEMA.names, CATALOG_HEADERS)


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the valid records cast to the catalog schema, with their `file_name`."""
    typed_columns = [
        F.col(field.name).try_cast(field.dataType).alias(field.name)
        for field in CATALOG_SCHEMA
    ]
    return validated.filter(F.col("reason").isNull()).select(
        "file_name", *typed_columns
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, with their rejection `reason`."""
    return validated.filter(F.col("reason").isNotNull()).select(
        *CSV_RECORDS_SCHEMA.names, "reason"
    )


def ingest(
    records: DataFrame, output_dir: str, by_header: bool = False
) -> dict[str, DataFrame]:
    """Write the `accepted` and `rejected` tables under `output_dir` and return them.

    With `by_header`, fields are mapped by header name and accepted rows keep their `file_name`. An extra `files`
    table reports each file's unknown and missing columns. If a file is missing a column, all its records are rejected.
    """
    report = (
        {
            "files": write_and_reload(
                detect_catalog_layouts(records), output_dir, "files"
            )
        }
        if by_header
        else {}
    )
    validated = validate_records(records, report.get("files")).select(
        *CSV_RECORDS_SCHEMA.names, "reason", *CATALOG_SCHEMA.names
    )
    with Workspace(records.sparkSession, "ingest") as workspace:
        validated = workspace.save(
            validated.withColumn(
                "csv_text", F.when(F.isnotnull("reason"), F.col("csv_text"))
            )
        )
        accepted = (
            get_accepted_rows(validated)
            if by_header
            else get_accepted_rows(validated).drop("file_name")
        )
        return (
            write_tables(
                {"accepted": accepted, "rejected": get_rejected_records(validated)},
                output_dir,
            )
            | report
        )


def infer_file_schemas(records: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, and report its non-null and integer value counts."""
    is_well_formed = is_data() & F.col("reason").isNull()
    column_stats = [
        F.struct(
            F.lit(position).cast("long").alias("column_no"),
            F.count_if(is_well_formed & F.col(name).isNotNull()).alias("n_values"),
            F.count_if(is_well_formed & is_integer(F.col(name))).alias("n_integers"),
        )
        for position, name in enumerate(CATALOG_SCHEMA.names, start=1)
    ]
    per_file = (
        split_columns(records, CATALOG_SCHEMA.names)
        .groupBy("file_name")
        .agg(F.array(*column_stats).alias("columns"))
    )
    all_integers = (F.col("n_values") > 0) & (F.col("n_values") == F.col("n_integers"))
    return per_file.select("file_name", F.inline("columns")).withColumn(
        "inferred_type", F.when(all_integers, "bigint").otherwise("string")
    )
