"""Read and write tables as CSV that is compatible with spreadsheets and BI tools and round-trips safely."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from starmart.functions.csv_fields import is_integer
from starmart.functions.text import MISSING_TOKENS, named
from starmart.operators.cleaning import nullify_missing_tokens
from starmart.runtime.output import safe_overwrite_writer

BYTE_ORDER_MARK = "\ufeff"

# Cap the file size, because a file with quoted line breaks is not splittable and is read by a single task.
RECORDS_PER_FILE = 1_000_000

# Escape quotes by doubling them, use no other escape character, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    bom: bool = True,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write a directory of UTF-8 CSV files, overwriting any previous output.

    Every file starts with a header row, with columns renamed according to `headers`. Dates are formatted like
    2021-03-07, booleans as True or False, and nulls as empty fields.
    """
    header_names = [(headers or {}).get(name, name) for name in df.columns]
    if bom:
        header_names[0] = BYTE_ORDER_MARK + header_names[0]

    def format_field(field: StructField) -> Column:
        value = named(field.name)
        return (
            F.when(value, "True").when(~value, "False")
            if field.dataType == BooleanType()
            else value
        )

    writer = safe_overwrite_writer(
        df.select(*map(format_field, df.schema)).toDF(*header_names), path
    )
    writer.options(
        **_CSV_OPTIONS, emptyValue="", lineSep="\n", maxRecordsPerFile=records_per_file
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    headers: Mapping[str, str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read exported CSV files, treating `missing_tokens` as null. A malformed record fails the job.

    If a schema is given, each file's header must match it after applying the `headers` mapping. Otherwise, names
    come from the header and types from `infer_types`. For input that may contain malformed records or very large
    files, see `csv_records`.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    if schema is None:
        return infer_types(nullify_missing_tokens(reader.csv(path), missing_tokens))
    string_schema = StructType(
        [
            StructField((headers or {}).get(name, name), StringType())
            for name in schema.names
        ]
    )
    string_df = nullify_missing_tokens(
        reader.schema(string_schema).csv(path).toDF(*schema.names), missing_tokens
    )
    return string_df.select(
        *(named(field.name).cast(field.dataType) for field in schema)
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first of bigint, double and boolean that matches all its values, if any."""
    type_checks = {
        "bigint": is_integer,
        "double": lambda value: value.rlike(
            r"\A[-+]?([0-9]{1,18}(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
        ),
        "boolean": lambda value: value.rlike(r"\A(?i:true|false)\z"),
    }

    def infer_column_type(name: str) -> Column:
        candidates = [
            F.when(F.bool_and(check(named(name))), data_type)
            for data_type, check in type_checks.items()
        ]
        return F.coalesce(*candidates, F.lit("string"))

    inferred_types = df.agg(*map(infer_column_type, df.columns)).first()
    return df.select(
        *(
            named(name).cast(data_type)
            for name, data_type in zip(df.columns, inferred_types)
        )
    )
