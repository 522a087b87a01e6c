"""Parse CSV records into named columns, by position or by each file's header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_fields import is_fully_parsed, split_fields, unquote
from starmart.functions.text import null_if_missing
from starmart.operators.joins import join_skewed


def infer_file_layouts(
    records_df: DataFrame, columns: Sequence[str], headers: Mapping[str, str]
) -> DataFrame:
    """Return each file's `header`, `unknown_columns`, `missing_columns` and expected column indexes (`places`).

    Names must match exactly after applying the `headers` mapping. For duplicate names, the first occurrence is used.
    """
    expected_names = F.lit([headers.get(name, name) for name in columns])
    header_df = records_df.filter("record_no = 0").withColumn(
        "header", F.transform(split_fields("csv_text"), unquote)
    )
    return header_df.select(
        "file_name",
        "header",
        F.array_except("header", expected_names).alias("unknown_columns"),
        F.array_except(expected_names, "header").alias("missing_columns"),
        F.transform(
            expected_names,
            lambda name: (F.array_position("header", name) - 1).cast("int"),
        ).alias("places"),
    )


def split_columns(
    records_df: DataFrame, columns: Sequence[str], layouts_df: DataFrame | None = None
) -> DataFrame:
    """Parse each record into string columns, and add a `reason` column that is set if parsing fails.

    Fields are mapped using `layouts_df`, the materialized output of `infer_file_layouts`, or by position if it is
    omitted. Missing-value tokens and fields absent from short records become null.
    """
    n_fields, indexes, has_missing_columns = (
        F.lit(len(columns)),
        range(len(columns)),
        F.lit(False),
    )
    if layouts_df is not None:
        records_df = join_skewed(records_df, layouts_df, "file_name")
        n_fields, indexes, has_missing_columns = (
            F.size("header"),
            F.col("places"),
            F.size("missing_columns") > 0,
        )
    # Use a generator (explode) so that the fields are parsed once rather than re-evaluated by every filter on them.
    fields_df = records_df.withColumn(
        "fields", F.explode(F.array(split_fields("csv_text")))
    )
    reason = (
        F.when(has_missing_columns, "missing_columns")
        .when(~is_fully_parsed("fields", "csv_text"), "bad_quoting")
        .when(F.size("fields") > n_fields, "too_many_fields")
    )
    values = {
        name: unquote(F.get("fields", indexes[i])) for i, name in enumerate(columns)
    }
    return (
        fields_df.withColumns({"reason": reason, **values})
        .withColumns({name: null_if_missing(name) for name in columns})
        .drop("fields")
    )
