"""Column profiling. Each profile scans its input once, regardless of the number of columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.operators.reshape import create_single_row_df, total, union_all

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HLL sketch of the non-null values, hashing them first so empty strings are not skipped."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def _explode_column_stats(
    df: DataFrame, get_stats: Callable[[int], list[Column]]
) -> Column:
    """Return a generator expression with one row per column: name, 1-based position, data type and statistics."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).cast("long").alias("column_no"),
            F.lit(data_type).alias("data_type"),
            *get_stats(position),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return F.inline(F.array(*column_structs))


def aggregate_columns(
    df: DataFrame, **agg_funcs: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with its name, position, data type and the result of each aggregate function."""
    agg_exprs = [
        agg_func(named(name)).alias(f"{metric}_{position}")
        for position, name in enumerate(df.columns, start=1)
        for metric, agg_func in agg_funcs.items()
    ]
    return df.agg(*agg_exprs).select(
        _explode_column_stats(
            df,
            lambda position: [
                F.col(f"{metric}_{position}").alias(metric) for metric in agg_funcs
            ],
        )
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Return the data type, total row count and non-null count of every column."""
    return aggregate_columns(df, n_rows=lambda _: F.count("*"), n_filled=F.count)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the nulls in each of the given columns (all columns by default)."""
    selected_df = df.select(*map(named, columns or df.columns))
    counts_df = aggregate_columns(
        selected_df, n_null=lambda value: F.count_if(value.isNull())
    )
    return counts_df.select("column_name", "n_null")


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return exact non-null counts and approximate distinct counts. Only fixed-size sketches are shuffled."""
    stats_df = aggregate_columns(
        df,
        n_filled=F.count,
        approx_distinct=lambda value: F.hll_sketch_estimate(distinct_sketch(value)),
    )
    return stats_df.select("column_name", "n_filled", "approx_distinct")


def distinct_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the rows per distinct value of the given columns, cast to string and including null."""
    string_df = df.select(
        *(named(name).cast("string").alias(name) for name in columns or df.columns)
    )
    unpivoted_df = string_df.unpivot([], None, "column_name", "value_text")
    return unpivoted_df.groupBy("column_name", "value_text").agg(
        F.count("*").alias("n_rows")
    )


def profile_values(df: DataFrame) -> DataFrame:
    """Return the data type, null and non-null counts, and exact distinct count of every column."""
    has_value = F.col("value_text").isNotNull()
    metadata_df = create_single_row_df(
        df.sparkSession, _explode_column_stats(df, lambda _: [])
    )
    return (
        union_all([metadata_df, distinct_values(df)])
        .groupBy("column_name")
        .agg(
            F.max("column_no").alias("column_no"),
            total("n_rows").alias("n_rows"),
            total(F.when(has_value, F.col("n_rows"))).alias("n_filled"),
            total(F.when(~has_value, F.col("n_rows"))).alias("n_null"),
            F.count("value_text").alias("n_distinct"),
        )
        .withColumn(
            "data_type",
            F.lit([data_type for _, data_type in df.dtypes])[F.col("column_no") - 1],
        )
        .select(
            "column_name",
            "column_no",
            "data_type",
            "n_rows",
            "n_filled",
            "n_null",
            "n_distinct",
        )
    )


def value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's value patterns, such as "9 a" for "74 min", with a row count and an example.

    A run of letters becomes "a" and a run of digits "9". Other characters are kept, so padding stays visible.
    """
    pattern = F.regexp_replace(
        F.regexp_replace("value_text", r"[\p{L}\p{M}]+", "a"), r"[0-9]+", "9"
    )
    return (
        distinct_values(df, columns)
        .groupBy("column_name", pattern.alias("pattern"))
        .agg(F.sum("n_rows").alias("n_rows"), F.min("value_text").alias("example"))
    )
