"""Helpers for creating, unioning and comparing DataFrames."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames like `union_all`, adding each one's name as the first column."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Evaluate constant expressions over a single row, e.g. to give an empty report a row of zeros."""
    return spark.range(1, numPartitions=1).select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    return create_single_row_df(
        spark, *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    ).limit(0)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def count_rows_by_key(dfs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key found in any DataFrame, with its row count in each as `n_<name>`.

    This replaces a chain of null-safe outer joins with a single shuffle of partially aggregated
    counts, so a hot key costs no more than any other.
    """
    tagged_df = union_all(
        df.select(*keys, F.lit(side).alias("_side"))
        for side, df in enumerate(dfs.values())
    )
    count_exprs = [
        F.count_if(F.col("_side") == side).alias(f"n_{name}")
        for side, name in enumerate(dfs)
    ]
    return tagged_df.groupBy(*keys).agg(*count_exprs)
