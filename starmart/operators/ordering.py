"""Row numbering, top-k and quantiles without sorting an entire table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.runtime.scratch import materialize

# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as the first column. `order_by` must not produce ties.

    Rows are range-sorted and numbered within each partition. Only the per-partition row counts are
    collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_position", F.monotonically_increasing_id())
    )
    offset = F.lit(first)
    if len(sorted_df.inputFiles()) > 1:
        partition_id = F.shiftright("_position", ROW_BITS).cast("int")
        row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=first,
        )
        offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>")[
            partition_id
        ]
    return sorted_df.select(
        (offset + F.col("_position") % (1 << ROW_BITS)).alias(output_col), *df.columns
    )


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top k rows with their rank `place` as the first column. The limit is applied before the window."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top k rows of each group, with their rank `place` after the group columns.

    Spark also applies the `row_number` limit before the shuffle, so each task sends at most k rows per
    group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn("place", rank).filter(F.col("place") <= k)
    other_cols = [name for name in df.columns if name not in group_cols]
    return top_rows.select(*group_cols, F.col("place").cast("long"), *other_cols)


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the row count `n`, cumulative count `n_up_to` and group total `n_group` for each group and value.

    Exact quantiles can be computed from the result, whose size depends only on the number of distinct values.
    """
    group_window = Window.partitionBy(*group_cols)
    histogram = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"))
    return histogram.withColumns(
        {
            "n_up_to": F.sum("n").over(group_window.orderBy(value_col)),
            "n_group": F.sum("n").over(group_window),
        }
    )


def histogram_quantile(value_col: str, percent: int) -> Column:
    """Aggregate a `cumulative_histogram` to the smallest value with at least `percent`% of rows at or below it."""
    return F.min(
        F.when(F.col("n_up_to") * 100 >= F.col("n_group") * percent, F.col(value_col))
    )


def histogram_median(value_col: str) -> Column:
    """Aggregate a `cumulative_histogram` to its median, averaging the two middle values if the count is even."""
    upper_median = F.min(
        F.when(F.col("n_up_to") * 2 > F.col("n_group"), F.col(value_col))
    )
    return (histogram_quantile(value_col, 50) + upper_median) / 2
