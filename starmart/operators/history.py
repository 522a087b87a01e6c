"""Convert a state log into validity intervals (SCD Type 2), even when keys are heavily skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def collapse_runs(df: DataFrame, key: str, time_col: str, state_col: str) -> DataFrame:
    """Collapse each key's consecutive equal states into one row: the key, `valid_from`, `valid_to` and the state.

    A run ends when the key's next run starts; the last run has a null `valid_to`. Timestamps must be unique per key.

    The log is range-partitioned evenly by key and time, so a hot key spans many partitions. Runs are first
    detected within each partition. Only a key's first and last run in a partition can cross a partition
    boundary, so only those are then merged per key.
    """
    partitioned = df.repartitionByRange(key, time_col).withColumn(
        "_block", F.spark_partition_id()
    )
    partition_window = Window.partitionBy(key, "_block").orderBy(time_col)
    runs = (
        partitioned.withColumns(
            {
                "_first": F.row_number().over(partition_window) == 1,
                "_repeats": F.lag(state_col)
                .over(partition_window)
                .eqNullSafe(F.col(state_col)),
            }
        )
        .filter("_first OR NOT _repeats")
        .withColumn("_end", F.lead(time_col).over(partition_window))
    )

    is_boundary_run = F.col("_first") | F.col("_end").isNull()
    merge_window = Window.partitionBy(key, "_lane").orderBy(time_col)
    is_continuation = F.col("_first") & F.lag(state_col).over(merge_window).eqNullSafe(
        F.col(state_col)
    )
    numbered_runs = (
        runs.withColumn("_lane", F.when(~is_boundary_run, F.col("_block")))
        .withColumns(
            {
                "_continues": is_continuation,
                "_end": F.coalesce("_end", F.lead(time_col).over(merge_window)),
            }
        )
        .withColumn("_run", F.count_if(~F.col("_continues")).over(merge_window))
    )
    is_closed = F.count("_end") == F.count("*")
    intervals = numbered_runs.groupBy(key, "_lane", "_run", state_col).agg(
        F.min(time_col).alias("valid_from"),
        F.when(is_closed, F.max("_end")).alias("valid_to"),
    )
    return intervals.select(key, "valid_from", "valid_to", state_col)
