"""Parallelism helpers: concurrent job submission and partition sizing."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.runtime import files

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10
MAX_SCAN_PARTITIONS = 32


def run_concurrently(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run independent Spark jobs concurrently, so that one job's stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}


def estimate_num_partitions(
    materialized_df: DataFrame, rows_per_task: int, weight: Column | None = None
) -> int:
    """Return a partition count that uses all cores and limits each task to about `rows_per_task` rows.

    Spark sizes partitions by compressed bytes, which is a poor estimate when rows fan out downstream.
    If `weight` is given, each row counts as that many rows.
    """
    n_rows = (
        materialized_df.count()
        if weight is None
        else materialized_df.agg(F.sum(weight)).first()[0] or 0
    )
    return max(
        materialized_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / rows_per_task),
    )


def rebalance_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan if it would use at most a quarter of the cores.

    Having few row groups or input splits limits the parallelism of expensive string processing.
    Large tables have enough of both and are returned unchanged, without a shuffle.
    """
    spark = scan_df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    paths = scan_df.inputFiles()
    if not 0 < len(paths) <= n_cores / 4:
        return scan_df
    n_tasks = len(paths) * files.count_row_groups(spark, paths[0])
    if n_tasks > n_cores / 4:
        n_tasks = scan_df.rdd.getNumPartitions()
    return (
        scan_df.repartition(min(n_cores, n_tasks * MAX_SCAN_PARTITIONS))
        if 0 < n_tasks <= n_cores / 4
        else scan_df
    )
