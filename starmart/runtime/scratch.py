"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    with _scratch_root_lock:
        sc = spark.sparkContext
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temp directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="starmart-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, a Parquet table has accurate size statistics. Spark therefore broadcasts it in later
    joins exactly when it is small enough, and can apply column pruning.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "table"))


class Workspace:
    """Context manager that gives an iterative job a scratch directory and deletes it on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._cached: list[DataFrame] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the workspace. The result is only valid until the context exits."""
        return _write_and_reload(df, f"{self._folder}/{uuid.uuid4().hex}")

    def save_split(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Like `save`, but partition the output by a column so that filters on it use partition pruning."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.partitionBy(partition_col).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def cache_by(self, materialized_df: DataFrame, key: str) -> DataFrame:
        """Repartition by `key` and cache until exit, so that joins and aggregations on the key avoid a shuffle."""
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        cached_df = (
            materialized_df.repartition(n_partitions, key)
            .sortWithinPartitions(key)
            .persist()
        )
        self._cached.append(cached_df)
        return cached_df

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info) -> None:
        for df in reversed(self._cached):
            df.unpersist()
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)
