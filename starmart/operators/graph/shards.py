"""Graphs stored as NumPy arrays, one shard per Spark partition, for iterative algorithms.

A join-based approach shuffles the edges, plus an id for every value, in each iteration. Shards instead stay cached
on their executors and fix the order of their messages up front, so an iteration shuffles only the values.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterator
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Approximate maximum and minimum shard sizes. Smaller shards are used when that improves parallelism.
ROWS_PER_SHARD = 1_000_000
FEWEST_ROWS_PER_SHARD = 50_000
BATCHES_PER_PARCEL = 50

Columns = tuple[np.ndarray, ...]

# Blocks of rows keyed by destination or source shard id.
ShardBlocks = dict[int, Columns]


def partition_by_shard(
    ids: np.ndarray, n_shards: int, *columns: np.ndarray
) -> ShardBlocks:
    """Partition rows by id, preserving order. Ids are hashes; their lowest bit may be a flag and is ignored."""
    shard_ids = (ids >> 1) % n_shards
    order = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[order])
    indices_by_shard = zip(
        shard_ids[order[starts]].tolist(), np.split(order, starts[1:])
    )
    return {
        shard_id: tuple(column[indices] for column in columns)
        for shard_id, indices in indices_by_shard
    }


def concat_blocks(blocks: ShardBlocks, n_columns: int) -> Columns:
    """Concatenate the rows of all blocks, or return `n_columns` empty arrays if there are no blocks."""
    return (
        tuple(map(np.concatenate, zip(*blocks.values())))
        or (np.empty(0, np.int64),) * n_columns
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_run_start)


def map_shards(func: Callable, *rdds: RDD) -> RDD:
    """Call `func` per shard with that shard's value from each RDD. The RDDs are co-partitioned, so nothing is shuffled."""

    def apply(pairs: Iterator) -> list:
        shard_ids, values = zip(*pairs)
        return [(shard_ids[0], func(*values))]

    combined = rdds[0].context.union(list(rdds)) if len(rdds) > 1 else rdds[0]
    return combined.mapPartitions(apply, preservesPartitioning=True)


class Shards:
    """Context manager for RDDs that hold one (shard id, value) pair per partition.

    The shard count is derived from the size of a materialized DataFrame. Cached RDDs are unpersisted on exit.
    """

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._cached = []
        n_rows = df.count()
        parallelism = min(
            self._spark.sparkContext.defaultParallelism, n_rows // FEWEST_ROWS_PER_SHARD
        )
        self.count = max(1, parallelism, math.ceil(n_rows / ROWS_PER_SHARD))

    def load(self, df: DataFrame, key: str) -> RDD:
        """Convert a DataFrame to column arrays sharded by `key`. All columns must be numeric and non-null."""
        n_shards, n_columns = self.count, len(df.columns)

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            while chunk := list(islice(batches, BATCHES_PER_PARCEL)):
                table = pa.Table.from_batches(chunk)
                blocks = partition_by_shard(
                    table[key].to_numpy(),
                    n_shards,
                    *(column.to_numpy() for column in table.columns),
                )
                payloads = pa.array(map(pickle.dumps, blocks.values()), pa.binary())
                yield pa.record_batch(
                    [pa.array(list(blocks), pa.int64()), payloads], ["shard", "rows"]
                )

        def deserialize(shard_id: int, records: Iterator) -> list:
            return [
                (
                    shard_id,
                    concat_blocks(
                        dict(
                            enumerate(pickle.loads(payload) for _, payload in records)
                        ),
                        n_columns,
                    ),
                )
            ]

        partitioned = df.mapInArrow(
            serialize, "shard long, rows binary"
        ).rdd.partitionBy(n_shards)
        return partitioned.mapPartitionsWithIndex(
            deserialize, preservesPartitioning=True
        )

    def exchange(self, build_messages: Callable[..., ShardBlocks], *rdds: RDD) -> RDD:
        """Shuffle the blocks that `build_messages` returns for each shard. Received blocks are ordered by sender."""
        outgoing = map_shards(build_messages, *rdds).flatMap(
            lambda shard: (
                (peer, (shard[0], block)) for peer, block in shard[1].items()
            )
        )

        def receive(shard_id: int, records: Iterator) -> list:
            return [
                (
                    shard_id,
                    dict(
                        sorted((message for _, message in records), key=itemgetter(0))
                    ),
                )
            ]

        return outgoing.partitionBy(self.count).mapPartitionsWithIndex(
            receive, preservesPartitioning=True
        )

    def table(self, columns: RDD, schema: str) -> DataFrame:
        """Convert sharded column arrays to a DataFrame with the given schema."""
        column_names = self._spark.createDataFrame([], schema).columns

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for payload in batch["rows"]:
                    yield pa.record_batch(
                        list(pickle.loads(payload.as_py())), column_names
                    )

        serialized = columns.map(lambda shard: (pickle.dumps(shard[1]),))
        return self._spark.createDataFrame(serialized, "rows binary").mapInArrow(
            deserialize, schema
        )

    def cache(self, rdd: RDD) -> RDD:
        """Persist an RDD on the executors. Spark recomputes its partitions if an executor is lost."""
        self._cached.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        return rdd

    def release_all_but(self, *retained: RDD | None) -> None:
        """Unpersist all cached RDDs except `retained`. Call this only after those have been computed."""
        for rdd in [rdd for rdd in self._cached if rdd not in retained]:
            self._cached.remove(rdd.unpersist())

    def __enter__(self) -> "Shards":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release_all_but()
