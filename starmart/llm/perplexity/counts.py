"""Partial counts encoded as compressed columnar blocks to reduce shuffle size.

A corpus has nearly as many distinct trigrams as words. Shuffled as Spark rows, they would take about sixteen
bytes each; as sorted columns of small integers, they take about four.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from starmart.llm.core.sorting import sort_with_indices, find_run_starts
from starmart.llm.core.words import hash_rows
from starmart.llm.perplexity.hash_arrays import get_shard_ids

BLOCK_SCHEMA = "shard int, widths binary, block binary"


class Counts(NamedTuple):
    """A table of unsigned integer columns: the grouping `keys` and the `numbers` to sum per key."""

    keys: list[np.ndarray]
    numbers: list[np.ndarray]

    def summed(self) -> tuple[np.ndarray, "Counts"]:
        """Aggregate by key and return the sorted hashes of the distinct keys, with one row of sums for each."""
        hashes, order = sort_with_indices(hash_rows(self.keys))
        starts = find_run_starts(hashes)
        return hashes.take(starts), self._sum_runs(order, starts)

    def blocks(self, n_shards: int) -> Iterator[pa.RecordBatch]:
        """Yield one block per shard, pre-aggregated so that a hot key takes no more space than a rare one.

        A single sort by shard, first key column and hash both groups equal keys and orders each block.
        """
        hashes = hash_rows(self.keys)
        if not len(hashes):
            return
        shards = get_shard_ids(hashes, n_shards)
        _, order = sort_with_indices(
            _composite_sort_key(shards, _composite_sort_key(self.keys[0], hashes))
        )
        key_starts = find_run_starts(hashes.take(order))
        (keys, sums), shards = self._sum_runs(order, key_starts), shards.take(
            order.take(key_starts)
        )
        starts = find_run_starts(shards)
        widths, blocks = zip(*_encode_blocks(keys + sums, starts))
        yield pa.record_batch(
            {
                "shard": shards[starts].astype(np.int32),
                "widths": list(widths),
                "block": list(blocks),
            }
        )

    def _sum_runs(self, order: np.ndarray, starts: np.ndarray) -> "Counts":
        first_indices = order.take(starts)
        boundaries = np.append(starts, len(order))
        sums = [
            _segment_sums(column.take(order), boundaries) for column in self.numbers
        ]
        return Counts([column.take(first_indices) for column in self.keys], sums)


def downcast_unsigned(column: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned type that holds them."""
    return column.astype(np.min_scalar_type(int(column.max(initial=0))), copy=False)


def concat_counts(parts: Iterable[Counts]) -> Counts:
    """Concatenate the rows of tables that share a schema."""
    keys, values = zip(*parts)
    return Counts(
        [*map(np.concatenate, zip(*keys))], [*map(np.concatenate, zip(*values))]
    )


def aggregate_blocks(
    batches: Iterable[pa.RecordBatch], n_keys: int, n_values: int, max_rows: int
) -> tuple[np.ndarray, Counts]:
    """Aggregate one shard's blocks like `Counts.summed`, buffering at most about `max_rows` unmerged rows."""
    empty = np.zeros(0, np.uint8)
    parts = [Counts([empty] * n_keys, [empty] * n_values)]
    n_buffered = 0
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for widths, block in zip(batch["widths"], batch["block"]):
            columns = _decode_block(
                widths.as_py(), decompressor.decompressobj().decompress(block.as_py())
            )
            parts.append(Counts(columns[:n_keys], columns[n_keys:]))
            n_buffered += len(columns[0])
            if n_buffered > max_rows:
                parts = [concat_counts(parts).summed()[1]]
                n_buffered = 0
    return concat_counts(parts).summed()


def _composite_sort_key(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Pack a 64-bit key that sorts by `primary`, then by as many high bits of `secondary` as fit."""
    bits = int(primary.max()).bit_length()
    return primary.astype(np.uint64) << 64 - bits | secondary >> bits


def _segment_sums(column: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(
        len(column) + 1,
        np.min_scalar_type(min(int(column.max(initial=0)) * len(column), 2**63)),
    )
    prefix_sums[1:] = column
    return downcast_unsigned(
        np.diff(
            np.cumsum(prefix_sums, dtype=prefix_sums.dtype, out=prefix_sums).take(
                boundaries
            )
        )
    )


def _encode_blocks(
    columns: list[np.ndarray], starts: np.ndarray
) -> Iterator[tuple[bytes, bytes]]:
    """Yield the column byte widths and compressed data of each block of rows, from one start to the next.

    The first column is sorted within a block and is delta-encoded. Each byte plane is compressed contiguously.
    """
    deltas = np.diff(columns[0], prepend=np.uint8(0))
    deltas[starts] = columns[0][starts]
    columns = [deltas, *columns[1:]]
    planes = [
        column.view(np.uint8).reshape(len(column), -1).T.copy() for column in columns
    ]
    maxima = zip(*(np.maximum.reduceat(column, starts).tolist() for column in columns))
    compressor = zstandard.ZstdCompressor(level=1)
    for (start, end), block_maxima in zip(
        pairwise([*starts.tolist(), len(deltas)]), maxima
    ):
        widths = bytes(max((value.bit_length() + 7) // 8, 1) for value in block_maxima)
        stream, chunks = compressor.compressobj(), []
        for plane in chain.from_iterable(
            column[:width, start:end] for column, width in zip(planes, widths)
        ):
            chunks += [
                stream.compress(plane),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        yield widths, b"".join([*chunks, stream.flush()])


def _decode_block(widths: bytes, data: bytes) -> list[np.ndarray]:
    n_rows = len(data) // sum(widths)
    planes = iter(np.frombuffer(data, np.uint8).reshape(-1, n_rows))
    columns = []
    for width in widths:
        column = np.zeros(n_rows, np.min_scalar_type(256**width - 1))
        for byte_index in range(width):
            column.view(np.uint8)[byte_index :: column.itemsize] = next(planes)
        columns.append(column)
    return [downcast_unsigned(np.cumsum(columns[0], dtype=np.uint64)), *columns[1:]]
