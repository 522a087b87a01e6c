"""A lookup table from 64-bit hashes to rows of integers, stored as sorted arrays that workers memory-map.

Keys are sharded by `hash % n_shards`. Each shard file contains a header, the rows, a directory and the sorted
keys. The directory holds the start offset of each key prefix, so a large shard does not store the prefix bits
and a binary search takes few steps. The high and low halves of the keys are stored in separate arrays: a search
stays within a cache line of high halves, and reads a low half only to confirm a match.

Rows of counts have low cardinality, so a shard may dictionary-encode them and store each row's code in the low
bits of its key. An n-gram then takes little more than six bytes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmart.llm.core.shared_files import write_atomically
from starmart.llm.core.sorting import unique_with_inverse, find_run_starts
from starmart.llm.core.words import hash_rows

# Dictionary-encoding more distinct rows than this would leave fewer than 48 hash bits in each key.
MAX_CODED_ROWS = 1 << 16


def get_shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each hash. Avoids `%` because NumPy vectorises scalar division but not modulo."""
    return (hashes - hashes // n_shards * n_shards).astype(np.min_scalar_type(n_shards))


def write_shard(
    folder: str, shard_id: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
) -> None:
    """Write one shard file from sorted, distinct hashes and their value columns."""
    row_hashes = hash_rows(columns)
    unique_hashes = np.unique(row_hashes)
    code_mask = 0
    if len(unique_hashes) < min(MAX_CODED_ROWS, len(hashes)):
        codes = np.searchsorted(unique_hashes, row_hashes)
        row_indices = np.empty(len(unique_hashes), int)
        row_indices[codes] = np.arange(len(codes))
        code_mask, columns = (1 << len(unique_hashes).bit_length()) - 1, [
            column[row_indices] for column in columns
        ]
        hashes = hashes & ~np.uint64(code_mask) | codes.astype(np.uint64)

    rows = np.column_stack(columns)
    rows = rows.astype("<u4" if rows.max(initial=0) < 2**32 else "<u8")
    prefix_bits, high_bytes = (16, 2) if len(hashes) > 1 << 17 else (8, 4)
    header = np.array(
        [len(hashes), prefix_bits, high_bytes, code_mask, *rows.shape, rows.itemsize],
        "<u8",
    )
    prefix_counts = np.bincount(
        (hashes >> 64 - prefix_bits).astype(int), minlength=1 << prefix_bits
    )
    directory = np.append(0, np.cumsum(prefix_counts)).astype("<u4")
    lows = hashes.astype("<u4")
    highs = (hashes >> 32).astype(f"<u{high_bytes}")
    write_atomically(
        f"{folder}/{shard_id:06d}.bin",
        [arr.tobytes() for arr in (header, rows, directory, lows, highs)],
    )


class Shard:
    """A memory-mapped shard file. All workers on a machine share its pages."""

    def __init__(self, path: str):
        with pa.memory_map(path) as mapped_file:

            def read_array(length: int, value_bytes: int) -> np.ndarray:
                return np.frombuffer(
                    mapped_file.read_buffer(length * value_bytes), f"<u{value_bytes}"
                )

            (
                n_keys,
                self._lead_bits,
                high_bytes,
                code_mask,
                n_rows,
                width,
                value_bytes,
            ) = read_array(7, 8).tolist()
            self._rows = read_array(n_rows * width, value_bytes).reshape(n_rows, width)
            self._directory = read_array((1 << self._lead_bits) + 1, 4)
            self._lows = read_array(n_keys, 4)
            self._highs = read_array(n_keys, high_bytes)
        self._code_mask = np.uint32(code_mask)

    def column(self, index: int) -> np.ndarray:
        """Return the value column at `index`, with one entry per key."""
        values = self._rows[:, index].astype(np.int64)
        return values.take(self._lows & self._code_mask) if self._code_mask else values

    def find(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and rows of the hashes found, in several batches if keys share a high half."""
        prefixes = (hashes >> 64 - self._lead_bits).view(np.int64)
        highs = (hashes >> 32).astype(self._highs.dtype)
        ends = self._directory[1:].take(prefixes).astype(int)
        positions = self._first_not_below(
            highs, self._directory.take(prefixes).astype(int), ends
        )
        pending = np.flatnonzero(positions < ends)
        while len(
            pending := pending.compress(
                self._highs.take(positions.take(pending)) == highs.take(pending)
            )
        ):
            lows = self._lows.take(positions.take(pending))
            is_match = (
                lows ^ hashes.take(pending).astype(np.uint32)
            ) <= self._code_mask
            row_indices = (
                lows & self._code_mask if self._code_mask else positions.take(pending)
            )
            yield pending[is_match], self._rows.take(row_indices[is_match], axis=0)
            pending = pending[~is_match]
            positions[pending] += 1
            pending = pending[positions[pending] < ends[pending]]

    def _first_not_below(
        self, highs: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound of each high half between its start and end, using a vectorised binary search."""
        last_below, last_indices = starts - 1, ends - 1
        for power in reversed(range(int((ends - starts).max()).bit_length())):
            steps = np.minimum(last_indices - last_below, 1 << power)
            steps *= self._highs.take(last_below + steps) < highs
            last_below += steps
        return last_below + 1


class ShardedHashTable:
    """A hash table whose shards are memory-mapped lazily, on first access."""

    def __init__(self, folder: str, n_shards: int, width: int):
        self._folder = folder
        self._n_shards = n_shards
        self._width = width
        self._mapped: dict[int, Shard] = {}

    def shard(self, shard_id: int) -> Shard:
        """Return the shard with the given id, mapping it if necessary."""
        if shard_id not in self._mapped:
            self._mapped[shard_id] = Shard(f"{self._folder}/{shard_id:06d}.bin")
        return self._mapped[shard_id]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if it is missing. Each shard is searched once, in ascending order."""
        unique_hashes, inverse = unique_with_inverse(hashes)
        shards = get_shard_ids(unique_hashes, self._n_shards)
        order = np.argsort(shards, kind="stable")
        unique_hashes = unique_hashes.take(order)
        shards = shards.take(order)
        hits = [np.zeros(0, int)]
        rows = [np.zeros((1, self._width), np.uint32)]
        for start, end in pairwise([*find_run_starts(shards).tolist(), len(shards)]):
            for indices, matched_rows in self.shard(int(shards[start])).find(
                unique_hashes[start:end]
            ):
                hits.append(indices + start)
                rows.append(matched_rows)
        hits = order.take(np.concatenate(hits))
        row_indices = np.zeros(len(unique_hashes), np.int32)
        row_indices[hits] = np.arange(1, len(hits) + 1, dtype=np.int32)
        return np.concatenate(rows).take(row_indices.take(inverse), axis=0)
