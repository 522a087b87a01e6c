"""Vectorized tokenization and word hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 1 << 19
# Hash rows in blocks small enough to stay in the CPU cache across all steps.
CACHE_BLOCK_ROWS = 1 << 14

# Lookup tables for `bytes.translate` that flag the bytes that count as word characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunks(
    texts: Iterable[pa.Scalar], target_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole binary texts in chunks of about `target_bytes`, to bound a task's memory usage."""
    chunk, buffered_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py())
        buffered_bytes += len(chunk[-1]) + 1
        if buffered_bytes >= target_bytes:
            yield chunk
            chunk, buffered_bytes = [], 0
    if chunk:
        yield chunk


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row across columns of non-negative integers."""
    hashes = np.empty(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), CACHE_BLOCK_ROWS):
        block = slice(start, start + CACHE_BLOCK_ROWS)
        state = np.uint64(0x9E3779B97F4A7C15)
        for column in columns:
            state = mix(state + column[block].astype(np.uint64, copy=False))
        hashes[block] = state
    return hashes


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span. Hashing is vectorized except for spans over 16 bytes."""
    blocks = sliding_uint64_view(data)
    hashes = hash_rows(
        [lengths, blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]]
    )
    over_8_idx = np.flatnonzero(lengths > 8)
    hashes[over_8_idx] = mix(
        hashes[over_8_idx] + blocks[starts[over_8_idx] + lengths[over_8_idx] - 8]
    )
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    spans = zip(starts[over_16_idx].tolist(), lengths[over_16_idx].tolist())
    hashes[over_16_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start : start + n]) for start, n in spans),
        np.uint64,
    )
    return hashes


def concat_with_offsets(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a newline after each. Return the buffer and the start offsets plus the end offset."""
    return b"\n".join([*texts, b""]), np.cumsum([0, *(len(text) + 1 for text in texts)])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


class Words:
    """A tokenized batch of texts: each word's offset in `data` (`starts`), length and source `text` index."""

    def __init__(self, texts: Sequence[bytes], word_byte_table: bytes = NOT_SPACE):
        self.data, self.offsets = concat_with_offsets(texts)
        self.lowered = self.data.lower()
        self.starts, self.lengths = find_true_runs(
            np.frombuffer(self.data.translate(word_byte_table), bool)
        )
        self.per_text = np.diff(np.searchsorted(self.starts, self.offsets))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)

    def hashes(self) -> np.ndarray:
        """Hash each word after lowercasing its ASCII letters."""
        return hash_spans(self.lowered, self.starts, self.lengths)

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words per text, given a boolean mask or an array of indices."""
        return np.bincount(self.text[selection], minlength=len(self.per_text))
