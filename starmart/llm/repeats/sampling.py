"""Sample the suffixes to rank, so that identical passages are sampled at the same relative offsets.

The sample is a string synchronizing set (Kempa and Kociumaka, STOC 2019): a position is selected if, among the
hashes of the short n-grams that start in the next `gap` bytes, the first or the last is the minimum. Selection
depends only on the bytes that follow, and at least one of any `gap` consecutive positions is selected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.core.words import (
    LOW_BYTE_MASKS,
    concat_with_offsets,
    sliding_uint64_view,
    hash_spans,
    iter_chunks,
)


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling parameters that ensure every `window` of bytes contains a sampled suffix and its entire `head`."""

    window: int

    @property
    def gram(self) -> int:
        """The length of the n-grams that are hashed to select positions."""
        return min(8, self.window // 4)

    @property
    def gap(self) -> int:
        """The maximum distance between sampled suffixes. A head is long enough to determine the next sample."""
        return (self.window + 1 - self.gram) // 3

    @property
    def head(self) -> int:
        """The prefix length, in bytes, used for the initial ranking of suffixes."""
        return self.window + 1 - self.gap


def sample_suffixes(texts: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Return one row per sampled suffix of each `key`'s binary `text`. Materialize it before use for stable positions.

    - `position` is the suffix ID. A text's IDs are consecutive from its `origin`, the row that carries the key.
    - `start` is the offset in the text, and `head` is a hash of the leading bytes.
    - `first` and `last` bound the start offsets of the windows whose first sampled suffix is this one.
    - `hop` and `offset` are the distance, in positions and in bytes, to the last sampled suffix that starts
      within or immediately after the head.
    - `goal` is the prefix length needed to cover all windows of the next sampled suffix.
    """
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, index int, start int, first int, last int, hop int, offset int, goal int, head long"
    suffixes = texts.mapInArrow(partial(_sample_batches, sampling), schema)
    with_position = suffixes.withColumn("position", F.monotonically_increasing_id())
    return with_position.withColumn("origin", F.col("position") - F.col("index")).drop(
        "index"
    )


def sampled_offsets(data: bytes, sampling: SamplingConfig) -> np.ndarray:
    """Return the start offsets of the sampled suffixes of `data`."""
    ngrams = sliding_uint64_view(data) & LOW_BYTE_MASKS[sampling.gram]
    ngrams *= np.uint64(0x9E3779B97F4A7C15)
    hashes = (ngrams >> 32).astype(np.uint32)
    rolling_min, width = hashes, 1
    while width <= sampling.gap:
        shift = min(width, sampling.gap + 1 - width)
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        width = width + shift
    return np.flatnonzero(
        (hashes[: len(rolling_min)] == rolling_min)
        | (hashes[sampling.gap :] == rolling_min)
    )


def _sample_batches(
    sampling: SamplingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_chunks(batch["text"]):
            yield _sample_chunk(
                batch["key"].slice(row_offset, len(texts)), texts, sampling
            )
            row_offset += len(texts)


def _sample_chunk(
    keys: pa.Array, texts: list[bytes], sampling: SamplingConfig
) -> pa.RecordBatch:
    data, bounds = concat_with_offsets(texts)
    offsets = sampled_offsets(data, sampling)
    text_indices = np.searchsorted(bounds, offsets, side="right") - 1
    has_head = offsets + sampling.head < bounds[text_indices + 1]
    valid_indices = np.flatnonzero(has_head)
    starts = offsets[valid_indices]
    text_indices = text_indices[valid_indices]
    text_starts = bounds[text_indices]
    text_ends = bounds[text_indices + 1] - 1

    hop_targets = np.searchsorted(offsets, starts + sampling.head, side="right") - 1
    int_columns = {
        "index": valid_indices - np.searchsorted(offsets, text_starts),
        "start": starts - text_starts,
        "first": np.maximum(np.append(-1, offsets)[valid_indices] + 1 - text_starts, 0),
        "last": np.minimum(starts, text_ends - sampling.window) - text_starts,
        "hop": np.ma.array(hop_targets - valid_indices, mask=~has_head[hop_targets]),
        "offset": offsets[hop_targets] - starts,
        "goal": offsets[valid_indices + 1] - starts + sampling.window,
    }
    head_hashes = hash_spans(data, starts, np.full(len(starts), sampling.head)).view(
        np.int64
    )
    columns = {
        name: pa.array(values.astype(np.int32)) for name, values in int_columns.items()
    }
    return pa.record_batch(
        {
            "key": keys.take(pa.array(text_indices, mask=int_columns["index"] > 0)),
            **columns,
            "head": head_hashes,
        }
    )
