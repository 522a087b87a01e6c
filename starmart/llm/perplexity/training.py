"""Train an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) without pruning.

One shuffle computes word counts, followed by one shuffle per n-gram order, from highest to lowest. Each task
aggregates and writes one shard of n-grams, then emits their contributions to the lower-order suffix and prefix
n-grams. Every shuffle partitions partial counts by the hash of the full n-gram, so no word or context is a hot key.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.core.rows import stepwise, to_utf8_bytes
from starmart.llm.core.shared_files import qualify_uri
from starmart.llm.core.words import iter_chunks
from starmart.llm.perplexity.counts import (
    BLOCK_SCHEMA,
    Counts,
    aggregate_blocks,
    concat_counts,
)
from starmart.llm.perplexity.hash_arrays import write_shard
from starmart.llm.perplexity.model import (
    CHUNK_BYTES,
    METADATA_FILE,
    FIRST_WORD_ID,
    START_ID,
    LanguageModel,
    Tokens,
)
from starmart.runtime import files
from starmart.runtime.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

SHARD_ROWS = 1_000_000


def train_language_model(
    docs: DataFrame, output_dir: str | None = None, order: int = 3
) -> LanguageModel:
    """Count all n-grams in the `text` column and write the model to a new directory (a scratch path by default).

    Duplicate rows are counted each time, and a null or empty text contributes one end token. The metadata file
    is written last, so a partially trained model cannot be loaded.
    """
    spark = docs.sparkSession
    if order < 1:
        raise ValueError("The order must be at least 1.")
    output_dir = output_dir or new_scratch_path(spark, "language-model")
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)

    texts = docs.select(to_utf8_bytes().alias("text"))
    word_shards = max(texts.rdd.getNumPartitions(), 1)
    model = LanguageModel(
        qualify_uri(spark, output_dir), f"arrays-{uuid.uuid4().hex}", order, word_shards
    )
    with stepwise(spark, "language-model"):
        model = _with_vocabulary(texts, model)
        blocks = texts.mapInArrow(partial(_count_ngrams, model), BLOCK_SCHEMA)
        for n in range(order, 0, -1):
            blocks = _map_shards(
                blocks,
                model.ngram_shards,
                partial(_write_ngram_shard, model, n),
                BLOCK_SCHEMA,
            )
        blocks.write.format("noop").mode("append").save()
        model = _with_discounts(spark, model)
    files.publish_text(spark, f"{output_dir}/{METADATA_FILE}", model.describe())
    return model


def estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate the discounts for counts 0 to 3 from the number of n-grams with each count from 0 to 4.

    Falls back to half the count when the data is too sparse to give an estimate between 0 and the count.
    """
    discounts = [0.0]
    for count in (1, 2, 3):
        estimate = 0.0
        if counts_of_counts[1] and counts_of_counts[count]:
            base_discount = counts_of_counts[1] / (
                counts_of_counts[1] + 2 * counts_of_counts[2]
            )
            estimate = (
                count
                - (count + 1)
                * base_discount
                * counts_of_counts[count + 1]
                / counts_of_counts[count]
            )
        discounts.append(estimate if 0 < estimate < count else count / 2)
    return discounts


def _map_shards(
    blocks: DataFrame, n_shards: int, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    return blocks.repartitionById(n_shards, "shard").mapInArrow(func, schema)


def _tokenize(batches: Batches) -> Iterator[Tokens]:
    return map(
        Tokens,
        iter_chunks(
            chain.from_iterable(batch["text"] for batch in batches), CHUNK_BYTES
        ),
    )


def _with_vocabulary(texts: DataFrame, model: LanguageModel) -> LanguageModel:
    blocks = texts.mapInArrow(partial(_count_words, model), BLOCK_SCHEMA)
    shard_stats = _map_shards(
        blocks,
        model.word_shards,
        partial(_write_vocabulary_shard, model),
        "n_tokens long, n_distinct long",
    )
    n_tokens, n_distinct = shard_stats.agg(
        F.sum("n_tokens"), F.sum("n_distinct")
    ).first()
    model.share(texts.sparkSession, 0)
    ngram_shards = max(model.word_shards, math.ceil(n_tokens / SHARD_ROWS))
    return replace(
        model, n_tokens=n_tokens, n_distinct=n_distinct, ngram_shards=ngram_shards
    )


def _count_words(model: LanguageModel, batches: Batches) -> Batches:
    for tokens in _tokenize(batches):
        word_hashes, counts = np.unique(
            tokens.hashes[tokens.predicted], return_counts=True
        )
        yield from Counts([word_hashes], [counts.astype(np.uint64)]).blocks(
            model.word_shards
        )


def _write_vocabulary_shard(model: LanguageModel, batches: Batches) -> Batches:
    """Write one vocabulary shard and yield its total and distinct token counts.

    Word IDs are interleaved across shards and assigned by descending frequency, so most IDs in a text are small.
    """
    shard_id = TaskContext.get().partitionId()
    hashes, (_, (counts,)) = aggregate_blocks(batches, 1, 1, SHARD_ROWS)
    ids = np.empty(len(hashes), np.uint64)
    ids[np.argsort(counts, kind="stable")[::-1]] = (
        FIRST_WORD_ID + shard_id + model.word_shards * np.arange(len(hashes))
    )
    write_shard(model.table_uri(0), shard_id, hashes, [counts, ids])
    yield pa.record_batch(
        {"n_tokens": [int(counts.sum())], "n_distinct": [len(hashes)]}
    )


def _count_ngrams(model: LanguageModel, batches: Batches) -> Batches:
    vocabulary = model.table(0)
    for tokens in _tokenize(batches):
        _, ids, word_indices = tokens.look_up(vocabulary)
        ngrams = [
            column[tokens.predicted]
            for column in tokens.ngrams(ids.take(word_indices), model.order)
        ]
        yield from Counts(ngrams, [np.ones(len(ngrams[0]), np.uint8)]).blocks(
            model.ngram_shards
        )


def _write_ngram_shard(model: LanguageModel, n: int, batches: Batches) -> Batches:
    """Write one n-gram shard and yield count blocks for the next lower order, if any."""
    hashes, (words, values) = aggregate_blocks(
        batches, n, model.row_width(n), 2 * SHARD_ROWS
    )
    # Rows with two start tokens are padded: they only propagate a shorter n-gram's count down to its order.
    is_valid = words[1] != START_ID if n > 1 else slice(None)
    write_shard(
        model.table_uri(n),
        TaskContext.get().partitionId(),
        hashes[is_valid],
        [row[is_valid] for row in values],
    )
    if n == 1:
        return

    counts = values[0]
    zeros = np.zeros(len(hashes), np.uint8)
    # Lower orders use continuation counts (distinct preceding words). Nothing precedes a start token, so
    # n-grams that begin with one count texts instead.
    suffix_counts = Counts(
        words[1:], [np.where(is_valid, 1, counts), zeros, zeros, zeros, zeros]
    )
    successor_stats = [zeros, counts, counts == 1, counts == 2, counts >= 3]
    context_counts = Counts(
        [column[is_valid] for column in words[:-1]],
        [column[is_valid] for column in successor_stats],
    )
    yield from concat_counts([suffix_counts, context_counts]).blocks(model.ngram_shards)


def _with_discounts(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    orders = range(1, model.order + 1)
    for n in orders:
        model.share(spark, n)
    schema = "n long, count long, n_ngrams long, total long"
    histograms = spark.range(model.ngram_shards).mapInArrow(
        partial(_compute_count_histogram, model), schema
    )
    n_ngrams, totals = np.zeros((2, model.order + 1, 6), np.int64)
    for n, count, *sums in (
        histograms.groupBy("n", "count").sum("n_ngrams", "total").collect()
    ):
        n_ngrams[n, count], totals[n, count] = sums
    unigram_totals = [
        totals[1].sum(),
        n_ngrams[1, 1],
        n_ngrams[1, 2],
        n_ngrams[1, 3:].sum(),
    ]
    discounts = [estimate_discounts(n_ngrams[n].tolist()) for n in orders]
    return replace(
        model,
        discounts=discounts,
        unigram_totals=[int(total) for total in unigram_totals],
    )


def _compute_count_histogram(model: LanguageModel, batches: Batches) -> Batches:
    """Yield the number of n-grams and their total count for each order and count bucket (0 to 4, and 5+)."""
    for shard_id in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
        for n in range(1, model.order + 1):
            counts = model.table(n).shard(shard_id).column(0)
            n_ngrams = np.bincount(np.minimum(counts, 5), minlength=6)
            totals = np.append(n_ngrams[:5] * np.arange(5), counts[counts >= 5].sum())
            yield pa.record_batch(
                {
                    "n": [n] * 6,
                    "count": np.arange(6),
                    "n_ngrams": n_ngrams,
                    "total": totals,
                }
            )
