import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.perplexity.counts import Counts, aggregate_blocks
from starmart.llm.perplexity.hash_arrays import ShardedHashTable, write_shard
from starmart.llm.perplexity.model import load_language_model, score_documents
from starmart.llm.perplexity.training import estimate_discounts, train_language_model
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)

START, END = "<start>", "<end>"


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            token for text in texts for token in reference_tokenize(text)
        )
        raw_counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(len(ngram))
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram) - 1][adjusted_count] += 1
        self.discounts = {
            n: estimate_discounts([histogram[count] for count in range(5)])
            for n, histogram in counts_of_counts.items()
        }
        self.totals = {
            context: (
                sum(counts.values()),
                sum(self.discounts[len(context)][min(n, 3)] for n in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    def ngrams(self, text):
        tokens = [START, *reference_tokenize(text)]
        return [
            tuple(tokens[max(0, end - self.order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        (total, discount_mass), count = self.totals[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram) - 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, text):
        counts = [self.words[token] for token in reference_tokenize(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return len(counts), sum(count > 0 for count in counts), base_score, score


def assert_scores_match(actual, rows, reference_model):
    def sort_scores(scores):
        return sorted(scores, key=lambda row: (str(row[0]), row[1], row[3]))

    actual = actual.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    expected = [(doc_id, *reference_model.scores(text)) for doc_id, text in rows]
    for actual_row, expected_row in zip(
        sort_scores(actual), sort_scores(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=1e-9)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    training_rows = make_edge_case_rows()
    rows = training_rows + [
        (100, generate_text("unseen", 300)),
        (101, "never seen words"),
        (102, "two words"),
    ]
    model = train_language_model(
        with_conflicting_columns(documents(spark, training_rows)), order=order
    )
    scored_df = score_documents(with_conflicting_columns(documents(spark, rows)), model)
    assert_scores_match(
        scored_df, rows, ReferenceKneserNey([text for _, text in training_rows], order)
    )


def test_conditional_probabilities_sum_to_one():
    reference_model = ReferenceKneserNey(
        [generate_text(seed, 80, vocabulary=40) for seed in range(30)], 3
    )
    for context in [
        (START,),
        (b"unseen", b"words"),
        *list(reference_model.followers)[:20],
    ]:
        assert sum(
            reference_model.probability((*context, word))
            for word in [*reference_model.words, b"?"]
        ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([0, 100, 50, 30, 20]) == pytest.approx(
        [0, 0.5, 1.1, 3 - 4 / 3]
    )
    assert estimate_discounts([0, 0, 0, 0, 0]) == [0, 0.5, 1, 1.5]


@pytest.mark.parametrize("n_keys", [0, 1, 1000, 200_000])
@pytest.mark.parametrize("largest_value", [9, 2**40])
def test_hash_table_round_trip(tmp_path, n_keys, largest_value):
    rng = np.random.default_rng(n_keys)
    stored_keys = np.sort(rng.integers(2**64, size=n_keys, dtype=np.uint64))
    missing_keys = np.array([0, 2**64 - 1], np.uint64)
    missing_keys = np.append(missing_keys, stored_keys ^ np.uint64(1 << 20))
    rows = rng.integers(1, largest_value, size=(n_keys, 2), dtype=np.uint64)
    write_shard(tmp_path.as_uri(), 0, stored_keys, list(rows.T))
    actual = ShardedHashTable(str(tmp_path), 1, 2).look_up(
        np.append(stored_keys, missing_keys)
    )
    assert np.array_equal(actual[:n_keys], rows) and not actual[n_keys:].any()


@pytest.mark.parametrize("n_highs", [3, 50_000])
@pytest.mark.parametrize("largest_value", [3, 2**40])
def test_hash_table_distinguishes_keys_with_same_high_bits(
    tmp_path, n_highs, largest_value
):
    high_bits = np.linspace(0, 2**32 - 1, n_highs).astype(np.uint64)
    hashes = high_bits[:, None] << 32 | np.arange(7, dtype=np.uint64) << 28
    stored_keys = hashes[:, 1::2].ravel()
    missing_keys = hashes[:, ::2].ravel()
    values = np.random.default_rng(1).integers(
        1, largest_value, size=len(stored_keys), dtype=np.uint64
    )
    write_shard(tmp_path.as_uri(), 0, stored_keys, [values])
    table = ShardedHashTable(str(tmp_path), 1, 1)
    assert (
        np.array_equal(table.look_up(stored_keys)[:, 0], values)
        and not table.look_up(missing_keys).any()
    )


def test_aggregate_blocks_does_not_overflow_column_dtype():
    words = np.array([7, 2**63, 7, 300], np.uint64)
    counts = np.array([200, 1, 200, 2**31], np.uint32)
    _, ((unique_words,), (sums,)) = aggregate_blocks(
        list(Counts([words], [counts]).blocks(2)) * 300, 1, 1, max_rows=10
    )
    assert dict(zip(unique_words.tolist(), sums.tolist())) == {
        7: 120_000,
        2**63: 300,
        300: 300 * 2**31,
    }


def test_saved_model_reloads_and_is_not_overwritten(spark, tmp_path):
    docs = documents(spark, [generate_text(seed, 50) for seed in range(5)])
    model_dir = str(tmp_path / "a model")
    model = train_language_model(docs, model_dir)
    assert load_language_model(spark, model_dir) == model
    assert score_documents(docs, model).filter("n_known = n_tokens").count() == 5
    with pytest.raises(FileExistsError):
        train_language_model(docs, model_dir)


def test_empty_corpus(spark):
    model = train_language_model(documents(spark, []).limit(0))
    assert score_documents(documents(spark, []), model).collect() == []
    assert tuple(score_documents(documents(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_query_excludes_held_out_rows_from_training(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = ReferenceKneserNey(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    result_df = queries.document_perplexity(spark, sample_dir)
    assert_scores_match(result_df, rows, reference_model)
    held_out_rows = result_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert {row.train_tokens for row in held_out_rows} == {
        reference_model.words.total()
    }
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
