"""The toxic sentences in this file are synthetic test data."""

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.weak.label_model import fit_label_model
from starmart.llm.weak.lexicon import Lexicon
from starmart.llm.weak.quality import drop_low_quality, train_quality_classifier
from starmart.llm.weak.toxicity import (
    ToxicityRules,
    drop_toxic,
    train_toxicity_classifier,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    canonicalize_rows,
    with_conflicting_columns,
)


def fit(votes, polarities, correlated):
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    labeling_functions = {
        f"voter {i}": polarity for i, polarity in enumerate(polarities)
    }
    return fit_label_model(
        labeling_functions, patterns, counts, np.full(len(counts), np.nan), correlated
    )


@pytest.fixture(scope="module")
def simulated():
    rng = np.random.default_rng(1)
    true_labels = rng.random(40_000) < 0.3
    fire_rates = np.array([[0.02, 0.1, 0.3, 0.7, 0.5], [0.7, 0.6, 0.5, 0.05, 0.1]])
    return (
        true_labels,
        rng.random((len(true_labels), 5)) < fire_rates[true_labels.astype(int)],
        [1, 1, 1, 0, 0],
    )


def test_label_model_recovers_accuracies_without_labels(simulated):
    true_labels, votes, polarities = simulated
    model = fit(votes, polarities, correlated=False)
    empirical_accuracies = [
        np.mean(true_labels[fired] == polarity)
        for fired, polarity in zip(votes.T, polarities)
    ]
    assert list(model.accuracies.values()) == pytest.approx(
        empirical_accuracies, abs=0.03
    )
    assert model.positive_share == pytest.approx(0.3, abs=0.02)


def test_duplicate_labeling_function_is_detected_and_not_double_counted(simulated):
    true_labels, votes, polarities = simulated
    votes = np.column_stack([votes, votes[:, 1]])
    independent_model, correlated_model = (
        fit(votes, [*polarities, 1], correlated) for correlated in (False, True)
    )
    assert {"voter 1", "voter 5"} in map(set, correlated_model.dependencies().items())
    error_rates = [
        np.mean((model.posterior(votes) > 0.5) != true_labels)
        for model in (correlated_model, independent_model)
    ]
    assert error_rates[0] < 0.7 * error_rates[1]


@pytest.mark.parametrize(
    ("text", "voter"),
    [
        ("You are an IDIOT", "aimed_at_reader"),
        ("I will hurt you", "threat"),
        ("what the f**k", "masked_swearing"),
        ("such morons!", "exclaimed_abuse"),
        ("CRÉTINS partout", "foreign_insult"),
        ("the grawlixes", "learned_term"),
        ("an oxymoron in Scunthorpe", "nothing_abusive"),
        ("", "nothing_abusive"),
    ],
)
def test_toxicity_labeling_functions(text, voter):
    votes = (
        ToxicityRules(Lexicon(["grawlix*"])).read([b"they hurt", text.encode()]).votes
    )
    assert votes[voter][1] and not votes["threat"][0]


def test_toxicity_classifier_learns_new_terms_from_labels(spark, many_partitions):
    def make_text(seed):
        return generate_text(seed, 100) + {
            0: f" grawlix{seed}a grawlix{seed}b",
            1: " you stupid loser",
        }.get(seed % 10, "")

    rows = [(seed, make_text(seed)) for seed in range(100, 500)]
    labels = [(seed, int(seed % 10 < 2)) for seed in range(100, 300)] + [
        (None, 1),
        (300, None),
        (100, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    classifier = train_toxicity_classifier(
        docs, spark.createDataFrame(labels, "doc_id int, toxic int")
    )
    assert "grawlix*" in classifier.rules.learned.terms
    filtered_df = drop_toxic(docs, classifier)
    assert filtered_df.columns == docs.columns
    expected = [row for row in rows if row[0] % 10 >= 2] + make_edge_case_rows()
    assert canonicalize_rows(
        filtered_df.select("doc_id", "text").collect()
    ) == canonicalize_rows(expected)


def test_toxicity_classifier_trains_without_labels(spark):
    docs = documents(
        spark,
        [
            generate_text(seed, 100) + " you pathetic moron!" * (seed % 10 == 0)
            for seed in range(200)
        ],
    )
    assert {
        row.doc_id
        for row in drop_toxic(docs, train_toxicity_classifier(docs)).collect()
    } == {seed for seed in range(200) if seed % 10}


def test_quality_classifier_handles_edge_case_rows(spark):
    high_quality_rows = [
        (100 + seed, generate_text(seed, 110).replace(". ", " of the. "))
        for seed in range(150)
    ]
    low_quality_rows = [
        (300 + seed, f"{generate_text(seed, 3)} " * 40) for seed in range(0, 30, 2)
    ]
    low_quality_rows += [
        (300 + seed, generate_text(seed, 90).replace(" ", "## "))
        for seed in range(1, 30, 2)
    ]
    docs = with_conflicting_columns(
        documents(spark, high_quality_rows + low_quality_rows + make_edge_case_rows())
    )
    classifier = train_quality_classifier(docs)
    assert all(
        0 <= score <= 1 for (score,) in docs.select(classifier.score()).collect()
    )
    retained_rows = set(
        map(
            tuple, drop_low_quality(docs, classifier).select("doc_id", "text").collect()
        )
    )
    assert retained_rows >= set(high_quality_rows) and retained_rows.isdisjoint(
        [*low_quality_rows, (1, None), (2, "")]
    )


def test_filters_drop_no_rows_from_clean_corpus(spark):
    docs = documents(
        spark,
        [
            generate_text(seed, 11 * (1 + seed % 20)).replace(". ", " of the. ")
            for seed in range(200)
        ],
    )
    assert drop_low_quality(docs, train_quality_classifier(docs)).count() == 200
    assert drop_toxic(docs, train_toxicity_classifier(docs)).count() == 200


def test_empty_table(spark):
    docs = documents(spark, [])
    assert drop_low_quality(docs, train_quality_classifier(docs)).collect() == []


def test_quality_query_is_accurate_on_unseen_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row.keep
        for row in queries.document_quality(spark, sample_dir).collect()
    }
    labels = read_sample_table(sample_dir, "labels")
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]] == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            > 0.95
        )


def test_toxicity_query_is_accurate_on_held_out_labels(spark, sample_dir):
    rows = queries.document_toxicity(spark, sample_dir).collect()
    held_out_predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    labels = [
        row
        for row in read_sample_table(sample_dir, "labels")
        if row["doc_id"] in held_out_predictions
    ]
    for toxic, min_recall in ((0, 0.95), (1, 0.8)):
        assert (
            np.mean(
                [
                    held_out_predictions[row["doc_id"]] == toxic
                    for row in labels
                    if row["toxic"] == toxic
                ]
            )
            >= min_recall
        )
