"""Train a linear classifier on weak labels. Hashed word features let it generalize beyond the labeling functions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.core.optimize import minimize, sigmoid
from starmart.llm.core.rows import to_struct_array, per_text, stepwise, to_utf8_bytes
from starmart.llm.core.words import Words
from starmart.llm.weak.label_model import LabelModel, fit_label_model
from starmart.operators.joins import join_skewed

N_HASH_BUCKETS = 1 << 18
REGULARIZATION_STRENGTH = 0.5
TOLERANCE = 1e-4


class RuleOutput(NamedTuple):
    """Rule results for a batch of texts: each labeling function's votes, and numeric features roughly in [0, 1]."""

    words: Words
    hashes: np.ndarray
    votes: Mapping[str, np.ndarray]
    measures: np.ndarray

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text index, feature index, value) arrays: L2-normalized hashed words, then numeric features."""
        flat_indices, counts = np.unique(
            self.words.text * N_HASH_BUCKETS
            + (self.hashes % N_HASH_BUCKETS).astype(int),
            return_counts=True,
        )
        word_rows, buckets = np.divmod(flat_indices, N_HASH_BUCKETS)
        numeric_rows, numeric_columns = np.nonzero(self.measures)
        values = np.append(
            np.sqrt(counts / self.words.per_text[word_rows]),
            self.measures[numeric_rows, numeric_columns],
        )
        return (
            np.append(word_rows, numeric_rows),
            np.append(buckets, N_HASH_BUCKETS + numeric_columns),
            values,
        )


class LabelingRules(Protocol):
    """A set of labeling functions. `voters` maps each function's name to the label it votes for."""

    voters: Mapping[str, int]

    def read(self, texts: list[bytes]) -> RuleOutput:
        """Apply all labeling functions to a batch of texts."""


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model and the label model used to train it. The last weight is the intercept."""

    rules: LabelingRules
    label_model: LabelModel
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability of label 1 for the entire `text`. It is never null and requires no shuffle."""
        return per_text(self._score_texts, "double")

    def _score_texts(self, texts: list[bytes]) -> pa.Array:
        rows, feature_indices, values = self.rules.read(texts).features()
        return pa.array(
            sigmoid(
                np.bincount(rows, self.weights[feature_indices] * values, len(texts))
                + self.weights[-1]
            )
        )


def train_classifier(
    docs: DataFrame,
    rules: LabelingRules,
    max_examples: int,
    correlated: bool,
    known: DataFrame | None = None,
) -> Classifier:
    """Fit the label model to the votes on all texts, then train the classifier on its posteriors for a sample.

    Only the vote pattern counts and the features of at most `max_examples` hash-sampled texts are collected to
    the driver. Texts are deduplicated. `known` optionally provides the ground-truth `label` for some `doc_id`s.
    """
    text_hash = F.xxhash64(to_utf8_bytes()).alias("draw")
    doc_votes = docs.select(
        "doc_id",
        text_hash,
        per_text(partial(_encode_vote_patterns, rules), "long").alias("pattern"),
    )
    doc_votes = (
        doc_votes.withColumn("label", F.lit(None))
        if known is None
        else join_skewed(doc_votes, known, "doc_id", "left")
    )
    with stepwise(docs.sparkSession, "weak-labels") as workspace:
        deduplicated = workspace.save(
            doc_votes.groupBy("draw", "pattern").agg(
                F.max("label").cast("double").alias("label")
            )
        )
        pattern_counts = (
            deduplicated.groupBy("pattern", "label")
            .count()
            .toArrow()
            .sort_by("label")
            .sort_by("pattern")
        )
        counts, labels = (
            pattern_counts["count"].to_numpy(),
            pattern_counts["label"].to_numpy(),
        )
        label_model = fit_label_model(
            rules.voters, _votes(rules, pattern_counts), counts, labels, correlated
        )

        sample = F.broadcast(deduplicated.orderBy("draw").limit(max_examples))
        sampled_texts = (
            docs.select(text_hash, "text").join(sample, "draw").dropDuplicates(["draw"])
        )
        features = per_text(
            partial(_extract_feature_lists, rules),
            "array<struct<slot: int, value: float>>",
        ).alias("features")
        examples = (
            sampled_texts.select("draw", "pattern", "label", features)
            .toArrow()
            .sort_by("draw")
        )
    labels = examples["label"].to_numpy()
    targets = np.where(
        np.isnan(labels), label_model.posterior(_votes(rules, examples)), labels
    )
    n_features = N_HASH_BUCKETS + rules.read([b""]).measures.shape[1]
    return Classifier(
        rules,
        label_model,
        _fit_weights(examples["features"].combine_chunks(), targets, n_features),
    )


def _encode_vote_patterns(rules: LabelingRules, texts: list[bytes]) -> pa.Array:
    votes = rules.read(texts).votes
    return pa.array(
        sum(
            votes[name].astype(np.int64) << bit for bit, name in enumerate(rules.voters)
        )
    )


def _votes(rules: LabelingRules, table: pa.Table) -> np.ndarray:
    return (
        table["pattern"].to_numpy()[:, None] >> np.arange(len(rules.voters)) & 1
    ).astype(bool)


def _extract_feature_lists(rules: LabelingRules, texts: list[bytes]) -> pa.Array:
    rows, feature_indices, values = rules.read(texts).features()
    order = np.argsort(rows, kind="stable")
    entries = to_struct_array(
        slot=feature_indices[order].astype(np.int32),
        value=values[order].astype(np.float32),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[order], np.arange(len(texts) + 1)), entries
    )


def _fit_weights(
    features: pa.ListArray, targets: np.ndarray, n_features: int
) -> np.ndarray:
    rows = features.value_parent_indices().to_numpy()
    feature_indices, values = (
        field.to_numpy() for field in features.flatten().flatten()
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            np.bincount(rows, weights[feature_indices] * values, len(targets))
            + weights[-1]
        )
        errors = sigmoid(log_odds) - targets
        loss = (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + REGULARIZATION_STRENGTH / 2 * weights @ weights
        return (
            loss,
            np.append(
                np.bincount(feature_indices, errors[rows] * values, n_features),
                errors.sum(),
            )
            + REGULARIZATION_STRENGTH * weights,
        )

    return minimize(objective, n_features + 1, TOLERANCE)
