"""Skip-chain conditional random field (Sutton and McCallum, 2004).

Adjacent tokens are connected as in a linear-chain CRF, and skip edges connect distant mentions of the same
token. This lets a name that appears once with context be recognised where it appears without any. Skip edges
introduce cycles, so both inference and training use loopy belief propagation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starmart.llm.core.optimize import minimize
from starmart.llm.pii.tokens import Tokens, feature_cardinalities

# A text and its PII spans as (kind, start, end), with byte offsets.
Example = tuple[bytes, list[tuple[str, int, int]]]

# Iterate until no belief changes by more than the tolerance. Sweeps are capped because loopy BP can oscillate.
BELIEF_TOLERANCE, MAX_SWEEPS = 0.005, 30
# Nearly all texts converge within this many sweeps; only the rest are rerun with the full limit.
INITIAL_SWEEPS = 4
# A word becomes a feature if it occurs in or just before PII in at least this many texts, and that number of
# texts is at least this fraction of its total occurrences.
MIN_TEXTS_PER_CUE, MIN_CUE_SHARE = 5, 0.3
REGULARIZATION_STRENGTH = 0.05
LOSS_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Tagger:
    """Trained CRF tagger. Label 0 is non-PII and label n is `kinds[n - 1]`. Weight matrices have one row per label."""

    kinds: Sequence[str]
    vocabulary: np.ndarray
    feature_weights: Sequence[np.ndarray]
    chain_weights: np.ndarray
    skip_weights: np.ndarray

    def label(self, tokens: Tokens) -> np.ndarray:
        """Return the most probable label for each token."""
        beliefs = BeliefPropagation(
            self, FactorGraph(tokens, self.vocabulary), np.float32, INITIAL_SWEEPS
        )
        labels = beliefs.nodes.argmax(axis=0)
        unconverged = np.unique(tokens.text[beliefs.moving])
        subgraph = FactorGraph(
            Tokens([tokens.texts[text_idx] for text_idx in unconverged]),
            self.vocabulary,
        )
        labels[np.isin(tokens.text, unconverged)] = BeliefPropagation(
            self, subgraph, np.float32
        ).nodes.argmax(axis=0)
        return labels


class FactorGraph:
    """Token features, skip-edge endpoints and text boundaries (`breaks`, the last token before each new text)."""

    def __init__(self, tokens: Tokens, vocabulary: np.ndarray):
        self.features = tokens.features(vocabulary)
        self.breaks = np.flatnonzero(np.diff(tokens.text))
        self.firsts, self.laters = tokens.skip_edges()
        self.hubs, self.hub_of_edge = np.unique(self.firsts, return_inverse=True)


class BeliefPropagation:
    """Synchronous sum-product message passing. Arrays have one row per label and one column per token or edge."""

    def __init__(
        self,
        tagger: Tagger,
        graph: FactorGraph,
        dtype: type = np.float64,
        max_sweeps: int = MAX_SWEEPS,
    ):
        self._graph = graph
        self._chain = np.exp(tagger.chain_weights, dtype=dtype)
        self._skip = np.exp(tagger.skip_weights, dtype=dtype)
        weights = (table.astype(dtype) for table in tagger.feature_weights)
        self._scores = sum(
            table.take(values, axis=1) for table, values in zip(weights, graph.features)
        )
        self._peaks = self._scores.max(axis=0)
        # Each token's unary potential times its incoming skip-edge messages, divided by exp(max score).
        self._local = np.exp(self._scores - self._peaks)
        self._from_left, self._from_right = np.ones((2, *self._scores.shape), dtype)
        self._to_first, self._to_later = np.ones(
            (2, len(self._skip), len(graph.firsts)), dtype
        )
        self.nodes = _normalize(self._local)
        for _ in range(max_sweeps):
            prev_beliefs = self.nodes
            self._sweep()
            self.moving = (
                np.abs(self.nodes - prev_beliefs).max(axis=0) > BELIEF_TOLERANCE
            )
            if not self.moving.any():
                break

    def _sweep(self) -> None:
        graph = self._graph
        # Cavity distributions: each endpoint's belief excluding the message it received over that edge.
        left = (self.nodes / self._from_right)[:, :-1]
        right = (self.nodes / self._from_left)[:, 1:]
        self._chain_ends = left, right = _normalize(left), _normalize(right)
        first = self.nodes.take(graph.firsts, axis=1)
        later = self.nodes.take(graph.laters, axis=1)
        self._skip_ends = first, later = _normalize(first / self._to_first), _normalize(
            later / self._to_later
        )

        self._from_left[:, 1:], self._from_right[:, :-1] = (
            self._chain.T @ left,
            self._chain @ right,
        )
        self._from_left[:, graph.breaks + 1] = self._from_right[:, graph.breaks] = 1
        self._to_later, self._to_first = self._skip.T @ first, self._skip @ later
        hub_log_messages = np.array(
            [
                np.bincount(graph.hub_of_edge, row, len(graph.hubs))
                for row in np.log(self._to_first)
            ]
        )
        for token_indices, log_messages in (
            (graph.hubs, hub_log_messages),
            (graph.laters, np.log(self._to_later)),
        ):
            scores = self._scores.take(token_indices, axis=1) + log_messages
            self._peaks[token_indices] = scores.max(axis=0)
            self._local[:, token_indices] = np.exp(scores - self._peaks[token_indices])
        self.nodes = _normalize(self._local * self._from_left * self._from_right)

    def expectations(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the Bethe log partition estimate and the expected label-pair counts for chain and skip edges."""
        log_partition = (
            np.log((self._local * self._from_left * self._from_right).sum(axis=0))
            + self._peaks
        ).sum()
        chain_ends = [
            np.delete(end, self._graph.breaks, axis=1) for end in self._chain_ends
        ]
        pair_counts = []
        for potential, (src, dst) in (
            (self._chain, chain_ends),
            (self._skip, self._skip_ends),
        ):
            normalizers = (src * (potential @ dst)).sum(axis=0)
            log_partition -= np.log(normalizers).sum()
            pair_counts.append(potential * ((src / normalizers) @ dst.T))
        return log_partition, *pair_counts


def fit_tagger(examples: Sequence[Example]) -> Tagger:
    """Fit a tagger to annotated texts by maximising the L2-regularised likelihood, approximated with loopy BP."""
    tokens = Tokens([text for text, _ in examples])
    kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
    labels = np.zeros(len(tokens.text), int)
    for text_idx, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            labels[tokens.overlapping(text_idx, start, end)] = kinds.index(kind) + 1
    vocabulary = _select_cue_words(tokens, labels)

    graph = FactorGraph(tokens, vocabulary)
    n_labels = len(kinds) + 1
    sizes = [*feature_cardinalities(vocabulary), n_labels, n_labels]

    def build_tagger(weights: np.ndarray) -> Tagger:
        *features, chain, skip = np.split(
            weights.reshape(n_labels, -1), np.cumsum(sizes)[:-1], axis=1
        )
        return Tagger(kinds, vocabulary, features, chain, skip)

    def count_features(marginals: np.ndarray, *pair_counts: np.ndarray) -> np.ndarray:
        counts = (
            [np.bincount(values, row, size) for row in marginals]
            for values, size in zip(graph.features, sizes)
        )
        return np.hstack([*counts, *pair_counts]).ravel()

    one_hot = np.eye(n_labels)[:, labels]
    chain_sources = np.flatnonzero(np.diff(tokens.text) == 0)
    edges = (chain_sources, chain_sources + 1), (graph.firsts, graph.laters)
    observed = count_features(
        one_hot, *(one_hot[:, src] @ one_hot[:, dst].T for src, dst in edges)
    )
    # Preconditioning: smaller steps for frequent features speed up convergence without changing the optimum.
    scale = np.tile(1 + observed.reshape(n_labels, -1).sum(axis=0), n_labels) ** -0.25
    # Skip edges only score label disagreement. Rewarding agreement would tag any frequently repeated word as a name.
    np.fill_diagonal(build_tagger(scale).skip_weights, 0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scale * params
        beliefs = BeliefPropagation(build_tagger(weights), graph)
        log_partition, *pair_counts = beliefs.expectations()
        gradient = (
            count_features(beliefs.nodes, *pair_counts)
            - observed
            + REGULARIZATION_STRENGTH * weights
        )
        return (
            log_partition
            - weights @ observed
            + REGULARIZATION_STRENGTH / 2 * weights @ weights,
            scale * gradient,
        )

    return build_tagger(scale * minimize(objective, len(observed), LOSS_TOLERANCE))


def _select_cue_words(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """Return the sorted hashes of words that predict PII. Other words would only overfit chance co-occurrences."""
    is_near_pii = labels + np.roll(labels, -1) + np.roll(labels, -2) > 0
    word_hashes, word_ids, n_occurrences = np.unique(
        tokens.hashes, return_inverse=True, return_counts=True
    )
    n_texts = np.bincount(
        np.unique([word_ids[is_near_pii], tokens.text[is_near_pii]], axis=1)[0],
        minlength=len(word_hashes),
    )
    return word_hashes[
        (n_texts >= MIN_TEXTS_PER_CUE) & (n_texts >= MIN_CUE_SHARE * n_occurrences)
    ]


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)
