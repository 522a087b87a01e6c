"""A generative label model fitted by expectation-maximisation (Dawid and Skene, 1979; Ratner et al., 2016).

Each voter is a labelling function that either fires, voting for its fixed label (0 or 1), or abstains. The model
estimates each voter's firing probability given the true label. With correlations enabled, that probability is also
conditioned on a parent voter from a Chow-Liu tree (Chow and Liu, 1968), so redundant rules are not double-counted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from starmart.llm.core.optimize import sigmoid

# Prior firing probabilities for texts whose label matches or differs from the voter's. The prior's weight
# scales with the corpus size, so the labels keep their meaning even if the corpus contains only one class.
PRIOR_IF_RIGHT, PRIOR_IF_WRONG = 0.5, 0.02
PRIOR_SHARE, PRIOR_TEXTS = 0.002, 2

TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters. `fire_rates` is indexed by `[label, voter, parent_fired]`; a root voter is its own parent."""

    voters: Mapping[str, int]
    parents: np.ndarray
    positive_share: float
    fire_rates: np.ndarray
    accuracies: Mapping[str, float]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates = self.fire_rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_lik_neg, log_lik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            np.log(self.positive_share / (1 - self.positive_share))
            + log_lik_pos
            - log_lik_neg
        )

    def dependencies(self) -> dict[str, str]:
        """Return a mapping from each dependent voter to its parent."""
        names = list(self.voters)
        return {
            name: names[parent]
            for name, parent in zip(names, self.parents)
            if names[parent] != name
        }


def fit_label_model(
    voters: Mapping[str, int],
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    correlated: bool,
) -> LabelModel:
    """Fit the model to distinct vote patterns, given each one's text count and true label (NaN if unknown)."""
    polarities = 2 * np.array(list(voters.values())) - 1
    posteriors = np.where(
        np.isnan(known_labels), sigmoid(2.0 * votes @ polarities), known_labels
    )
    parents = (
        _fit_chow_liu_tree(votes, counts, posteriors)
        if correlated
        else np.arange(len(voters))
    )
    while True:
        model = _run_m_step(voters, parents, votes, counts, posteriors)
        posteriors, previous = (
            np.where(np.isnan(known_labels), model.posterior(votes), known_labels),
            posteriors,
        )
        if counts @ np.abs(posteriors - previous) <= TOLERANCE * counts.sum():
            return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents != np.arange(len(parents)))).astype(int)


def _run_m_step(
    voters: Mapping[str, int],
    parents: np.ndarray,
    votes: np.ndarray,
    counts: np.ndarray,
    posteriors: np.ndarray,
) -> LabelModel:
    voter_labels = np.array(list(voters.values()))
    prior_weight = PRIOR_TEXTS + PRIOR_SHARE * counts.sum()
    class_counts = counts * np.array([1 - posteriors, posteriors])
    parent_states = _parent_votes(votes, parents)[:, :, None] == np.arange(2)
    prior_rates = np.where(
        voter_labels == np.arange(2)[:, None], PRIOR_IF_RIGHT, PRIOR_IF_WRONG
    )
    fire_counts = (
        np.tensordot(class_counts, parent_states & votes[:, :, None], 1)
        + prior_weight * prior_rates[:, :, None]
    )
    fire_rates = fire_counts / (
        np.tensordot(class_counts, parent_states, 1) + prior_weight
    )
    accuracies = fire_counts.sum(axis=2)[
        voter_labels, np.arange(len(voters))
    ] / fire_counts.sum(axis=(0, 2))
    positive_share = (class_counts[1].sum() + prior_weight) / (
        counts.sum() + 2 * prior_weight
    )
    return LabelModel(
        voters,
        parents,
        positive_share,
        fire_rates,
        dict(zip(voters, accuracies.tolist())),
    )


def _fit_chow_liu_tree(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    """Return each voter's parent in the spanning tree that maximises mutual information conditioned on the label."""
    n_voters = votes.shape[1]
    states = np.hstack([~votes, votes]).astype(float)
    mutual_info = np.zeros((n_voters, n_voters))
    for class_counts in (counts * (1 - posteriors), counts * posteriors):
        joint = (states.T * class_counts) @ states + 0.25
        marginal = class_counts @ states + 0.5
        terms = joint * np.log(
            joint * (class_counts.sum() + 1) / np.outer(marginal, marginal)
        )
        mutual_info += terms.reshape(2, n_voters, 2, n_voters).sum(axis=(0, 2))
    parents = np.arange(n_voters)
    in_tree = np.arange(n_voters) == 0
    while not in_tree.all():
        parent, child = divmod(
            np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf).argmax(),
            n_voters,
        )
        parents[child], in_tree[child] = parent, True
    return parents
