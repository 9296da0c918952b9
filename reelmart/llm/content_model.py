"""A conditional random field over a page's DOM tree that classifies nodes as main content or boilerplate.

Each node has one pairwise potential with its parent: 1 if the node is boilerplate, otherwise the exponential of
its summed feature weights. There is one set of weights for boilerplate parents and one for content parents.
Sum-product computes the exact marginals in one upward and one downward pass. Both passes are vectorized over
all nodes at the same depth, across many pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Forest:
    """Trees stored as concatenated parent arrays. All roots share a virtual parent that is fixed as content."""

    def __init__(self, trees: Sequence[Sequence[int]]):
        parents, depths = [], []
        for tree in trees:
            offset = len(parents)
            for parent in tree:
                parents.append(offset + parent if parent >= 0 else -1)
                depths.append(depths[offset + parent] + 1 if parent >= 0 else 0)
        self.parents = np.array(parents, np.int64)
        depths = np.array(depths, np.int64)
        self._levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def pair_marginals(self, log_potentials: np.ndarray) -> np.ndarray:
        """Return the probability that a node is content and its parent is boilerplate (column 0) or content (column 1).

        ``log_potentials`` covers the same two cases. Messages are log ratios of content to boilerplate.
        """
        child_messages = np.zeros(len(self.parents) + 1)
        for level in reversed(self._levels):
            marginalized = np.logaddexp(
                0, log_potentials[level] + child_messages[level, None]
            )
            np.add.at(
                child_messages,
                self.parents[level],
                marginalized[:, 1] - marginalized[:, 0],
            )

        pair_probs = _sigmoid(log_potentials + child_messages[:-1, None])
        content_probs = np.ones(len(child_messages))
        for level in self._levels:
            parent_probs = content_probs[self.parents[level]]
            pair_probs[level] *= np.stack([1 - parent_probs, parent_probs], axis=1)
            content_probs[level] = pair_probs[level].sum(axis=1)
        return pair_probs


@dataclass(frozen=True)
class ContentModel:
    """A trained CRF. Row 0 of the weights is all zeros and is reserved for features unseen in training."""

    rows: dict[str, int]
    weights: np.ndarray

    def marginals(
        self, forest: Forest, features: Sequence[Sequence[str]]
    ) -> np.ndarray:
        """Return the probability that each node contains main content."""
        feature_ids = np.array(
            [self.rows.get(name, 0) for names in features for name in names]
        ).reshape(len(features), -1)
        return forest.pair_marginals(self.weights[feature_ids].sum(axis=1)).sum(axis=1)


def fit(
    forest: Forest,
    features: Sequence[Sequence[str]],
    is_content: Sequence[bool],
    num_steps: int = 150,
    l2_penalty: float = 0.5,
) -> ContentModel:
    """Maximize the L2-regularized log-likelihood with Adam. The gradient is observed minus expected counts."""
    feature_sets: dict[tuple[str, ...], int] = {}
    set_ids = np.array(
        [feature_sets.setdefault(tuple(names), len(feature_sets)) for names in features]
    )
    vocab = {
        name: row
        for row, name in enumerate(
            sorted({name for names in feature_sets for name in names}), start=1
        )
    }
    feature_ids = np.array([[vocab[name] for name in names] for names in feature_sets])

    labels = np.array([*is_content, True])
    observed = labels[:-1, None] * np.stack(
        [~labels[forest.parents], labels[forest.parents]], axis=1
    )
    weights, moment1, moment2 = np.zeros((3, len(vocab) + 1, 2))
    for step in range(1, num_steps + 1):
        errors = observed - forest.pair_marginals(
            weights[feature_ids].sum(axis=1)[set_ids]
        )
        errors_by_set = np.stack(
            [np.bincount(set_ids, column) for column in errors.T], axis=1
        )
        gradient = -l2_penalty * weights
        np.add.at(gradient, feature_ids, errors_by_set[:, None, :])
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        weights += (
            0.3
            * (1 - step / (num_steps + 1))
            * moment1
            / np.sqrt(moment2 * (1 - 0.9**step) + 1e-12)
        )
    return ContentModel(vocab, weights)
