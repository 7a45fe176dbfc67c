"""A generative label model that combines noisy labelling function votes into the probability that a row is positive.

Given the latent label, each labelling function fires with a probability that also depends on one other function.
These dependencies form the tree that maximises conditional mutual information (Chow and Liu, 1968), so correlated
functions are not double-counted. The tree and probabilities are fitted jointly by expectation maximisation.
Fitting only needs the frequency of each vote combination, which Spark aggregates over the whole corpus.
"""

from dataclasses import dataclass

import numpy as np

from tenantframe.llm.training import sigmoid

_ITERATIONS = 30
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class LabelModel:
    """A label model over binary vote matrices with one column per labelling function, where 0 means abstain."""

    says: np.ndarray
    """The polarity of each labelling function: the label it votes for when it fires."""
    joint: np.ndarray
    """``joint[y, i, a, j, b]``: the probability of label y with function i in state a and function j in state b."""
    parents: np.ndarray
    """The parent of each labelling function in the dependency tree; the root is its own parent."""

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to vote combinations, given their ``counts`` and ``labels`` (NaN if unlabelled).

        Labels are optional. Labelled rows keep their label, and their total weight is at least that of the
        unlabelled rows.
        """
        is_labelled = ~np.isnan(labels)
        weights = counts * np.where(
            is_labelled,
            max(1, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)),
            1,
        )
        positive_probs = sigmoid(2.0 * votes @ (2 * polarities - 1) - 2)
        for _ in range(_ITERATIONS):
            joint = _joint_probabilities(
                votes, weights, np.where(is_labelled, labels, positive_probs)
            )
            model = cls(
                polarities, joint, _maximum_spanning_tree(_mutual_information(joint))
            )
            positive_probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        function_ids = np.arange(len(self.says))
        marginals = _marginal_probabilities(self.joint)
        prior = marginals[:, 0].sum(axis=1)
        pair_probs = self.joint[
            :, function_ids, votes, self.parents, votes[:, self.parents]
        ]
        parent_probs = np.where(
            self.parents == function_ids,
            prior[:, None, None],
            marginals[:, self.parents, votes[:, self.parents]],
        )
        log_joint = (
            np.log(pair_probs / parent_probs).sum(axis=2) + np.log(prior)[:, None]
        )
        return sigmoid(log_joint[1] - log_joint[0])

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function when it does not abstain."""
        fire_probs = _marginal_probabilities(self.joint)[:, :, 1]
        return fire_probs[self.says, np.arange(len(self.says))] / fire_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between labelling functions, controlling for the label."""
        marginals = _marginal_probabilities(self.joint)
        independent_probs = np.einsum(
            "yi,yj->ij", marginals[:, :, 1], marginals[:, :, 1] / marginals.sum(axis=2)
        )
        covariance = self.joint[:, :, 1, :, 1].sum(axis=0) - independent_probs
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )


def _joint_probabilities(
    votes: np.ndarray, weights: np.ndarray, positive_probs: np.ndarray
) -> np.ndarray:
    num_functions = votes.shape[1]
    one_hot = np.stack([1.0 - votes, votes], axis=2).reshape(
        len(votes), 2 * num_functions
    )
    counts = np.stack(
        [
            (one_hot.T * weights * class_probs) @ one_hot
            for class_probs in (1 - positive_probs, positive_probs)
        ]
    )
    # Smooth with pseudo-counts of independent, uniformly random votes so that no combination has zero probability.
    uniform_counts = 1 + np.kron(np.eye(num_functions), [[1, -1], [-1, 1]])
    joint = (counts + _PSEUDO_COUNT * uniform_counts).reshape(
        2, num_functions, 2, num_functions, 2
    )
    return joint / joint[:, 0, :, 0].sum()


def _marginal_probabilities(joint: np.ndarray) -> np.ndarray:
    """Return the probability of each label and vote state, per labelling function."""
    return joint[:, :, :, 0].sum(axis=3)


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    marginals = _marginal_probabilities(joint)
    independent_probs = np.einsum(
        "yia,yjb->yiajb", marginals, marginals / marginals.sum(axis=2, keepdims=True)
    )
    return (joint * np.log(np.maximum(joint, 1e-300) / independent_probs)).sum(
        axis=(0, 2, 4)
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        candidate_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
