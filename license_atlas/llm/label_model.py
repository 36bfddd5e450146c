"""A generative model of labeling function (LF) votes, given a mostly unobserved class.

Each LF depends on the class and on one other LF (Friedman, Geiger and Goldszmidt, "Bayesian
network classifiers", 1997), so correlated LFs are not double-counted. The conditional probability
tables and the dependency tree are fitted by expectation maximization, as in data programming
(Ratner et al., 2016). Fitting only needs the frequency of each vote pattern in the corpus.
"""

from dataclasses import dataclass

import numpy as np

# Prior vote probabilities of an LF, for a negative document and for a positive one. The prior also
# breaks the symmetry between the classes when there is no labeled data.
_PRIOR_VOTE_PROBS = np.array([[0.97, 0.025, 0.005], [0.6, 0.15, 0.25]])
_PRIOR_CLASS_PROBS = np.array([0.9, 0.1])
_PRIOR_STRENGTH = 4.0

_MAX_ITERATIONS = 3000
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model of labeling function votes.

    `tables[j, y, u, v]` is the probability that LF j votes v, given class y and parent vote u.
    The root of the tree is its own parent, and its table is the same for every `u`.

    Treating any vote above 0 as positive, `accuracies` holds each LF's expected accuracy, and
    `correlations` holds the pairwise residual correlations after accounting for the class.
    """

    classes: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        lf_indices = np.arange(len(self.parents))
        likelihoods = self.tables[lf_indices, :, votes[:, self.parents], votes]
        log_joint = np.log(likelihoods).sum(axis=1) + np.log(self.classes)
        return np.exp(log_joint[:, 1] - np.logaddexp(*log_joint.T))


def fit_label_model(
    votes: np.ndarray, unlabeled_counts: np.ndarray, labeled_counts: np.ndarray
) -> LabelModel:
    """Fit the model to distinct vote patterns and their unlabeled and labeled document counts.

    `labeled_counts` has one column each for labels 0 and 1. Labeled documents get at least as much
    total weight as unlabeled ones, which keeps the latent class aligned with the labels.
    """
    weighted_labeled_counts = labeled_counts * max(
        unlabeled_counts.sum() / max(labeled_counts.sum(), 1), 1
    )
    positive_probs = 1 - 0.99 * 0.4 ** votes.sum(axis=1, dtype=float)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            unlabeled_counts[:, None]
            * np.column_stack([1 - positive_probs, positive_probs])
            + weighted_labeled_counts
        )
        model = _m_step(votes, expected_counts)
        previous_probs = positive_probs
        positive_probs = model.posterior(votes)
        if abs(positive_probs - previous_probs).max(initial=0) < _TOLERANCE:
            break
    return model


def _m_step(votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
    """Estimate the model from the expected document counts per vote pattern and class."""
    num_lfs = votes.shape[1]
    num_values = _PRIOR_VOTE_PROBS.shape[1]
    one_hot = np.eye(num_values)[votes].reshape(-1, num_lfs * num_values)
    # joint_counts[i, j, y, u, v]: documents of class y where LF i votes u and LF j votes v.
    joint_counts = np.stack(
        [(one_hot.T * class_counts) @ one_hot for class_counts in doc_counts.T]
    )
    joint_counts = joint_counts.reshape(
        2, num_lfs, num_values, num_lfs, num_values
    ).transpose(1, 3, 0, 2, 4)

    parents = _maximum_spanning_tree(_conditional_mutual_information(joint_counts))
    counts = joint_counts[parents, np.arange(num_lfs)]
    counts[0] = counts[0].sum(axis=1, keepdims=True)
    marginals = _normalize_counts(
        counts.sum(axis=2) + _PRIOR_STRENGTH * _PRIOR_VOTE_PROBS
    )
    tables = _normalize_counts(counts + _PRIOR_STRENGTH * marginals[:, :, None])
    class_probs = _normalize_counts(
        doc_counts.sum(axis=0) + _PRIOR_STRENGTH * _PRIOR_CLASS_PROBS
    )

    positive_rates = 1 - marginals[:, :, 0]
    accuracies = (
        class_probs[0] * (1 - positive_rates[:, 0])
        + class_probs[1] * positive_rates[:, 1]
    )
    residuals = [(votes > 0) - positive_rates[:, y] for y in (0, 1)]
    covariance = sum((residuals[y].T * doc_counts[:, y]) @ residuals[y] for y in (0, 1))
    scale = np.sqrt(covariance.diagonal() + _PRIOR_STRENGTH)
    return LabelModel(
        class_probs, parents, tables, accuracies, covariance / np.outer(scale, scale)
    )


def _conditional_mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    """Return each LF pair's mutual information given the class, scaled by the document count."""
    joint_counts = joint_counts + 1e-9
    marginal_i = joint_counts.sum(axis=4, keepdims=True)
    marginal_j = joint_counts.sum(axis=3, keepdims=True)
    independent_counts = marginal_i * marginal_j / marginal_i.sum(axis=3, keepdims=True)
    return (joint_counts * np.log(joint_counts / independent_counts)).sum(
        axis=(2, 3, 4)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
