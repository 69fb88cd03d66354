"""A generative label model (Ratner et al., "Data Programming", 2016), fitted from counts of vote patterns.

The true class is latent. Conditional on it, each noisy labelling function (LF) depends on at most one other, along the
tree that explains most of their correlation (Chow and Liu, 1968). This avoids double-counting redundant LFs.
"""

from typing import NamedTuple

import numpy as np

UNLABELLED = -1
MAX_EM_ITERATIONS = 200
TOLERANCE = 1e-7


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    ``firing[class, lf, parent_vote]`` is the probability that an LF fires. The root is its own parent. ``accuracies``
    holds the probability of class 1 given that an LF fires, and ``correlations`` holds the pairwise within-class
    correlations between LFs.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes."""
        firing_probs = self.firing[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return logistic(
            toxic_loglik - clean_loglik + np.log(self.prior / (1 - self.prior))
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns, weighted by ``counts``.

    A label of 0 or 1 fixes a row's class, and the model is initialized from these labelled rows. If there are none,
    initialization assumes that more votes indicate class 1.
    """
    is_labelled = labels != UNLABELLED
    posterior = np.where(is_labelled, labels, 1 - 0.98 * 0.5 ** votes.sum(axis=1))
    model = _run_m_step(
        votes, counts * is_labelled if is_labelled.any() else counts, posterior
    )
    for _ in range(MAX_EM_ITERATIONS):
        prev_posterior = posterior
        posterior = np.where(is_labelled, labels, model.posterior(votes))
        model = _run_m_step(votes, counts, posterior)
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            break
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _run_m_step(
    votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray
) -> LabelModel:
    """Compute maximum-likelihood estimates, smoothed toward each LF's overall rate with a one-document pseudocount."""
    weights = counts * np.array([1 - posterior, posterior])
    states = np.stack((~votes, votes), axis=2).astype(np.float64)
    joint = np.einsum("yn,nia,njb->yijab", weights, states, states, optimize=True)
    parents = _maximum_spanning_tree(_mutual_information(joint))

    parent_states = np.eye(2)[_parent_votes(votes, parents)]
    overall_rates = ((counts @ votes + 0.5) / (counts.sum() + 1))[:, None]
    firing_counts = np.einsum("yn,ni,nip->yip", weights, states[:, :, 1], parent_states)
    firing_probs = (firing_counts + overall_rates) / (
        np.einsum("yn,nip->yip", weights, parent_states) + 1
    )
    prior = (weights[1].sum() + 0.1) / (counts.sum() + 1)
    accuracies = (weights[1] @ votes + prior) / (counts @ votes + 1)
    return LabelModel(prior, parents, firing_probs, accuracies, _correlations(joint))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents != np.arange(len(parents)))).astype(np.intp)


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    """Compute the class-conditional mutual information of each LF pair, multiplied by the number of documents."""
    joint = joint + 1e-12
    row_sums = joint.sum(axis=4, keepdims=True)
    col_sums = joint.sum(axis=3, keepdims=True)
    return (
        joint
        * np.log(joint * joint.sum(axis=(3, 4), keepdims=True) / (row_sums * col_sums))
    ).sum(axis=(0, 3, 4))


def _correlations(joint: np.ndarray) -> np.ndarray:
    determinants = (
        joint[..., 0, 0] * joint[..., 1, 1] - joint[..., 0, 1] * joint[..., 1, 0]
    )
    covariance = (determinants / (joint.sum(axis=(3, 4)) + 1e-12)).sum(axis=0)
    stddev = np.sqrt(np.diag(covariance)) + 1e-12
    return covariance / np.outer(stddev, stddev)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree, using Prim's algorithm starting from LF 0."""
    parents = np.zeros(len(weights), np.intp)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
