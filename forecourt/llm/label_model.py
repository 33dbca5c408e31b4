"""A generative label model that combines the votes of noisy labelling functions (LFs) into a label probability.

Given the latent label, each LF depends on at most one other, so LFs that fire for the same reason are not
double-counted. The dependency forest (Chow and Liu, 1968) and the firing rates are estimated jointly by expectation
maximisation. Fitting only requires the count of each vote pattern.
"""

from dataclasses import dataclass, replace

import numpy as np

ITERATIONS = 50
# Pseudocount used to smooth the probability tables, so that no vote pattern has zero probability.
SMOOTHING = 0.5
# Class prior to fall back on when the votes are uninformative.
DEFAULT_CLASS_PRIOR = np.array([0.9, 0.1])
# LFs whose correlation given the label is below this threshold are treated as independent.
MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, a, j, b]`` is the probability that LF ``i`` votes ``a`` and ``j`` votes ``b`` given label ``y``."""

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary ``votes``."""
        lf_indices = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        joint_probs = self.joint[:, lf_indices, votes, self.parents, parent_votes]
        parent_probs = np.where(
            self.parents == lf_indices,
            1,
            self.joint[:, self.parents, parent_votes, self.parents, parent_votes],
        )
        log_negative, log_positive = (
            np.log(joint_probs / parent_probs).sum(axis=2) + np.log(self.prior)[:, None]
        )
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))

    def firing_rates(self) -> np.ndarray:
        """Return each LF's probability of firing given label 0 and given label 1."""
        return np.einsum("yii->yi", self.joint[:, :, 1, :, 1])

    def accuracies(self) -> np.ndarray:
        """Return each LF's precision: the probability that it is correct when it fires."""
        firing_probs = self.prior[:, None] * self.firing_rates()
        return firing_probs[1] / firing_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditioned on the label."""
        rates = self.firing_rates()
        covariance = np.tensordot(
            self.prior,
            self.joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None],
            1,
        )
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )


def _max_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning tree with weak edges pruned. A root is its own parent."""
    parents = np.arange(len(weights))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if cut_weights.max() >= MIN_CORRELATION else child
        ), True
    return parents


def _run_m_step(
    votes: np.ndarray, counts: np.ndarray, positive_probs: np.ndarray
) -> LabelModel:
    num_lfs = votes.shape[1]
    weights = np.array([1 - positive_probs, positive_probs]) * counts
    one_hot = np.eye(2)[votes].reshape(len(votes), 2 * num_lfs)
    # Pseudocounts assume independent votes at each LF's marginal rate, so an LF that never fires is uninformative.
    marginals = (counts @ one_hot + SMOOTHING) / (counts.sum() + 2 * SMOOTHING)
    prior_joint = np.where(
        np.kron(np.eye(num_lfs), np.ones((2, 2))),
        np.diag(marginals),
        np.outer(marginals, marginals),
    )
    totals = weights.sum(axis=1) + SMOOTHING
    joint = (
        np.array([one_hot.T * w @ one_hot + SMOOTHING * prior_joint for w in weights])
        / totals[:, None, None]
    )

    prior = (weights.sum(axis=1) + DEFAULT_CLASS_PRIOR) / (counts.sum() + 1)
    model = LabelModel(
        prior, joint.reshape(2, num_lfs, 2, num_lfs, 2), np.arange(num_lfs)
    )
    return replace(model, parents=_max_spanning_forest(np.abs(model.correlations())))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, label_probs: np.ndarray
) -> LabelModel:
    """Fit the model to binary ``votes`` patterns weighted by ``counts``, using ``label_probs`` as the initial estimate.

    ``labels`` holds each pattern's known label, or -1 if it is unlabelled. Labelled rows anchor the meaning of the
    label: the total weight of the unlabelled rows is capped at that of the labelled rows, provided the known labels
    include both classes.
    """
    is_labelled = labels >= 0
    counts = counts.astype(float)
    if len(set(labels[is_labelled])) == 2 and not is_labelled.all():
        counts[~is_labelled] *= min(
            counts[is_labelled].sum() / counts[~is_labelled].sum(), 1
        )
    for _ in range(ITERATIONS):
        model = _run_m_step(votes, counts, np.where(is_labelled, labels, label_probs))
        label_probs = model.posterior(votes)
    return model
