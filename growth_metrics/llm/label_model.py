"""A generative label model that turns noisy labelling function (LF) votes into class probabilities.

Given the latent class, each LF's vote depends on at most one other LF. These dependencies form the
tree that maximizes conditional mutual information (Chow and Liu, 1968), so correlated LFs aren't
double-counted. Expectation-maximization (EM) estimates the tree and its conditional probability
tables from vote pattern frequencies, as in data programming (Ratner et al., 2016). Ground-truth
labels are used when available but are not required.

The model is only an approximation, and a large unlabelled corpus can bias the latent class towards
whatever best explains the votes, such as language. Unlabelled rows are therefore down-weighted, as
in Nigam et al. (2000), when they would make the model contradict the ground-truth labels.
"""

from dataclasses import dataclass

import numpy as np

ABSTAIN, POSITIVE, NEGATIVE = range(3)
UNKNOWN = -1

# Pseudo-counts of each vote given the negative and the positive class. This prior assumes an LF
# usually abstains and is otherwise correct. It only matters for LFs with very few votes.
_VOTE_PRIOR = np.array([[1.0, 0.001, 0.1], [1.0, 0.1, 0.001]])
# Candidate caps on the total weight of unlabelled rows, as multiples of the labelled total.
_UNLABELLED_WEIGHTS = (np.inf, 100, 10, 1, 0.1, 0.01)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. An LF without a parent is stored as its own parent.

    ``tables[lf, class, parent vote, vote]`` holds the conditional probabilities, and
    ``joint[class, lf, vote, other lf, other vote]`` holds the underlying expected counts.
    """

    prior: float
    parents: np.ndarray
    tables: np.ndarray
    joint: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        log_likelihood_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            log_odds += log_likelihood_ratios[lf, votes[:, parent], votes[:, lf]]
        return sigmoid(log_odds)

    def accuracies(self) -> np.ndarray:
        """Estimate each LF's accuracy, excluding abstentions; NaN if it always abstains."""
        counts = np.einsum("cjaja->jca", self.joint)
        n_correct = counts[:, 1, POSITIVE] + counts[:, 0, NEGATIVE]
        n_votes = counts[:, :, [POSITIVE, NEGATIVE]].sum(axis=(1, 2))
        return np.divide(
            n_correct, n_votes, out=np.full(len(n_correct), np.nan), where=n_votes > 0
        )

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations of the LFs' signed votes, controlling for the class."""
        sign = np.array([0.0, 1.0, -1.0])
        sums = np.einsum("cjaja,a->cj", self.joint, sign)
        class_sizes = self.joint[:, 0, :, 0, :].sum(axis=(1, 2)).clip(min=1e-12)
        scatter = (
            np.einsum("cjakb,a,b->jk", self.joint, sign, sign)
            - (sums.T / class_sizes) @ sums
        )
        scale = np.sqrt(scatter.diagonal().clip(min=1e-12))
        return scatter / scale / scale[:, None]


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Fit to distinct rows of ``votes`` with their ``counts`` and ``labels`` (0, 1 or ``UNKNOWN``).

    Uses the largest weight for unlabelled rows whose log loss on labelled rows exceeds the best
    candidate's by at most 1 per LF. This tolerance keeps a few labels from outweighing the corpus.
    """
    is_labelled = labels != UNKNOWN
    if is_labelled.all() or len(np.unique(labels[is_labelled])) < 2:
        return _run_em(votes, counts, labels, max_iter)

    def log_loss(model: LabelModel) -> float:
        true_class_probs = np.abs(
            1 - labels[is_labelled] - model.posterior(votes[is_labelled])
        )
        return -np.log(true_class_probs.clip(min=1e-3)) @ counts[is_labelled]

    labelled_ratio = counts[is_labelled].sum() / counts[~is_labelled].sum()
    weights = sorted(
        {min(cap * labelled_ratio, 1.0) for cap in _UNLABELLED_WEIGHTS}, reverse=True
    )
    models = [
        _run_em(votes, counts * np.where(is_labelled, 1, w), labels, max_iter)
        for w in weights
    ]
    loss_threshold = min(map(log_loss, models)) + votes.shape[1]
    return next(model for model in models if log_loss(model) <= loss_threshold)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _run_em(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_iter: int
) -> LabelModel:
    posteriors = sigmoid(
        2.0 * ((votes == POSITIVE).sum(1) - (votes == NEGATIVE).sum(1)) - 3
    )
    for _ in range(max_iter):
        responsibilities = np.where(labels == UNKNOWN, posteriors, labels)
        model = _m_step(
            votes, counts * np.stack([1 - responsibilities, responsibilities])
        )
        prev_posteriors = posteriors
        posteriors = model.posterior(votes)
        if np.abs(posteriors - prev_posteriors) @ counts <= 1e-5 * counts.sum():
            break
    return model


def _m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    n_lfs = votes.shape[1]
    joint = np.zeros((2, 3 * n_lfs, 3 * n_lfs))
    for start in range(0, len(votes), 16_384):
        rows = slice(start, start + 16_384)
        indicators = np.eye(3)[votes[rows]].reshape(-1, 3 * n_lfs)
        joint += (indicators.T * weights[:, None, rows]) @ indicators
    joint = joint.reshape(2, n_lfs, 3, n_lfs, 3)

    marginals = np.einsum("cjaja->jca", joint) + _VOTE_PRIOR
    marginals /= marginals.sum(axis=2, keepdims=True)
    parents = _build_dependency_tree(joint)
    tables = np.repeat(marginals[:, :, None, :], 3, axis=2)
    for lf in np.flatnonzero(parents != np.arange(n_lfs)):
        tables[lf] += joint[:, parents[lf], :, lf, :]
    prior = (weights[1].sum() + 0.1) / (weights.sum() + 1)
    return LabelModel(prior, parents, tables / tables.sum(axis=3, keepdims=True), joint)


def _build_dependency_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of edges above a complexity penalty."""
    counts = joint + 1e-12
    independent_counts = counts.sum(2, keepdims=True) * counts.sum(4, keepdims=True)
    independent_counts /= counts.sum((2, 4), keepdims=True)
    mutual_info = (counts * np.log(counts / independent_counts)).sum(axis=(0, 2, 4))

    n_lfs = len(mutual_info)
    parents = np.arange(n_lfs)
    visited = np.zeros(n_lfs, bool)
    gains = np.full(n_lfs, np.log1p(joint[:, 0, :, 0, :].sum()) + 1)
    for _ in range(n_lfs):
        lf = np.where(visited, -np.inf, gains).argmax()
        visited[lf] = True
        improved = ~visited & (mutual_info[lf] > gains)
        parents[improved], gains[improved] = lf, mutual_info[lf][improved]
    return parents
