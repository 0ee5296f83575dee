"""A generative model of noisy labeling functions (LFs), fitted from counts of vote patterns.

Given the true label, each LF depends on at most one other, forming a dependency tree. EM learns
the tree (Chow and Liu, 1968) along with the LF accuracies, so highly correlated LFs count as
roughly one vote. See also Ratner et al., "Data Programming" (NeurIPS 2016).
"""

from dataclasses import dataclass

import numpy as np

from postpulse.llm.training import sigmoid

_SMOOTHING = 0.05
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """A label model where ``joint[y, i, j, a, b]`` is P(LF i votes a, LF j votes b | label y).

    ``parents`` holds each LF's parent index in the dependency tree; the root is its own parent.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit to 0/1 vote patterns and their counts, running EM until the likelihood converges.

        ``labels`` holds each row's label, or NaN. Known labels anchor the fit but are optional.
        """
        is_unlabeled = np.isnan(labels)
        prev_log_lik = -np.inf
        posterior = np.where(is_unlabeled, 1 - 0.5 ** votes.sum(axis=1), labels)
        while True:
            model = cls._estimate(votes, counts * np.array([1 - posterior, posterior]))
            logp_neg, logp_pos = model._log_likelihoods(votes)
            posterior = np.where(is_unlabeled, sigmoid(logp_pos - logp_neg), labels)
            logp_labeled = np.where(labels == 1, logp_pos, logp_neg)
            log_lik = counts @ np.where(
                is_unlabeled, np.logaddexp(logp_neg, logp_pos), logp_labeled
            )
            if log_lik - prev_log_lik <= _CONVERGENCE_TOLERANCE * counts.sum():
                return model
            prev_log_lik = log_lik

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        logp_neg, logp_pos = self._log_likelihoods(votes)
        return sigmoid(logp_pos - logp_neg)

    def firing_rates(self) -> np.ndarray:
        """Return each LF's false positive rate (row 0) and true positive rate (row 1)."""
        return np.einsum("yii->yi", self.joint[..., 1, 1])

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditioned on the label."""
        rates = self.firing_rates()
        class_priors = np.array([1 - self.prior, self.prior])
        class_covariances = self.joint[..., 1, 1] - rates[:, None] * rates[..., None]
        covariance = np.tensordot(class_priors, class_covariances, 1)
        std_devs = np.sqrt(covariance.diagonal())
        return covariance / np.outer(std_devs, std_devs)

    @classmethod
    def _estimate(cls, votes: np.ndarray, soft_counts: np.ndarray) -> "LabelModel":
        num_lfs = votes.shape[1]
        one_hot = np.stack([1 - votes, votes], axis=-1).reshape(len(votes), 2 * num_lfs)
        cooccurrences = np.array(
            [(one_hot.T * weights) @ one_hot for weights in soft_counts]
        )
        joint = cooccurrences.reshape(2, num_lfs, 2, num_lfs, 2).transpose(
            0, 1, 3, 2, 4
        )
        # Smooth in proportion to the class priors so that an unseen vote favors neither label.
        class_priors = (soft_counts.sum(axis=1) + _SMOOTHING) / (
            soft_counts.sum() + 2 * _SMOOTHING
        )
        joint = joint + _SMOOTHING * class_priors.reshape(2, 1, 1, 1, 1)
        joint /= joint.sum(axis=(3, 4), keepdims=True)
        marginal_product = joint.sum(axis=3, keepdims=True) * joint.sum(
            axis=4, keepdims=True
        )
        mutual_info = np.einsum(
            "y,yijab->ij", class_priors, joint * np.log(joint / marginal_product)
        )
        return cls(float(class_priors[1]), joint, _build_max_spanning_tree(mutual_info))

    def _log_likelihoods(self, votes: np.ndarray) -> np.ndarray:
        lf_indices = np.arange(len(self.parents))
        parent_joint = self.joint[:, lf_indices, self.parents]
        conditional = parent_joint / parent_joint.sum(axis=2, keepdims=True)
        conditional[:, 0] = parent_joint[:, 0].sum(axis=2, keepdims=True)
        logp_votes = np.log(
            conditional[:, lf_indices, votes, votes[:, self.parents]]
        ).sum(axis=2)
        return logp_votes + np.log([[1 - self.prior], [self.prior]])


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return the parent indices of a maximum spanning tree rooted at LF 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
