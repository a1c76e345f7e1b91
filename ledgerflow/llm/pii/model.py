"""Train a span classifier from labeler votes using data programming (Ratner et al., 2016)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from ledgerflow.llm.pii.candidates import KINDS
from ledgerflow.llm.pii.labelers import LABELERS, FEATURE_EXTRACTORS, Evidence
from ledgerflow.llm.training import fit_logistic, sigmoid

# Prior for each labeler: 85% accuracy over 20 pseudo-observations.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20

# Clip reliabilities so that every labeler is better than chance but can still be outvoted.
_RELIABILITY_RANGE = (0.6, 0.98)

_EM_STEPS = 100_000
_EM_TOLERANCE = 1e-9
_RIDGE = 0.05


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities and a logistic regression over a span's evidence."""

    reliabilities: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(cls, evidence_counts: Mapping[Evidence, int]) -> "SpanClassifier":
        """Fit on aggregated evidence counts, deriving soft labels from the weighted vote."""
        evidence = sorted(evidence_counts)
        votes = _build_vote_matrix(evidence)
        counts = np.array([evidence_counts[item] for item in evidence], float)
        reliabilities = estimate_reliabilities(votes, counts)
        soft_labels = sigmoid(_weighted_vote(votes, reliabilities))
        # Log-scale the weights so that common kinds of span do not dominate rare ones.
        sample_weights = 1 + np.log(counts)
        features = _build_feature_matrix(evidence, reliabilities)
        return cls(
            reliabilities, fit_logistic(features, soft_labels, sample_weights, _RIDGE)
        )

    def probabilities(self, evidence: Sequence[Evidence]) -> np.ndarray:
        """Predict the probability that each candidate is PII."""
        return sigmoid(
            _build_feature_matrix(evidence, self.reliabilities) @ self.coefficients
        )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation."""
    # A single vote says nothing about reliability, so including it would only slow convergence.
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        posterior = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        updated = np.clip(
            (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / total_votes,
            *_RELIABILITY_RANGE,
        )
        if np.abs(updated - reliabilities).max() < _EM_TOLERANCE:
            return updated
        reliabilities = updated
    raise ArithmeticError(f"The reliabilities did not converge in {_EM_STEPS} steps")


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _build_vote_matrix(evidence: Sequence[Evidence]) -> np.ndarray:
    return np.array([item.votes for item in evidence], float).reshape(-1, len(LABELERS))


def _weighted_vote(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Combine each span's votes into log odds, weighted by labeler reliability.

    Labelers that mostly conflict where they overlap lower each other's estimated reliability, even
    if they are accurate elsewhere. To keep this from flipping the result on other spans, the weight
    of each negative vote and the total for any positive majority are floored at the prior log odds.
    """
    learned_log_odds = _log_odds(reliabilities)
    prior_log_odds = _log_odds(_PRIOR_RELIABILITY)
    vote_scores = (votes > 0) @ learned_log_odds - (votes < 0) @ np.maximum(
        learned_log_odds, prior_log_odds
    )
    return np.where(
        votes.sum(axis=1) > 0, np.maximum(vote_scores, prior_log_odds), vote_scores
    )


def _build_feature_matrix(
    evidence: Sequence[Evidence], reliabilities: np.ndarray
) -> np.ndarray:
    """Stack the weighted vote, positive and negative vote flags, one-hot kind and span features."""
    votes = _build_vote_matrix(evidence)
    indicators = [
        [*(item.kind == kind for kind in KINDS), *item.traits] for item in evidence
    ]
    indicators = np.array(indicators, float).reshape(
        -1, len(KINDS) + len(FEATURE_EXTRACTORS)
    )
    vote_scores = _weighted_vote(votes, reliabilities)
    return np.column_stack(
        (vote_scores, (votes > 0).any(axis=1), (votes < 0).any(axis=1), indicators)
    )
