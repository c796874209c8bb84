"""Aggregate votes from labellers of unknown accuracy using expectation-maximisation (Dawid and Skene, 1979).

Each labeller has its own probability of voting correctly. Abstentions are treated as uninformative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1

# Pseudocounts keep the estimated accuracy above chance and below 1 for labellers that rarely vote.
_PRIOR_RIGHT, _PRIOR_WRONG = 4, 1
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class LabelModel:
    """A label model defined by the ``GOOD`` class prior and each labeller's accuracy."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, vote_patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to distinct vote patterns and their counts, initialising from the majority vote."""
        total_votes = counts @ (vote_patterns != ABSTAIN)
        p_good = (1 + np.sign(vote_patterns.sum(axis=1))) / 2
        for _ in range(_MAX_ITERATIONS):
            correct_votes = (counts * p_good) @ (vote_patterns == GOOD) + (
                counts * (1 - p_good)
            ) @ (vote_patterns == BAD)
            accuracies = (correct_votes + _PRIOR_RIGHT) / (
                total_votes + _PRIOR_RIGHT + _PRIOR_WRONG
            )
            model = cls((counts @ p_good + 1) / (counts.sum() + 2), accuracies)
            prev_p_good = p_good
            p_good = model.posterior(vote_patterns)
            if np.allclose(p_good, prev_p_good, rtol=0, atol=_TOLERANCE):
                break
        return model

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of ``GOOD`` for each vote pattern."""
        return sigmoid(
            _logit(self.good_share) + vote_patterns @ _logit(self.accuracies)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
