"""A linear-chain conditional random field (CRF) that labels document lines good or bad (Lafferty et al., ICML 2001).

The score of a label sequence is the sum of the *emission scores* of the lines labelled good, plus the *transition
weight* for each pair of adjacent lines with the same label. A line's emission score is linear in its own features and
those of the previous and next lines. Sequences are batched: their lines are concatenated, and ``lengths`` gives the
number of lines in each.
"""

from __future__ import annotations

import string
from collections import Counter, deque
from collections.abc import Callable
from dataclasses import dataclass
from math import log1p

import numpy as np

_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&<>=_~^{}",
    b"|/",
)
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»…。')
NUM_FEATURES = len(_CHARACTER_CLASSES) + 8

_L2_PENALTY = 1e-4
_LBFGS_HISTORY_SIZE = 20
_CONVERGENCE_TOLERANCE = 1e-7


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature vector and character length of each non-blank line."""
    lines = [line.strip() for line in text.encode().split(b"\n") if line.strip()]
    line_counts, rows = Counter(lines), []
    for line in lines:
        words = line.split()
        bigrams = set(zip(words, words[1:]))
        rows.append(
            (
                *(
                    1 - len(line.translate(None, char_class)) / len(line)
                    for char_class in _CHARACTER_CLASSES
                ),
                log1p(len(words)),
                log1p(len(line) / len(words)),
                1 - len(set(words)) / len(words),
                1 - (len(bigrams) + 1) / len(words),
                1 - 1 / line_counts[line],
                1 / len(words),
                line.endswith(_SENTENCE_ENDS),
                line[:1].islower(),
            )
        )
    return np.array(rows, np.float32).reshape(-1, NUM_FEATURES), np.array(
        [len(line.decode()) for line in lines]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _propagate_log_odds(
    emissions: np.ndarray,
    transition: float,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return each line's log-odds of being good, given the lines from its sequence's start up to that line."""
    log_odds = emissions.copy()
    order = np.argsort(-lengths)
    starts = starts[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=0))
    )
    for offset, num_active in enumerate(active_counts.tolist(), 1):
        indices = starts[:num_active] + step * offset
        previous = log_odds[indices - step]
        log_odds[indices] += np.logaddexp(previous + transition, 0) - np.logaddexp(
            previous, transition
        )
    return log_odds


def _has_next(lengths: np.ndarray) -> np.ndarray:
    mask = np.ones(lengths.sum(), bool)
    mask[np.cumsum(lengths)[lengths > 0] - 1] = False
    return mask


def forward_backward(
    emissions: np.ndarray, transition: float, lengths: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return P(good) per line, the expected number of matching adjacent labels, and the log partition function."""
    ends = np.cumsum(lengths)
    has_next = _has_next(lengths)
    forward = _propagate_log_odds(emissions, transition, ends - lengths, lengths, 1)
    backward = _propagate_log_odds(emissions, transition, ends - 1, lengths, -1)
    left = forward[has_next]
    right = backward[np.roll(has_next, 1)]
    match_probs = _sigmoid(
        transition + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    log_partition = np.logaddexp(forward, transition * has_next).sum()
    return _sigmoid(forward + backward - emissions), match_probs.sum(), log_partition


def _evidence(
    parameters: np.ndarray, features: np.ndarray, has_next: np.ndarray
) -> np.ndarray:
    """Compute the emission score of each line.

    ``parameters`` holds the transition weight, the bias, and the weights with which a line's features contribute to
    its own score, the next line's and the previous line's.
    """
    current, to_next, to_previous = (
        parameters[2:].reshape(3, -1).astype(np.float32) @ features.T
    )
    return (
        parameters[1]
        + current
        + np.roll(to_next * has_next, 1)
        + np.roll(to_previous, -1) * has_next
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search.

    Stops only when the predicted decrease is within the tolerance. Termination is guaranteed because every step
    lowers the objective by at least a fixed amount.
    """
    (value, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (predicted_decrease := -gradient @ direction) > _CONVERGENCE_TOLERANCE:
            trial = objective(point + direction)
            if trial[0] <= value - 1e-4 * predicted_decrease:
                break
            direction /= 2
        else:
            return point
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial


@dataclass(frozen=True)
class LineCrf:
    """A fitted CRF, with the means and standard deviations (``spreads``) used to standardize features."""

    parameters: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> LineCrf:
        """Maximize the L2-regularized conditional likelihood of ``labels``. Empty input gives all-zero weights."""
        initial_parameters = np.zeros(2 + 3 * NUM_FEATURES)
        if not len(labels):
            return cls(
                initial_parameters, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES)
            )
        means = features.mean(axis=0)
        stds = np.maximum(features.std(axis=0), 0.01)
        features, has_next = (features - means) / stds, _has_next(lengths)
        observed_matches = np.sum((labels == np.roll(labels, -1)) & has_next)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = _evidence(parameters, features, has_next)
            marginals, expected_matches, log_partition = forward_backward(
                emissions, parameters[0], lengths
            )
            errors = marginals - labels
            score_grads = np.array(
                [errors, np.roll(errors, -1) * has_next, np.roll(errors * has_next, 1)],
                np.float32,
            )
            loss = log_partition - emissions @ labels - parameters[0] * observed_matches
            gradient = np.concatenate(
                [
                    [expected_matches - observed_matches, errors.sum()],
                    (score_grads @ features).ravel(),
                ]
            )
            l2_grad = _L2_PENALTY * parameters
            return (
                loss / len(labels) + l2_grad @ parameters / 2,
                gradient / len(labels) + l2_grad,
            )

        return cls(_minimize(objective, initial_parameters), means, stds)

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        emissions = _evidence(
            self.parameters, (features - self.means) / self.spreads, _has_next(lengths)
        )
        return forward_backward(emissions, self.parameters[0], lengths)[0]
