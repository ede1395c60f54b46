"""Maximal-scoring segments of a score sequence and their statistical significance.

Uses the algorithm of Ruzzo and Tompa (1999) and the statistics of Karlin and Altschul (1990).
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_RATE = 20.0


class Segment(NamedTuple):
    """A range [`start`, `end`) over which the cumulative score rises from `low` to `high`."""

    start: int
    end: int
    low: float
    high: float

    @property
    def score(self) -> float:
        return self.high - self.low


def find_maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Find all maximal segments of a sequence in linear time, given its positive scores in order.

    A new segment is merged with the nearest earlier one that has a smaller `low`, and all segments
    in between, if it also has a greater `high`. Each segment stores a back-pointer to that nearest
    lower segment, so no search is repeated.
    """
    segments: list[Segment] = []
    nearest_lower: list[int] = []
    for segment in positive_segments:
        candidate = len(segments) - 1
        while candidate >= 0:
            previous = segments[candidate]
            if previous.low < segment.low and previous.high >= segment.high:
                break
            next_candidate = nearest_lower[candidate]
            if previous.low < segment.low:
                segment = Segment(
                    previous.start, segment.end, previous.low, segment.high
                )
                del segments[candidate:], nearest_lower[candidate:]
            candidate = next_candidate
        segments.append(segment)
        nearest_lower.append(candidate)
    return segments


@dataclass(frozen=True)
class ChanceModel:
    """Karlin-Altschul null model for segment scores.

    Among n random scores, about `density` * n * exp(-`rate` * s) segments reach a score of s.
    """

    rate: float
    density: float

    @classmethod
    def fit(cls, scores: np.ndarray, probs: np.ndarray, cost: float) -> "ChanceModel":
        """Fit the model to `scores` that occur with probabilities `probs`, and -`cost` otherwise.

        The rate is the positive root of E[exp(rate * score)] = 1. If the expected score is not
        negative, the rate tends to 0 and no segment is significant.
        """
        low, high = 0.0, MAX_RATE
        while high - low > 1e-9:
            rate = (low + high) / 2
            mean = probs @ np.exp(rate * scores) + (1 - probs.sum()) * math.exp(
                -rate * cost
            )
            low, high = (rate, high) if mean < 1 else (low, rate)
        return cls(low, float(probs @ (np.exp(low * scores) * (scores > 0))))

    def log_e_value(self, score: float, length: int) -> float:
        """Return the log expected number of segments reaching `score` in `length` positions."""
        return math.log1p(self.density * length) - self.rate * score


def combined_surprisal(log_e_values: Sequence[float]) -> float:
    """Return the negative log probability of a sequence's segments, or 0 if there are none.

    The top score follows a Gumbel distribution. The number of segments scoring at least as high as
    the r-th best is Poisson, and reaches r with probability at most E^r / r!. The result is the
    largest surprisal among these tests.
    """
    sorted_log_e = sorted(log_e_values)
    surprisals = [
        math.lgamma(r + 1) - r * log_e for r, log_e in enumerate(sorted_log_e, 1)
    ]
    if sorted_log_e and (best_p_value := -math.expm1(-math.exp(sorted_log_e[0]))):
        surprisals.append(-math.log(best_p_value))
    return max([0.0, *surprisals])
