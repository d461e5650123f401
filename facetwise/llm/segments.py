"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, ISMB 1999)."""

from typing import NamedTuple

import numpy as np


class _Segment(NamedTuple):
    start: int
    stop: int
    # Cumulative score just before the segment and at its end.
    low: float
    high: float
    # Index of the nearest preceding segment with a smaller ``low``, or -1 if there is none.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, stop, sum)`` for each maximal scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring ones to its left and right.
    Segments start and end on a positive score, so only those positions are visited.
    """
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.cumsum(scores)[positive_indices]
    segments: list[_Segment] = []
    for pos, low, high in zip(
        positive_indices.tolist(),
        (prefix_sums - scores[positive_indices]).tolist(),
        prefix_sums.tolist(),
    ):
        start, lower_idx = pos, len(segments) - 1
        while True:
            while lower_idx >= 0 and segments[lower_idx].low >= low:
                lower_idx = segments[lower_idx].lower
            if lower_idx < 0 or segments[lower_idx].high >= high:
                break
            merged = segments[lower_idx]
            del segments[lower_idx:]
            start = merged.start
            low = merged.low
            lower_idx = merged.lower
        segments.append(_Segment(start, pos + 1, low, high, lower_idx))
    return [
        (segment.start, segment.stop, segment.high - segment.low)
        for segment in segments
    ]
