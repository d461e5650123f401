"""PII detection and redaction using gradient-boosted trees over candidate spans.

Strict pattern matches are always reported. High-recall generators propose additional candidates (see
:mod:`facetwise.llm.pii_candidates`), and boosted trees score each one from its format and context. Scores
are calibrated on held-out examples, which also determine a threshold for each PII kind. Candidates that meet
the threshold are selected greedily by probability, skipping overlaps. Scoring is a single pass with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from facetwise.functions import ColumnOrName
from facetwise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_python,
)
from facetwise.llm.boosting import Tree, fit_trees, log_odds
from facetwise.llm.pii_candidates import (
    PII_KINDS,
    SECRET,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_strict_spans,
    features,
)
from facetwise.llm.pii_examples import Example
from facetwise.llm.training import Logistic

# Cost of a false negative (missed span) relative to a false positive (unnecessary redaction).
DEFAULT_MISS_COST = 2.0

_SCORING_BATCH_SIZE = 20_000
_CANDIDATE_THRESHOLDS = sorted(
    np.arange(1, 20) / 20, key=lambda threshold: abs(threshold - 0.5)
)
_FINDING_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "certain": pa.bool_(),
    "chance": pa.float64(),
}
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, chance: double>>"

Finding = tuple[Span, bool, float]


@dataclass(frozen=True)
class PiiModel:
    """PII span classifier: boosted trees, a probability calibration and a decision threshold per kind."""

    trees: list[Tree]
    calibration: Logistic
    thresholds: list[float]

    def find(self, text: ColumnOrName) -> Column:
        """Return the PII spans in a text, sorted by ``PII_KINDS`` order and then by start offset.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag (strict
        pattern match) and a probability, ``chance``. Null or empty text yields an empty array.

        Strict matches of different kinds may overlap each other, and a secret may overlap them if it extends
        beyond them. Other overlaps are resolved in favour of the longest secret, because a partially redacted
        secret still leaks, and then by highest probability, longest span, earliest start and kind order.
        """

        def find_batch(texts: pa.Array) -> pa.Array:
            rows = [
                [
                    (PII_KINDS[span.kind], span.start, span.end, *confidence)
                    for span, *confidence in sorted(findings)
                ]
                for findings in self._findings(texts)
            ]
            return pa.array(rows, pa.list_(pa.struct(_FINDING_FIELDS)))

        return map_texts(text, find_batch, _FINDINGS_SCHEMA)

    def redact(self, text: ColumnOrName) -> Column:
        """Replace each PII span with a placeholder such as ``<EMAIL>``. Null text becomes an empty string."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(_redact, to_python(texts), self._findings(texts)), pa.string()
            )

        return map_texts(text, redact_batch, "string")

    def _findings(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings per text. Spans never cross a newline, so only lines matching the prefilter are scanned."""
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        line_counts = line_lists.value_lengths().to_numpy()
        text_indices = lengths_to_segment_ids(line_counts)
        line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)[:-1]
        line_starts -= line_starts[lengths_to_offsets(line_counts)[text_indices]]
        matched_indices = np.flatnonzero(
            pc.match_substring_regex(lines, PREFILTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        )
        lines = to_python(lines.take(matched_indices))

        accepted_by_line = defaultdict(list)
        for line_idx, span, probability in self._accepted(lines):
            accepted_by_line[line_idx].append((span, probability))
        findings_by_text: list[list[Finding]] = [[] for _ in range(len(texts))]
        for line_idx, (line, text_idx, offset) in enumerate(
            zip(
                lines,
                text_indices[matched_indices],
                line_starts[matched_indices].tolist(),
            )
        ):
            for (
                (kind, start, end),
                is_strict,
                probability,
            ) in _resolve_overlapping_spans(line, accepted_by_line[line_idx]):
                findings_by_text[text_idx].append(
                    (Span(kind, start + offset, end + offset), is_strict, probability)
                )
        return findings_by_text

    def _accepted(self, lines: list[str]) -> Iterator[tuple[int, Span, float]]:
        """Yield ``(line index, span, probability)`` for each candidate that meets its kind's threshold."""
        candidates = (
            (line_idx, span)
            for line_idx, line in enumerate(lines)
            for span in find_candidate_spans(line)
        )
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            feature_rows = np.array(
                [features(lines[line_idx], span) for line_idx, span in batch], np.uint8
            )
            probabilities = self.calibration.probabilities(
                log_odds(self.trees, feature_rows)[:, None]
            )
            for (line_idx, span), probability in zip(batch, probabilities.tolist()):
                if probability >= self.thresholds[span.kind]:
                    yield line_idx, span, probability


def train_pii_model(
    examples: Sequence[Example], miss_cost: float = DEFAULT_MISS_COST
) -> PiiModel:
    """Fit the trees on 75% of the examples, and the calibration and thresholds on the held-out 25%.

    A candidate is a positive only if its kind, start and end exactly match a labelled span.
    """
    _, feature_rows, labels = _label_candidates(
        [example for i, example in enumerate(examples) if i % 4]
    )
    trees = fit_trees(feature_rows, labels)

    kinds, feature_rows, labels = _label_candidates(examples[::4])
    margins = log_odds(trees, feature_rows)[:, None]
    calibration = Logistic.fit(margins, labels, prior=0.5, ridge=1.0)
    probabilities = calibration.probabilities(margins)

    def select_threshold(kind_mask: np.ndarray) -> float:
        positives = probabilities[kind_mask & labels]
        negatives = probabilities[kind_mask & ~labels]
        return float(
            min(
                _CANDIDATE_THRESHOLDS,
                key=lambda t: miss_cost * (positives < t).sum()
                + (negatives >= t).sum(),
            )
        )

    return PiiModel(
        trees,
        calibration,
        [select_threshold(kinds == kind) for kind in range(len(PII_KINDS))],
    )


def _label_candidates(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the kinds, feature matrix and labels of all candidate spans in the examples."""
    candidates = [
        (span.kind, features(line, span), span in spans)
        for line, spans in examples
        for span in find_candidate_spans(line)
    ]
    if not candidates:
        raise ValueError("The examples hold too few candidate spans to learn from")
    kinds, feature_rows, labels = zip(*candidates)
    return np.array(kinds), np.array(feature_rows, np.uint8), np.array(labels)


def _resolve_overlapping_spans(
    line: str, accepted: list[tuple[Span, float]]
) -> Iterator[Finding]:
    """Yield a line's strict matches, then its non-conflicting accepted candidates in priority order."""

    def priority_key(candidate: tuple[Span, float]) -> tuple:
        (kind, start, end), probability = candidate
        return (
            start - end if kind == SECRET else 0,
            -probability,
            start - end,
            start,
            kind,
        )

    strict_mask, selected_mask = np.zeros((2, len(line)), bool)
    for span in find_strict_spans(line):
        strict_mask[span.start : span.end] = True
        yield span, True, 1.0
    for span, probability in sorted(accepted, key=priority_key):
        strict_overlap = strict_mask[span.start : span.end]
        # The end of a password in a URL matches as an email address, but its start must still be redacted.
        is_suppressed = (
            strict_overlap.all() if span.kind == SECRET else strict_overlap.any()
        )
        if not (is_suppressed or selected_mask[span.start : span.end].any()):
            selected_mask[span.start : span.end] = True
            yield span, False, probability


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        (span for span, _, _ in findings), key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{PII_KINDS[kind].upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
