"""Score toxicity using maximum-scoring segment search.

A token's score is the log-odds that a document containing it is toxic, minus a penalty that gives ordinary text
a negative drift. The odds are smoothed with a Dirichlet prior centred on the estimate for the token's stem,
so rare inflections back off to their stem. A linear scan finds every maximal scoring segment.

In clean text of n tokens, the top segment score follows an extreme-value distribution (Karlin and Altschul,
PNAS 1990): it exceeds s with probability ``1 - exp(-rate * n * exp(-decay * s))``. The distribution is fitted to
the upper tail of the clean examples' top scores, and gives each segment a p-value adjusted for text length.
The log-odds of the significant passages are summed and calibrated to a probability. As a result, the many weak
segments of a long clean text contribute nothing, and clean text around a passage does not dilute its score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    cache_per_worker,
    iter_text_slices,
    split_words,
    to_python,
)
from facetwise.llm.letters import SPACE, CharacterNormalizer
from facetwise.llm.segments import find_maximal_segments
from facetwise.llm.training import Logistic, sample_labelled_examples
from facetwise.sources.workspace import checkpoint

DEFAULT_MAX_EXAMPLES = 20_000
SIGNIFICANCE = 0.05
# The model is broadcast. Above this size, training fails rather than truncating the vocabulary.
MAX_MODEL_BYTES = 512 << 20

_TOKEN_CATEGORIES = "LMN"
# A token's terms are its stems of these lengths followed by the token itself. Each is the prior for the next.
_STEM_LENGTHS = (3, 5, 7)
# The weight of the Dirichlet prior, in documents.
_PRIOR_STRENGTH = 20.0
# The penalty subtracted from every token's log-odds, and the lower bound on the resulting score.
_TOKEN_PENALTY = 1.0
_MIN_SCORE = -0.02
_DEFAULT_SCORE = 0.1
# The fraction of clean examples, those with the highest top segment scores, used to fit the distribution.
_TAIL_FRACTION = 0.1
_BYTES_PER_TERM = 28

_SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()})
)
_SCAN_SCHEMA = "struct<n_tokens: long, segments: array<struct<start: int, end: int, log_odds: double>>>"


class ExtremeValueLaw(NamedTuple):
    """The score distribution of clean text: the log rate of segments per token and the decay rate of their scores."""

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, max_scores: np.ndarray, n_tokens: int) -> "ExtremeValueLaw":
        """Fit to the top segment scores of clean texts totalling ``n_tokens``, smoothed with one pseudo-excess of 1."""
        threshold = float(np.quantile(np.append(max_scores, 0), 1 - _TAIL_FRACTION))
        excesses = np.append(max_scores[max_scores > threshold] - threshold, 1)
        decay = 1 / float(excesses.mean())
        return cls(math.log(len(excesses) / (n_tokens + 1)) + decay * threshold, decay)

    def passages(self, scan: Column, significance: float) -> Column:
        """Return the segments whose p-value, relative to clean text of the same length, is at most ``significance``."""

        def add_p_value(segment: Column) -> Column:
            expected_count = scan["n_tokens"] * F.exp(
                self.log_rate - self.decay * segment["log_odds"]
            )
            return segment.withField("p_value", -F.expm1(-expected_count))

        return F.filter(
            F.transform(scan["segments"], add_p_value),
            lambda segment: segment["p_value"] <= significance,
        )

    def evidence(self, scan: Column) -> Column:
        """Return ``log1p`` of the summed log-odds of a text's significant passages."""
        passage_log_odds = self.passages(scan, SIGNIFICANCE)["log_odds"]
        return F.log1p(
            F.aggregate(passage_log_odds, F.lit(0.0), lambda acc, x: acc + x)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. ``terms`` holds the ``clean`` and ``toxic`` document frequencies per ``level`` and ``term``."""

    terms: pa.Table
    law: ExtremeValueLaw
    calibration: Logistic

    def score(self, docs: DataFrame, significance: float = SIGNIFICANCE) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of being toxic) and ``passages`` for each row.

        A passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``. ``significance``
        controls which passages are listed but does not affect the score. A text with no significant passage,
        such as an empty one, gets the same score as the training examples that have none.
        """
        scan = F.col("scan")
        log_odds = self.calibration.intercept + float(
            self.calibration.weights[0]
        ) * self.law.evidence(scan)
        score = 1 / (1 + F.exp(-log_odds))
        passages = self.law.passages(scan, significance)
        scanned = docs.select("doc_id", _scan(self.terms).alias("scan"))
        return scanned.select(
            "doc_id", score.alias("score"), passages.alias("passages")
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = DEFAULT_MAX_EXAMPLES
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents whose ``label`` is 1 (toxic) or 0 (clean).

    The model keeps every term that occurs in at least two examples. For calibration, each example is scanned
    with leave-one-out counts. Without labels, every text scores 0.1.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    terms = _count_terms(examples)
    clean_scans, toxic_scans = (
        examples.filter(F.col("label") == label).select(
            "label", _scan(terms, left_out=label).alias("scan")
        )
        for label in (0, 1)
    )
    scanned = checkpoint(clean_scans.union(toxic_scans))

    max_score = F.coalesce(F.array_max("scan.segments.log_odds"), F.lit(0.0))
    clean_stats = np.array(
        sorted(scanned.filter("label = 0").select(max_score, "scan.n_tokens").collect())
    ).reshape(-1, 2)
    distribution = ExtremeValueLaw.fit(clean_stats[:, 0], int(clean_stats[:, 1].sum()))

    calibration_data = np.array(
        sorted(scanned.select(distribution.evidence(F.col("scan")), "label").collect())
    ).reshape(-1, 2)
    return ToxicityModel(
        terms,
        distribution,
        Logistic.fit(
            calibration_data[:, :1], calibration_data[:, 1], _DEFAULT_SCORE, ridge=0.3
        ),
    )


class _Tokens(NamedTuple):
    """The flattened tokens of a batch of texts, with their offsets in code points."""

    coded: pa.DictionaryArray
    per_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _tokenize(texts: pa.Array, normalizer: CharacterNormalizer) -> _Tokens:
    chars = normalizer(" ".join(["", *to_python(texts), ""]))
    spans = np.flatnonzero(np.diff(chars != SPACE)).reshape(-1, 2)
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    tokens_per_text = np.diff(np.searchsorted(spans[:, 0], text_starts))
    words, _ = split_words(pa.array([chars.tobytes().decode("utf-32-le")]))
    return _Tokens(
        words.dictionary_encode(),
        tokens_per_text,
        *(spans.T - np.repeat(text_starts[:-1], tokens_per_text)),
    )


def _terms_by_level(tokens: pa.Array) -> list[pa.Array]:
    return [
        *(pc.utf8_slice_codeunits(tokens, 0, length) for length in _STEM_LENGTHS),
        tokens,
    ]


def _count_terms(examples: DataFrame) -> pa.Table:
    get_normalizer = cache_per_worker(CharacterNormalizer, _TOKEN_CATEGORIES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            tokens = _tokenize(chunk["text"], get_normalizer())
            labels = chunk["label"].to_numpy()
            for level, terms in enumerate(
                map(pc.dictionary_encode, _terms_by_level(tokens.coded.dictionary))
            ):
                term_ids = (
                    terms.indices.take(tokens.coded.indices).to_numpy().astype(np.int64)
                )
                term_doc_pairs = pc.unique(
                    term_ids * len(labels) + lengths_to_segment_ids(tokens.per_text)
                ).to_numpy()
                term_label_bins = (
                    term_doc_pairs // len(labels) * 2
                    + labels[term_doc_pairs % len(labels)]
                )
                clean_counts, toxic_counts = (
                    np.bincount(term_label_bins, minlength=2 * len(terms.dictionary))
                    .reshape(-1, 2)
                    .T
                )
                levels = np.full(len(clean_counts), level)
                yield pa.record_batch(
                    {
                        "level": levels,
                        "term": terms.dictionary,
                        "clean": clean_counts,
                        "toxic": toxic_counts,
                    }
                )

    term_counts = checkpoint(
        examples.mapInArrow(
            count_partition, "level long, term string, clean long, toxic long"
        )
        .groupBy("level", "term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("clean") + F.col("toxic") > 1)
    )
    size = (
        term_counts.agg(F.sum(F.octet_length("term") + _BYTES_PER_TERM)).first()[0] or 0
    )
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"The examples' terms take {size} bytes, too many to broadcast; lower max_examples"
        )
    return term_counts.toArrow()


class _SegmentScanner:
    """Finds the maximal scoring segments of texts.

    If ``left_out`` is set, the texts are training examples with that label and are scored with leave-one-out counts.
    """

    def __init__(self, terms: pa.Table, left_out: int | None) -> None:
        self._fold = CharacterNormalizer(_TOKEN_CATEGORIES)
        self._levels = []
        for level in range(len(_STEM_LENGTHS) + 1):
            level_terms = terms.filter(pc.field("level") == level)
            # The last column holds zero counts for out-of-vocabulary terms.
            counts = np.array(
                [
                    np.append(level_terms[label].to_numpy(), 0)
                    for label in ("clean", "toxic")
                ]
            )
            self._base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
            if left_out is not None:
                counts[left_out] = np.maximum(counts[left_out] - 1, 0)
            self._levels.append((level_terms["term"].combine_chunks(), counts))

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts, self._fold)
        scores = self._token_scores(tokens.coded.dictionary)[
            tokens.coded.indices.to_numpy()
        ]
        offsets = lengths_to_offsets(tokens.per_text).tolist()
        segments = [
            [
                (
                    tokens.starts[text_start + start],
                    tokens.ends[text_start + stop - 1],
                    score,
                )
                for start, stop, score in find_maximal_segments(
                    scores[text_start:text_stop]
                )
            ]
            for text_start, text_stop in zip(offsets, offsets[1:])
        ]
        return pa.StructArray.from_arrays(
            [tokens.per_text, pa.array(segments, _SEGMENTS_TYPE)],
            ["n_tokens", "segments"],
        )

    def _token_scores(self, tokens: pa.Array) -> np.ndarray:
        probability = self._base_rate
        lengths = pc.utf8_length(tokens).to_numpy()
        for stem_length, terms, (vocabulary, counts) in zip(
            (*_STEM_LENGTHS, 0), _terms_by_level(tokens), self._levels
        ):
            # Skip stems that equal the whole token to avoid counting the same documents twice.
            is_longer_than_stem = lengths > stem_length
            clean_counts, toxic_counts = (
                counts[
                    :, pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
                ]
                * is_longer_than_stem
            )
            probability = (toxic_counts + _PRIOR_STRENGTH * probability) / (
                clean_counts + toxic_counts + _PRIOR_STRENGTH
            )
        log_odds = np.log(probability / (1 - probability)) - math.log(
            self._base_rate / (1 - self._base_rate)
        )
        return np.maximum(log_odds - _TOKEN_PENALTY, _MIN_SCORE)


def _scan(terms: pa.Table, left_out: int | None = None) -> Column:
    get_scanner = cache_per_worker(
        lambda table: _SegmentScanner(table, left_out), terms
    )
    return map_texts("text", lambda texts: get_scanner()(texts), _SCAN_SCHEMA)
