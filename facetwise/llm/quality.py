"""Text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. The difference in compressed size,
normalised by the size without a dictionary, is calibrated to a probability. The baseline compression ratio
and the text length are also calibration features, because a dictionary has less effect on repetitive text
and the difference is noisier for short text. Texts are compressed in blocks so that the dictionaries have
the same effect at the end of a long text as at its start.

Training uses two-fold cross-fitting: each fold builds a dictionary pair and is calibrated against the other
fold's pair. Potential duplicates share a fold. Scoring uses the mean size difference across both pairs.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName
from facetwise.llm.batches import map_texts, cache_per_worker, to_python
from facetwise.llm.training import Logistic, sample_labelled_examples

DEFAULT_MAX_EXAMPLES = 20_000
DEFAULT_DICTIONARY_BYTES = 64 << 10
DEFAULT_DICTIONARY_EXAMPLES = 1000
DEFAULT_DICTIONARY_TEXT_BYTES = 16 << 20

_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 3
_FOLDS = (0, 1)
_NUM_FEATURES = 3
# Approximate overhead of a compressed frame; keeps the ratios finite for very short texts.
_FRAME_BYTES = 20
_DEFAULT_SCORE = 0.9


class DictionaryPair(NamedTuple):
    bad: bytes
    good: bytes


@dataclass(frozen=True)
class QualityModel:
    """One dictionary pair per fold, and the calibration that maps compression features to a probability."""

    pairs: list[DictionaryPair]
    calibration: Logistic

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is good. Null, empty and ASCII-whitespace-only texts score 0."""
        get_extractor = cache_per_worker(
            _CompressionFeatureExtractor, [tuple(pair) for pair in self.pairs]
        )
        calibration = self.calibration

        def score_batch(texts: pa.Array) -> pa.Array:
            raw_texts = to_python(texts.cast(pa.binary()))
            return pa.array(
                calibration.probabilities(get_extractor()(raw_texts))
                * [bool(raw.strip()) for raw in raw_texts]
            )

        return map_texts(text, score_batch, "double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = DEFAULT_MAX_EXAMPLES,
    dictionary_bytes: int = DEFAULT_DICTIONARY_BYTES,
    dictionary_examples: int = DEFAULT_DICTIONARY_EXAMPLES,
    dictionary_text_bytes: int = DEFAULT_DICTIONARY_TEXT_BYTES,
) -> QualityModel:
    """Train on at most ``max_examples`` documents whose ``label`` is 1 (good) or 0 (bad).

    Each dictionary is built from the full text of about ``dictionary_examples`` documents, or fewer if they would
    exceed ``dictionary_text_bytes``. Only those texts and three features per example are collected to the driver.
    If there are no labels, every non-blank text scores 0.9.
    """
    examples_df = sample_labelled_examples(docs, labels, max_examples).withColumn(
        "half", F.pmod("family", 2)
    )
    blocks = _sample_dictionary_blocks(
        examples_df, dictionary_examples, dictionary_text_bytes
    )
    pairs = [
        DictionaryPair(
            *(
                _build_dictionary(blocks[fold, label], dictionary_bytes)
                for label in (0, 1)
            )
        )
        for fold in _FOLDS
    ]
    first_df, second_df = (
        examples_df.filter(F.col("half") != fold).select(
            _compression_features(pairs[fold]), "label"
        )
        for fold in _FOLDS
    )
    calibration_data = np.array(
        sorted(
            [*features, label]
            for features, label in first_df.union(second_df).collect()
        )
    )
    calibration_data = calibration_data.reshape(-1, _NUM_FEATURES + 1)
    return QualityModel(
        pairs,
        Logistic.fit(calibration_data[:, :-1], calibration_data[:, -1], _DEFAULT_SCORE),
    )


def _sample_dictionary_blocks(
    examples_df: DataFrame, max_texts: int, max_bytes: int
) -> dict[tuple[int, int], list[bytes]]:
    """Sample up to about ``max_texts`` texts and ``max_bytes`` bytes per (fold, label) and return all their blocks."""
    fraction = F.least(
        max_texts / F.count("*"),
        F.try_divide(F.lit(max_bytes), F.sum(F.octet_length("text"))),
    )
    fractions_df = F.broadcast(
        examples_df.groupBy("half", "label").agg(fraction.alias("chance"))
    )
    sampled_df = examples_df.join(fractions_df, ["half", "label"]).filter(
        F.pmod(F.hash("doc_id"), 2**30) < F.col("chance") * 2**30
    )
    blocks = defaultdict(list)
    for _, fold, label, text in sorted(
        sampled_df.select(F.xxhash64("text"), "half", "label", "text").collect()
    ):
        blocks[fold, label] += _split_into_blocks(text.encode())
    return blocks


def _split_into_blocks(text: bytes) -> list[bytes]:
    num_blocks = max(1, math.ceil(len(text) / _BLOCK_BYTES))
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]


def _build_dictionary(blocks: list[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary, or use the raw text as the dictionary if it fits in ``max_bytes``."""
    text = b"\n".join(blocks)
    if len(text) <= max_bytes:
        return text
    return zstandard.train_dictionary(
        max_bytes, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compression_features(pair: DictionaryPair) -> Column:
    get_extractor = cache_per_worker(_CompressionFeatureExtractor, [tuple(pair)])
    return map_texts(
        "text",
        lambda texts: pa.array(
            list(get_extractor()(to_python(texts.cast(pa.binary()))))
        ),
        "array<double>",
    )


class _CompressionFeatureExtractor:
    """Computes the normalised size difference, log baseline compression ratio and log length (capped at one block)."""

    def __init__(self, pairs: list[tuple[bytes, bytes]]) -> None:
        self._plain = self._compressor(b"")
        self._pairs = [
            (self._compressor(bad), self._compressor(good)) for bad, good in pairs
        ]

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        return np.array([self._measure(text) for text in texts])

    def _measure(self, text: bytes) -> tuple[float, float, float]:
        blocks = _split_into_blocks(text)

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, blocks)))

        baseline_size = compressed_size(self._plain)
        size_diff = sum(
            compressed_size(bad) - compressed_size(good) for bad, good in self._pairs
        ) / len(self._pairs)
        length = len(text) + _FRAME_BYTES
        return (
            size_diff / baseline_size,
            math.log(baseline_size / length),
            math.log(min(length, _BLOCK_BYTES)),
        )

    @staticmethod
    def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        return zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
        )
