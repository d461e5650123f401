"""Shared classifier utilities: bounded sampling of training data and probability calibration."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetwise.llm.batches import (
    to_valid_utf8,
    map_texts,
    lengths_to_offsets,
    release_memory,
)
from facetwise.llm.shingles import build_shingle_sets
from facetwise.operators.joins import broadcast_or_salted_join
from facetwise.sources.workspace import checkpoint

_FAMILY_SHINGLE_WIDTH = 5
_NEAR_DUPLICATE_PERCENT = 75
_GROUP_ROWS = 64
_NEWTON_STEPS = 100


class Logistic(NamedTuple):
    """A logistic regression model that maps a few features to a probability."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, prior: float, ridge: float = 0.1
    ) -> "Logistic":
        """Maximise the L2-penalised likelihood by Newton's method. With no examples, the model predicts ``prior``."""
        initial_coefs = np.array(
            [math.log(prior / (1 - prior)), *[0.0] * features.shape[1]]
        )
        if len(labels) == 0:
            return cls(float(initial_coefs[0]), initial_coefs[1:])
        mean = features.mean(axis=0)
        std = features.std(axis=0)
        std[std < 1e-9] = 1
        design_matrix = np.column_stack([np.ones(len(labels)), (features - mean) / std])

        coefs = initial_coefs.copy()
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design_matrix @ coefs)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + ridge * np.eye(len(coefs))
            step = np.linalg.solve(
                hessian,
                design_matrix.T @ (probs - labels) + ridge * (coefs - initial_coefs),
            )
            coefs -= step / max(1, np.abs(step).max())
        weights = coefs[1:] / std
        return cls(float(coefs[0] - mean @ weights), weights)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + features @ self.weights)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest ``doc_id`` hashes. Only about twice that many rows are sorted."""
    uniform_hash = F.pmod(F.xxhash64("doc_id", F.lit("sample")), 1 << 53) / (1 << 53)
    return (
        df.filter(uniform_hash <= 2 * max_rows / max(df.count(), 1))
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` documents (``doc_id``, ``text``) with their ``label`` and ``family``.

    Labels other than 0 and 1 are ignored, as are ids that have both. Texts are deduplicated so that a heavily
    copied one cannot dominate training. Texts with the same minimum shingle hash are candidate duplicates and
    form a family. A text is dropped only if its shingles have a Jaccard similarity of at least 0.75 with those
    of the first text in the same family with the same label.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = checkpoint(
        sample_by_id(valid_labels.select("doc_id", "label"), max_examples)
    )
    examples = broadcast_or_salted_join(
        docs.select("doc_id", to_valid_utf8("text").alias("text")),
        sampled_labels,
        ["doc_id"],
    )
    examples = checkpoint(
        examples.withColumn("family", map_texts("text", _min_shingle_hashes, "long"))
    )

    # Salt large families into groups and replicate the first text to each group.
    # This table has at most one row per example, so it is safe to broadcast.
    families = examples.groupBy("family", "label").agg(
        F.min("doc_id").alias("first_id"),
        F.ceil(F.count("*") / _GROUP_ROWS).alias("groups"),
    )
    all_groups = F.sequence(F.lit(0), F.col("groups") - 1)
    own_group = F.array(F.pmod(F.xxhash64("doc_id"), "groups"))
    group_window = Window.partitionBy("family", "label", "group").orderBy(
        "doc_id", "text"
    )
    is_first = F.col("doc_id") == F.col("first_id")
    text_pair = (
        F.when(F.col("place") > 1, F.col(name)) for name in ("text", "first_text")
    )
    flagged = (
        examples.join(F.broadcast(families), ["family", "label"])
        .withColumn(
            "group", F.explode(F.when(is_first, all_groups).otherwise(own_group))
        )
        .withColumns(
            {
                "place": F.row_number().over(group_window),
                "first_text": F.first("text").over(group_window),
            }
        )
        .withColumn("is_copy", F.arrow_udf(_are_near_duplicates, "boolean")(*text_pair))
    )
    deduplicated = flagged.filter(
        ~F.col("is_copy") & (~is_first | (F.col("group") == 0))
    )
    return checkpoint(deduplicated.select("doc_id", "text", "label", "family"))


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    hashes, sizes = build_shingle_sets(texts, _FAMILY_SHINGLE_WIDTH)
    return pa.array(
        np.append(hashes.view(np.int64), 0)[lengths_to_offsets(sizes)[:-1]]
        * (sizes > 0)
    )


def _are_near_duplicates(texts: pa.Array, originals: pa.Array) -> pa.Array:
    """Return whether each text is a near-duplicate of the original in the same row; false if the original is null."""
    is_duplicate = np.zeros(len(texts), bool)
    for row in np.flatnonzero(originals.is_valid()):
        hashes, _ = build_shingle_sets(
            pa.concat_arrays([texts[row : row + 1], originals[row : row + 1]]),
            _FAMILY_SHINGLE_WIDTH,
        )
        union_size = len(pc.unique(hashes))
        is_duplicate[row] = (
            100 * (len(hashes) - union_size) >= _NEAR_DUPLICATE_PERCENT * union_size
        )
    release_memory()
    return pa.array(is_duplicate)
