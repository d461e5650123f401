"""Binary codes from iterative quantisation (Gong and Lazebnik, CVPR 2011), indexed for Hamming distance search.

A code holds the signs of a centred unit vector projected onto the principal axes, after a rotation learned to
balance the bits and minimise quantisation error. Multi-index hashing (Norouzi, Punjani and
Fleet, CVPR 2012) splits the code into substrings and uses each as the key of one hash table. Similar vectors
differ in few bits, so they almost always collide in at least one table.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

CODE_BITS = 128
MAX_TABLES = 96

_ROTATION_ITERATIONS = 30
_CALIBRATION_PAIRS = 4096
# Added to the maximum Hamming distance among the calibration pairs. Unrelated codes differ in about 64 bits.
_RADIUS_SLACK = 6


class HammingIndex(NamedTuple):
    """Encodes vectors as binary codes of two 64-bit words, and selects candidate pairs of codes."""

    centre: np.ndarray
    projection: np.ndarray
    # One bit mask per hash table, selecting its substring.
    masks: np.ndarray
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode unit vectors. Vectors whose dimension differs from the fitted one are padded or wrapped around."""
        axes = np.arange(unit_vectors.shape[1]) % len(self.centre)
        return _pack_bits(
            unit_vectors @ self.projection[axes] > self.centre @ self.projection
        )

    def candidates(
        self, table_ids: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of code pairs that are within the radius and do not collide in an earlier table."""
        low, high = (left ^ right).T
        indices = np.flatnonzero(
            np.bitwise_count(low) + np.bitwise_count(high) <= self.radius
        )
        for table_id, mask in enumerate(self.masks[: table_ids.max(initial=0)]):
            indices = indices[
                (table_ids[indices] <= table_id)
                | (low[indices] & mask[0] | high[indices] & mask[1] != 0)
            ]
        return indices


def normalize_vectors(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, avoiding overflow and underflow. Zero rows stay zero."""
    matrix = matrix.astype(np.float64)
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def fit_index(
    sample: np.ndarray, min_cosine: float, recall: float, substring_bits: int
) -> HammingIndex:
    """Fit the projection on half of a sample of unit vectors, and calibrate the hash tables on the other half.

    Each held-out vector is paired with synthetic neighbours at exactly ``min_cosine``. The index uses the fewest
    tables that reach ``recall`` on those pairs, reducing ``substring_bits`` if that would exceed ``MAX_TABLES``.
    """
    rng = np.random.default_rng(0)
    dim = sample.shape[1]
    index = HammingIndex(
        np.zeros(dim),
        np.zeros((dim, CODE_BITS)),
        np.zeros((1, 2), np.uint64),
        CODE_BITS,
    )
    if len(sample) < 2:
        return index
    train, held_out = sample[::2], sample[1::2]
    centre = train.mean(axis=0)
    index = index._replace(
        centre=centre, projection=learn_projection(train - centre, rng)
    )

    anchors = held_out[np.arange(_CALIBRATION_PAIRS) % len(held_out)]
    diff_bits = index.encode(anchors) ^ index.encode(
        _perturb_to_cosine(anchors, sample, min_cosine, rng)
    )
    index = index._replace(
        radius=int(np.bitwise_count(diff_bits).sum(axis=1).max()) + _RADIUS_SLACK
    )
    for n_bits in range(substring_bits, 0, -1):
        masks = _pack_bits(
            np.stack(list(islice(_iter_bit_substrings(n_bits, rng), MAX_TABLES)))
        )
        cumulative_recall = np.logical_or.accumulate(
            ~(diff_bits & masks[:, None]).any(axis=2)
        ).mean(axis=1)
        if cumulative_recall[-1] >= recall:
            return index._replace(
                masks=masks[: np.argmax(cumulative_recall >= recall) + 1]
            )
    return index


def learn_projection(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn one direction per bit, using several randomly initialised rotations if there are fewer dimensions than bits."""
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :CODE_BITS]
    projected, rotated_axes = centred @ axes, []
    for _ in range(0, CODE_BITS, axes.shape[1]):
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2)).Q
        for _ in range(_ROTATION_ITERATIONS):
            # Orthogonal Procrustes step: find the rotation that best aligns the points with their current codes.
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        rotated_axes.append(axes @ rotation)
    return np.concatenate(rotated_axes, axis=1)[:, :CODE_BITS]


def _perturb_to_cosine(
    unit_vectors: np.ndarray,
    sample: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Perturb each vector to the given cosine similarity, mixing random noise with the sample's own variation."""
    sample_pairs = sample[rng.integers(len(sample), size=(2, len(unit_vectors)))]
    noise = (
        normalize_vectors(sample_pairs[0] - sample_pairs[1])
        + normalize_vectors(rng.normal(size=unit_vectors.shape)) / 2
    )
    orthogonal = normalize_vectors(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def _iter_bit_substrings(n_bits: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Yield boolean masks of disjoint substrings, reshuffling the bit positions each time they are exhausted."""
    positions = np.arange(CODE_BITS)
    while True:
        yield from (
            positions // n_bits == substring_id
            for substring_id in range(CODE_BITS // n_bits)
        )
        positions = rng.permutation(CODE_BITS)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
