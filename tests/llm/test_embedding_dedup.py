"""Test embedding near-deduplication against an all-pairs comparison of synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetwise.llm.binary_codes import (
    CODE_BITS,
    fit_index,
    learn_projection,
    normalize_vectors,
)
from facetwise.llm.embedding_dedup import find_near_duplicate_vectors
from tests.comparing import sort_values, rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(records):
    """Return each row's ID, link count and connected component. IDs must be distinct and vectors valid."""
    ids, labels = (np.array([record[i] for record in records]) for i in (0, 2))
    matrix = np.array([record[1] for record in records])
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    components = ids
    while (
        components
        != (min_ids := np.where(adjacency, components, ids.max()).min(axis=1))
    ).any():
        components = min_ids
    return sort_values(
        zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist(), components.tolist())
    )


def make_planted_duplicates(dim=64, offset=0.0):
    """Build singletons, pairs on both sides of the threshold, a chain, and a third each of near and exact duplicates."""
    rng = np.random.default_rng(0)

    def rotate_randomly(unit_vectors, cosines):
        noise = rng.normal(size=unit_vectors.shape)
        orthogonal = normalize_vectors(
            noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
        )
        return (
            cosines[:, None] * unit_vectors
            + np.sqrt(1 - cosines**2)[:, None] * orthogonal
        )

    base = normalize_vectors(rng.normal(size=(400, dim)) + offset)
    chain = [base[:1]]
    for _ in range(30):
        chain.append(rotate_randomly(chain[-1], np.array([0.985])))
    cluster = rotate_randomly(
        np.repeat(base[1:2], 700, axis=0), rng.uniform(0.985, 0.995, 700)
    )
    neighbours = rotate_randomly(base[:300], rng.uniform(0.975, 0.985, 300)) * 7
    matrix = np.concatenate(
        [base, neighbours, *chain, cluster, np.repeat(base[2:3], 700, axis=0)]
    )
    return list(
        zip(
            rng.permutation(len(matrix)).tolist(),
            matrix.tolist(),
            (rng.random(len(matrix)) < 0.1) + 0,
        )
    )


@pytest.mark.parametrize(
    "width, offset", [(64, 0), (300, 2)], ids=["spread", "one-sided"]
)
def test_links_have_no_false_positives_and_high_recall(frame, width, offset):
    records = make_planted_duplicates(width, offset)
    actual = np.array(rows(find_near_duplicate_vectors(frame(SCHEMA, *records))))
    expected = np.array(brute_force(records))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        actual[:, 3] == (actual[:, 0] == actual[:, 2])
    ).all()
    assert actual[:, 1].sum() >= 0.99 * expected[:, 1].sum()
    assert actual[expected[:, 1] == 1, 1].mean() >= 0.95
    assert (actual[:, 2] == expected[:, 2]).mean() >= 0.98
    assert (
        expected[np.searchsorted(expected[:, 0], actual[:, 2]), 2] == expected[:, 2]
    ).all()


def test_tiling_large_buckets_does_not_change_result(frame):
    vectors = frame(SCHEMA, *make_planted_duplicates())
    assert rows(find_near_duplicate_vectors(vectors, block_rows=100)) == rows(
        find_near_duplicate_vectors(vectors)
    )


def test_edge_case_rows_match_documented_behaviour(frame):
    near_vector = [1.0, 0.01]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0, -math.inf],
    ]
    records = [
        (1, [1e300, 0.0], 0),
        (2, [1e-300, 0.0], 0),
        (3, near_vector, 0),
        (3, near_vector, 0),
        (3, [0.0, 1.0], 0),
        (4, [0.0, 2.0], 0),
        (5, near_vector, 1),
        (6, near_vector, None),
        (7, near_vector, None),
        (8, [1.0, 0.0, 0.0], 0),
        (9, [1.0, 0.0, 0.01], 0),
        (None, near_vector, 0),
        *(
            (100 + 2 * i + copy, vector, 0)
            for i, vector in enumerate(invalid_vectors)
            for copy in (0, 1)
        ),
    ]
    extra_columns = {
        name: F.lit("extra")
        for name in ("width", "scope", "fingerprint", "low", "links", "root", "kept")
    }
    vectors = frame(SCHEMA, *records).withColumns(extra_columns)
    assert rows(find_near_duplicate_vectors(vectors)) == [
        (None, 0, None, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 1, 1, False),
        (3, 3, 1, False),
        (3, 3, 1, False),
        (4, 1, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (5, 6, 7)),
        (8, 1, 8, True),
        (9, 1, 8, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 114)),
    ]
    assert rows(find_near_duplicate_vectors(vectors.limit(0))) == []
    assert rows(find_near_duplicate_vectors(vectors.filter("vec_id = 4"))) == [
        (4, 0, 4, True)
    ]


def test_learned_rotation_balances_bits_and_outperforms_random_rotation():
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(12, 32))[rng.integers(12, size=2000)]
        + rng.normal(size=(2000, 32)) / 4
    )
    points -= points.mean(axis=0)
    projected = points @ learn_projection(points, rng)
    assert (
        projected.shape[1] == CODE_BITS
        and np.abs((projected > 0).mean(axis=0) - 0.5).max() < 0.25
    )
    assert (
        np.abs(projected).mean()
        > 1.1 * np.abs(points @ np.linalg.qr(rng.normal(size=(32, 32))).Q).mean()
    )


def test_longer_substrings_use_more_hash_tables_to_maintain_recall():
    sample = normalize_vectors(np.random.default_rng(0).normal(size=(2000, 64)))
    short_masks, long_masks = (
        fit_index(sample, 0.98, 0.99, bits).masks for bits in (8, 24)
    )
    assert len(short_masks) < len(long_masks) and np.bitwise_count(long_masks).sum(
        axis=1
    ).tolist() == [24] * len(long_masks)
