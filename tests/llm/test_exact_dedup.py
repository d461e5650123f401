"""Test exact deduplication against a brute-force reference."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from facetwise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    text_digest,
)
from tests.comparing import sort_values, rows
from tests.llm.texts import EDGE_CASE_ROWS

SKEWED_ROWS = EDGE_CASE_ROWS + [
    (100 + n, "hot \n text" if n % 3 == 0 else f"text {n // 2}") for n in range(900)
]


def digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).hexdigest()


def brute_force(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[digest(text)].append(doc_id)
    keep_ids = {
        key: min((n for n in ids if n is not None), default=None)
        for key, ids in groups.items()
    }
    return sort_values(
        (n, keep_ids[key], len(ids), n == keep_ids[key], key)
        for key, ids in groups.items()
        for n in ids
    )


@pytest.mark.parametrize("counters", [16, 10_000])
def test_duplicates_match_brute_force_for_any_sketch_size(documents, counters):
    assert rows(find_exact_duplicates(documents(SKEWED_ROWS), counters)) == brute_force(
        SKEWED_ROWS
    )


@pytest.mark.parametrize("counters", [16, 10_000])
def test_keeps_exactly_one_unmodified_row_per_text(documents, counters):
    docs = documents(SKEWED_ROWS)
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.dtypes == docs.dtypes
    actual = rows(deduped_df, "doc_id", "text")
    assert set(actual) <= set(SKEWED_ROWS)
    expected = {(keep_id, key) for _, keep_id, _, _, key in brute_force(SKEWED_ROWS)}
    assert sort_values(
        (doc_id, digest(text)) for doc_id, text in actual
    ) == sort_values(expected)


def test_small_sketch_finds_heavy_hitter_with_exact_count(documents):
    digests = documents(SKEWED_ROWS).select(
        "doc_id", text_digest(F.col("text")).alias("text_sha256")
    )
    heavy_hitters = rows(find_heavy_hitters(digests, 32))
    assert (digest("hot text"), 100, 300) in heavy_hitters
    assert len(heavy_hitters) <= 32


def test_empty_input(documents):
    assert (
        find_exact_duplicates(documents([])).count()
        == drop_exact_duplicates(documents([])).count()
        == 0
    )
