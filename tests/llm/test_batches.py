"""Tests for size-based slicing of text columns and for the word cache."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from facetwise.llm.batches import SLICE_BYTES, map_texts, iter_slices_by_size
from facetwise.llm.word_memo import WordCache


def test_slices_cover_all_rows_and_isolate_oversized_row():
    sizes = np.array([SLICE_BYTES // 2, SLICE_BYTES // 2, 1, 3 * SLICE_BYTES, 0])
    assert [(s.start, s.stop) for s in iter_slices_by_size(sizes)] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]


def test_map_texts_preserves_row_alignment_across_slices_with_invalid_utf8(spark):
    texts = spark.range(9, numPartitions=1).selectExpr(
        "id", "repeat('a', id * 300000) || string(X'FF') AS text"
    )
    lengths = texts.select("id", map_texts("text", pc.utf8_length, "int")).collect()
    assert lengths == [(n, n * 300_000 + 1) for n in range(9)]


def test_word_cache_computes_cached_words_once_and_stays_correct_when_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_bytes=200)
    assert cache.look_up(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    filler_words = ["c" * n for n in range(1, 40)]
    for _ in range(2):
        assert cache.look_up(pa.array(["bb", *filler_words])).to_pylist() == [
            2,
            *range(1, 40),
        ]
    assert (
        cache_misses.count("a"),
        cache_misses.count("bb"),
        cache_misses.count(filler_words[-1]),
    ) == (1, 1, 2)
