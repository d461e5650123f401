"""Tests for spelling variant grouping against a brute-force pairwise comparison of synthetic words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from facetwise.llm import bloom
from facetwise.llm.spelling import count_words, group_spellings, extract_words
from facetwise.session import configured
from tests.comparing import sort_values, rows
from tests.conftest import FORCE_SKEW_HANDLING_CONF
from tests.llm.texts import ASCII_LOWER, EDGE_CASE_ROWS

VOCABULARY_SCHEMA = "word string, n long"


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    diff_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter != longer
        and shorter[diff_index + (len(shorter) == len(longer)) :]
        == longer[diff_index + 1 :]
    )


def brute_force(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in top_neighbors.items()
        if counts[parent] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    pairs = ((word, parents.get(word)) for word in counts)
    return sort_values(
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(parent),
        )
        for word, parent in pairs
    )


@pytest.mark.parametrize(
    "symbols, settings",
    [(8, {}), (2, FORCE_SKEW_HANDLING_CONF)],
    ids=["default", "crowded"],
)
def test_groups_match_brute_force_for_any_reduced_alphabet(
    spark, frame, symbols, settings
):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aaaabbbcdeÉé😀￮", k=rng.randint(1, 5))) for _ in range(900)
    ]
    counts = {word: 5 ** rng.randint(0, 6) for word in words}
    with configured(spark, settings):
        assert rows(
            group_spellings(frame(VOCABULARY_SCHEMA, *counts.items()), symbols=symbols)
        ) == brute_force(counts)


def test_long_chain_resolves_to_one_root_and_ties_break_alphabetically(frame):
    counts = {"x" * length: 5**length for length in range(1, 20)} | {
        "tied": 2,
        "tier": 10,
        "ties": 10,
        "died": 3,
    }
    result = rows(group_spellings(frame(VOCABULARY_SCHEMA, *counts.items())))
    assert result == brute_force(counts)
    assert ("tied", "tier", "tier", 2, 3, 10) in result and (
        "x",
        "xx",
        "x" * 19,
        5,
        1,
        25,
    ) in result


def test_scales_linearly_with_word_length(frame):
    long_word = "".join(random.Random(0).choices("abcdefghijklmnop", k=300_000))
    counts = {
        long_word: 50,
        long_word[:1000] + long_word[1001:]: 5,
        long_word[:-1] + "z": 10,
        long_word + "z": 2,
        long_word[2:]: 1,
    }
    assert rows(
        group_spellings(frame(VOCABULARY_SCHEMA, *counts.items()))
    ) == brute_force(counts)


def test_distinguishes_long_words_with_same_reduced_form(frame):
    endings = ["", "a", "b", "aa", "ab", "ba", "bb", "aab", "bab"]
    counts = {
        stem + ending + tail: 1
        for stem in ("a" * 511, "b" * 512)
        for ending in endings
        for tail in ("", "éa")
    }
    assert rows(
        group_spellings(frame(VOCABULARY_SCHEMA, *counts.items()), symbols=1)
    ) == brute_force(counts)


def test_sums_duplicate_words_and_drops_invalid_rows(frame):
    dirty_rows = [
        ("colour", 3),
        ("colour", 7),
        ("color", 2),
        ("colon", None),
        ("colors", 0),
        ("", 9),
        (None, 9),
    ]
    vocabulary_df = frame(VOCABULARY_SCHEMA, *dirty_rows).selectExpr(
        "*", "1 AS near", "2 AS key", "3 AS root"
    )
    assert rows(group_spellings(vocabulary_df)) == brute_force(
        {"colour": 10, "color": 2}
    )
    assert rows(group_spellings(vocabulary_df.limit(0))) == []
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(vocabulary_df, ratio=1)


def test_vocabulary_counts_maximal_letter_sequences(odd_docs):
    tokens = (
        token
        for _, text in EDGE_CASE_ROWS
        for token in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    )
    expected = Counter(
        token.translate(ASCII_LOWER) for token in tokens if len(token) >= 4
    )
    assert rows(count_words(extract_words(odd_docs, 4), 4, 1)) == sort_values(
        expected.items()
    )
    frequent_words = [
        (word, n) for word, n in expected.items() if len(word) >= 5 and n >= 3
    ]
    assert (
        rows(count_words(extract_words(odd_docs, 4), 5, 3))
        == sort_values(frequent_words)
        != []
    )


@pytest.mark.parametrize(
    "blocks, false_share",
    [(bloom.MAX_BLOCKS, 0.02), (500, 0.5)],
    ids=["roomy", "overfull"],
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, blocks, false_share):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", blocks)
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom_filter = bloom.build_bloom_filter(hashes_df.filter("id < 10000"), "hash")
    hits = bloom.might_contain(
        bloom_filter, hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert (
        len(bloom_filter) <= blocks
        and hits[:10_000].all()
        and hits[10_000:].mean() < false_share
    )
