"""Test phrase counts and collocations against brute-force n-gram counts on synthetic texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from facetwise.llm import suffix_tree
from facetwise.llm.collocations import find_collocations, rank_phrases
from facetwise.llm.phrase_counts import count_phrases, plan_partitioning
from facetwise.llm.suffix_tree import SuffixTree, iter_suffixes
from facetwise.session import configured
from tests.comparing import sort_values, rows
from tests.conftest import FORCE_SKEW_HANDLING_CONF
from tests.llm.texts import ASCII_LOWER, EDGE_CASE_ROWS, random_words

SCHEMA = "lang string, text string"


def count_ngrams(records, max_words):
    counts = Counter()
    for lang, text in records:
        for segment in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = tuple(re.findall("[^ \t]+", segment))
            for start in range(len(words)):
                phrases = {words[start : start + size] for size in range(max_words + 1)}
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def brute_force(counts, min_count, top_k):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + 1)
        if (subphrase := words[start:stop]) != words
        and 100 * count >= 50 * counts[lang, subphrase]
    }
    ranked = []
    for (lang, words), count in candidates.items():
        if (lang, words) not in subsumed:
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                splits,
                key=lambda split: 1_000_000 * count * count // (split[0] * split[1]),
            )
            ranked.append(
                (
                    -(1_000_000 * count * count // (left * right)),
                    -count,
                    " ".join(words).encode(),
                    lang,
                    left,
                    right,
                )
            )
    ranks, result = Counter(), []
    for neg_score, neg_count, phrase, lang, left, right in sorted(ranked):
        ranks[lang] += 1
        result.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -neg_count,
                left,
                right,
                counts[lang, ()],
                -neg_score,
            )
        )
    return sort_values(row for row in result if row[1] <= top_k)


def make_skewed_corpus():
    """Build a small-vocabulary corpus with many ties, where one bigram and one repeated word make up over a third."""
    rng = random.Random(0)
    parts = [
        *random_words(rng, 25),
        "Of The",
        "of the",
        "la la la la",
        "é😀",
        "￮ \x00",
        "a\tb",
        "end.",
        "x,y",
        "\r\n",
    ]
    weights = [1] * 25 + [6, 6, 4] + [1] * 6
    texts = (
        " ".join(rng.choices(parts, weights, k=rng.randint(0, 80))) for _ in range(400)
    )
    return [(rng.choice(["en", "en", "de", "und", None]), text) for text in texts]


@pytest.mark.parametrize(
    "max_words, group_suffixes, settings",
    [(3, 300, FORCE_SKEW_HANDLING_CONF), (5, 500_000, {})],
)
def test_collocations_match_brute_force_for_any_group_size(
    spark, frame, max_words, group_suffixes, settings
):
    records = make_skewed_corpus()
    docs = frame(SCHEMA, *records).repartition(3)
    with configured(spark, settings):
        result_df = find_collocations(
            docs, max_words, min_count=3, top=150, group_suffixes=group_suffixes
        )
    assert rows(result_df) == brute_force(count_ngrams(records, max_words), 3, 150)


def test_edge_case_rows_are_fully_counted(odd_docs):
    docs = odd_docs.withColumns(
        {
            "lang": F.when(F.col("doc_id") > 5, "en"),
            "phrase": F.lit(1),
            "group": F.lit(2),
        }
    )
    counts = count_ngrams(
        [
            ("en" if (doc_id or 0) > 5 else None, text)
            for doc_id, text in EDGE_CASE_ROWS
        ],
        3,
    )
    expected = [
        (lang, " ".join(words), len(words), n) for (lang, words), n in counts.items()
    ]
    assert rows(count_phrases(docs, 3, 1, group_suffixes=2000)) == sort_values(expected)
    assert rows(find_collocations(docs, min_count=2)) == brute_force(counts, 2, 2000)
    assert rows(find_collocations(docs.limit(0))) == []


def test_scores_are_exact_beyond_64_bits(frame):
    counts = {
        ("en", ()): 9 * 10**15,
        ("en", ("a",)): 3 * 10**15 + 1,
        ("en", ("b",)): 3 * 10**15,
    }
    counts["en", ("a", "b")] = 3 * 10**15
    records = [
        (lang, " ".join(words), len(words), n) for (lang, words), n in counts.items()
    ]
    ranked = rows(
        rank_phrases(
            frame("lang string, phrase string, words long, count long", *records),
            3,
            50,
            10,
        )
    )
    assert ranked == brute_force(counts, 1, 10) and ranked[0][-1] == 999_999


def test_long_text_is_read_in_bounded_chunks_without_losing_suffixes(monkeypatch):
    texts = pa.array(
        [
            " ".join(random_words(random.Random(0), 3000))
            + ". "
            + "y" * 500
            + ",a;b c",
            "",
            "one two",
        ]
    )

    def decode_suffixes():
        return [
            chunk.vocabulary.take(path).to_pylist()
            for chunk in iter_suffixes(texts, 3)
            for path in chunk.paths
        ]

    expected = decode_suffixes()
    monkeypatch.setattr(suffix_tree, "SLICE_BYTES", 8)
    assert decode_suffixes() == expected and len(expected) == 3006
    assert max(len(chunk.paths) for chunk in iter_suffixes(texts, 3)) <= 8


def test_frequent_prefixes_are_extended_until_groups_fit_size_limit(frame):
    rng = random.Random(0)
    texts = [
        " ".join(f"of the {word}" for word in random_words(rng, 100))
        for _ in range(200)
    ]
    plan = plan_partitioning(frame(SCHEMA, *(("en", text) for text in texts)), 3, 2048)
    (suffixes,) = iter_suffixes(pa.array(texts), 3)
    tree = SuffixTree("en", suffixes)
    frequent_prefixes = [
        tree.phrases(n, np.flatnonzero(plan.in_trunk(level.hash)))
        for n, level in enumerate(tree.levels, 1)
    ]
    assert sorted(pa.concat_arrays(frequent_prefixes).to_pylist()) == [
        "of",
        "of the",
        "the",
    ]
    assert (
        np.bincount(plan.groups_of_leaves(tree, 0), tree.totals()[-1]).max()
        <= 1.25 * 2048
    )
