"""Test benchmark decontamination against a brute-force reference on synthetic items."""

import random
import re

import pytest

from facetwise.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import sort_values, rows
from tests.llm.texts import ASCII_LOWER, LONG_TEXT, EDGE_CASE_ROWS, random_words

PASSAGE = random_words(random.Random(2), 14)
BENCHMARK_ITEMS = [
    (9, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[2:13])),
    (10, "twice OVER"),
    (11, " ".join(LONG_TEXT.split()[-12:])),
    (12, "École"),
    (None, "without an id"),
    (13, None),
    (14, "?!"),
]
ROWS = EDGE_CASE_ROWS + [
    (20, "Before: " + ",\n".join(PASSAGE).upper() + " (after)."),
    (21, " ".join(PASSAGE[:9])),
    (22, " ".join(PASSAGE[:10] + ["gap"] + PASSAGE[4:])),
    (23, "école"),
]


@pytest.fixture(scope="module")
def items(frame):
    return frame("item_id long, text string", *BENCHMARK_ITEMS)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force(text):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS if tokenize(item)
    ):
        width = min(10, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("hashes_per_scan", [5, 1000])
def test_contamination_matches_brute_force(documents, items, hashes_per_scan):
    result_df = find_contamination(
        documents(ROWS), items, hashes_per_scan=hashes_per_scan
    )
    assert rows(result_df.drop("spans")) == sort_values(
        (doc_id, *brute_force(text)) for doc_id, text in set(ROWS)
    )
    assert rows(result_df.filter("doc_id = 22"), "spans") == [([(0, 10), (11, 21)],)]


def test_only_contaminated_rows_are_dropped(documents, items):
    clean_df = drop_contaminated(documents(ROWS), items)
    assert clean_df.dtypes == documents(ROWS).dtypes
    assert rows(clean_df, "doc_id", "text") == sort_values(
        row for row in ROWS if brute_force(row[1])[1] == 0
    )


def test_span_removal_preserves_remaining_text(documents, items):
    clean_rows = rows(
        remove_contaminated_spans(documents(ROWS), items), "doc_id", "text"
    )
    assert len(clean_rows) == len(ROWS)
    assert {(20, "Before: after)."), (22, "gap "), (None, "A text ")} <= set(clean_rows)
    assert {row for row in ROWS if brute_force(row[1])[1] == 0} <= set(clean_rows)
    assert all(brute_force(text)[1] == 0 for _, text in clean_rows)


def test_empty_tables(documents, items):
    assert find_contamination(documents([]), items).count() == 0
    assert rows(find_contamination(documents([(1, "a b")]), items.limit(0))) == [
        (1, 2, 0, [], [])
    ]


def test_span_removal_repeats_when_it_creates_a_new_match(frame, documents):
    benchmark = frame("item_id long, text string", (1, "red fox"))
    clean_df = remove_contaminated_spans(
        documents([(1, "a red red fox fox ran"), (2, "red fox"), (3, None)]), benchmark
    )
    assert rows(clean_df, "doc_id", "text") == [(1, "a ran"), (2, ""), (3, None)]


def test_items_with_shared_preamble_are_all_reported(frame, documents, any_split):
    preamble = " ".join(PASSAGE)
    endings = [f"question {i} of the exam" for i in range(300)]
    preamble_items = [
        (item_id, f"{preamble} {ending}") for item_id, ending in enumerate(endings)
    ]
    benchmark = frame(
        "item_id long, text string",
        *preamble_items,
        (900, "red fox"),
        (None, "grey owl"),
    )
    texts = [
        preamble,
        f"{preamble}, red fox",
        " ".join([*PASSAGE[-5:], endings[7]]),
        "grey owl",
        "clean",
        preamble,
    ]
    preamble_ids = sorted(map(str, range(300)))
    result_df = find_contamination(documents(list(enumerate(texts))), benchmark)
    expected = [
        preamble_ids,
        sorted([*preamble_ids, "900"]),
        ["7"],
        [],
        [],
        preamble_ids,
    ]
    assert rows(result_df, "doc_id", "item_ids") == list(enumerate(expected))
