"""Tests for result comparison and evaluation scores, using brute-force and hand-computed expected values."""

import random
from collections import Counter
from itertools import permutations, product

import pytest
from facetwise.evaluation.context import compute_context_scores
from facetwise.evaluation.results import compute_execution_match
from facetwise.evaluation.tables import are_equivalent, compare_results
from tests.comparing import rows, read_table_rows

CASE_SCHEMA = """
    case_id bigint, gold_sql string,
    executions array<struct<gold_rows: array<array<string>>, predicted_rows: array<array<string>>>>
"""


def brute_force_match(execution, ordered):
    gold, predicted = (
        (execution or {}).get(side) for side in ("gold_rows", "predicted_rows")
    )
    if (
        gold is None
        or predicted is None
        or None in gold + predicted
        or len(gold) != len(predicted)
    ):
        return False
    if len({len(row) for row in gold + predicted}) > 1:
        return False
    collect = list if ordered else Counter
    predicted_counts = [Counter(column) for column in zip(*predicted)]
    candidates = [
        [i for i, counts in enumerate(predicted_counts) if counts == Counter(column)]
        for column in zip(*gold)
    ]
    column_orders = (
        order for order in product(*candidates) if len(set(order)) == len(order)
    )
    expected = collect(map(tuple, gold))
    return any(
        collect(tuple(row[i] for i in order) for row in predicted) == expected
        for order in column_orders
    )


def test_execution_match_equals_brute_force(frame, rough_dir):
    rng = random.Random(0)
    cases = [
        (row["gold_sql"], row["executions"])
        for row in read_table_rows(rough_dir, "eval_cases")
    ]
    for _ in range(300):
        # Low cardinality makes columns ambiguous; some predictions shuffle one column independently of the rest.
        columns = [
            rng.sample(["a", "a", None, "b"], 4) for _ in range(rng.randrange(1, 5))
        ]
        predicted_columns = rng.sample(columns, len(columns))
        predicted_columns[0] = rng.choice(
            [predicted_columns[0], rng.sample(predicted_columns[0], 4)]
        )
        gold, predicted = (
            [list(row) for row in zip(*side)] for side in (columns, predicted_columns)
        )
        execution = {
            "gold_rows": gold,
            "predicted_rows": rng.choice([predicted, predicted[::-1]]),
        }
        cases.append((rng.choice(["SELECT", "SELECT Order By"]), [execution]))
    edge_cases = [
        ([], []),
        ([[]], [[]]),
        ([[]], []),
        ([["a"]], [["a", "a"]]),
        ([None], [None]),
        ([], None),
    ]
    cases += [
        ("SELECT", [{"gold_rows": gold, "predicted_rows": predicted}])
        for gold, predicted in edge_cases
    ]
    cases += [("SELECT", None), ("SELECT", []), ("SELECT", [None])]

    expected = []
    for case_id, (sql, executions) in enumerate(cases):
        ordered = "order by" in sql.lower()
        matches = [
            brute_force_match(execution, ordered) for execution in executions or []
        ]
        expected.append(
            (
                case_id,
                ordered,
                len(matches),
                sum(matches),
                bool(matches) and all(matches),
            )
        )
    assert (
        rows(
            compute_execution_match(
                frame(CASE_SCHEMA, *[(i, *case) for i, case in enumerate(cases)])
            )
        )
        == expected
    )


def test_large_results_are_compared_by_column_name_and_as_multisets(frame):
    expected_df = frame("a int, b string", (1, "x"), (1, "x"), (2, None))
    candidates = {
        "renamed": frame("c string, d bigint", (None, 2), ("x", 1), ("x", 1)),
        "other bag": frame("a int, b string", (1, "x"), (2, None), (2, None)),
        "wrong row": frame("a int, b string", (1, "x"), (3, None)),
        "narrow": frame("a int", (1,)),
    }
    assert rows(compare_results(expected_df, candidates)) == [
        ("narrow", 0, 1, 0.5, False),
        ("other bag", 0, 0, 1.0, False),
        ("renamed", None, None, 0.0, True),
        ("wrong row", 1, 1, 0.0, False),
    ]
    assert rows(compare_results(expected_df.limit(0), {"empty": frame("a int")})) == [
        ("empty", 0, 0, 0.5, True)
    ]


@pytest.mark.parametrize(
    "theirs",
    [
        [(0, 0, 0), (1, 1, 0), (1, 0, 1), (0, 1, 1)],
        [(1, 1, 1), (1, 0, 0), (0, 1, 0), (0, 0, 1)],
        [(0, 0, 0), (0, 0, 1), (1, 1, 0), (1, 1, 1)],
    ],
)
def test_columns_with_identical_value_counts_are_disambiguated_by_rows(frame, theirs):
    gold = [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)]
    expected = any(sorted(zip(*order)) == gold for order in permutations(zip(*theirs)))
    assert (
        are_equivalent(
            frame("a int, b int, c int", *gold), frame("a int, b int, c int", *theirs)
        )
        == expected
    )


def test_mismatched_types_are_cast_or_counted_as_extra_rows(frame):
    candidates = {
        "spelled": frame("a string", ("1",), (None,)),
        "wordy": frame("a string", ("1",), ("one",), ("two",)),
        "fraction": frame("a double", (1.5,), (None,)),
    }
    assert rows(compare_results(frame("a int", (1,), (None,)), candidates)) == [
        ("fraction", 1, 1, 0.0, False),
        ("spelled", 0, 0, 1.0, True),
        ("wordy", 2, 1, 0.0, False),
    ]


@pytest.mark.parametrize(
    "columns, verdict, readings",
    [
        (["id AS a", "id % 7 + 1 AS b"], (20, 20, 0.0, False), 1),
        (["id AS a"], (0, 0, 0.5, False), 1),
        (["id AS b", "id % 7 AS a"], (13, 13, 0.0, True), 2),
    ],
)
def test_results_are_rescanned_only_to_verify_a_column_permutation(
    spark, columns, verdict, readings
):
    rows_read = spark.sparkContext.accumulator(0)
    source_df = (
        spark.sparkContext.range(20, numSlices=1)
        .map(lambda x: rows_read.add(1) or (x,))
        .toDF("id bigint")
    )
    report = compare_results(
        source_df.selectExpr("id AS a", "id % 7 AS b"),
        {"only": source_df.selectExpr(*columns)},
    )
    assert rows(report) == [("only", *verdict)]
    assert rows_read.value == 2 * 20 * readings


def test_column_permutation_is_detected_with_nulls_duplicates_and_mixed_types(frame):
    expected_rows = [(1, None), (1, None), (None, None), (2, 3)]
    swapped_rows = [row[::-1] for row in expected_rows]
    expected_df = frame("a int, b int", *expected_rows)
    candidates = {
        "swapped": frame("a int, b int", *swapped_rows),
        "swapped names": frame("b int, a int", *expected_rows),
        "other repeats": frame("a int, b int", *swapped_rows[1:], (3, 2)),
        "other pairs": frame(
            "a int, b int", (None, 1), (3, 1), (None, None), (None, 2)
        ),
        "wide": frame("a int, b int, c int", *[(*row, 0) for row in swapped_rows]),
        "empty": frame("a int, b int"),
    }
    for extra_candidates in ({}, {"fractions": frame("a double, b int", (0.5, 1))}):
        report = compare_results(expected_df, candidates | extra_candidates)
        assert rows(report.filter("equivalent"), "candidate") == [
            ("swapped",),
            ("swapped names",),
        ]
    map_df = frame("a map<string,int>", ({"k": 1},), (None,))
    assert rows(compare_results(map_df, {"same": map_df})) == [
        ("same", 0, 0, 1.0, True)
    ]


def test_row_parity_mismatch_in_ten_ambiguous_columns_needs_no_permutation_search(
    frame,
):
    even, odd = (
        [list(row) for row in product("01", repeat=10) if row.count("1") % 2 == parity]
        for parity in (0, 1)
    )
    assert rows(
        compute_execution_match(frame(CASE_SCHEMA, (1, "SELECT", [(even, odd)]))),
        "is_match",
    ) == [(False,)]


def test_context_precision_depends_on_gold_order(frame):
    cases_df = frame(
        "case_id int, gold_context array<string>, retrieved_context array<string>, predicted_context array<string>",
        (1, ["a", "b"], ["a", "b"], ["a", "c"]),
        (2, ["a", "b"], ["b", "a", None, "a"], []),
        (3, ["a", "b"], ["b", "a"], None),
        (4, None, None, None),
    )
    assert rows(compute_context_scores(cases_df)) == [
        (1, 1.0, 1.0, 0.5, 0.5, 1.0),
        (2, 1.0, 0.5, None, None, (2 / 2 + 2 / 4) / 2),
        (3, 1.0, 1.0, None, None, 0.5),
        (4, None, None, None, None, 0.0),
    ]
