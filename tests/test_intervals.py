"""Tests for interval overlap joins on synthetic data, using a brute-force pairwise reference."""

import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from facetwise import Manifest, SemanticLayer
from facetwise.marts.queries import related_by_overlap
from facetwise.operators.intervals import Span, overlap_join
from facetwise.plans.paths import Hop
from tests.comparing import sort_values, get_physical_plan, rows
from tests.test_layer import link, model

LEFT = Span("a", "b", frozenset("ab"))
RIGHT = Span("c", "d", frozenset("d"))


def test_overlap_join_returns_each_pair_once_for_any_bounds(frame, any_split):
    rng = random.Random(0)

    def generate_interval():
        start = rng.choice([5.0, 5.0, float(rng.randrange(100)), rng.gauss(50, 0.001)])
        edge_values = [None, float("inf"), -float("inf"), 1e308, start - 3]
        bounds = (start, start + rng.choice([0, 1, 10 ** rng.uniform(-6, 2)]))
        return tuple(
            rng.choice(edge_values) if rng.random() < 0.1 else bound for bound in bounds
        )

    left, right = ([(n, *generate_interval()) for n in range(300)] for _ in range(2))
    condition = F.expr(
        "(a IS NULL OR d IS NULL OR a < d) AND c IS NOT NULL AND (b IS NULL OR c <= b)"
    )
    input_dfs = frame("l int, a double, b double", *left), frame(
        "r int, c double, d double", *right
    )
    expected = [
        (left_id, right_id)
        for left_id, a, b in left
        for right_id, c, d in right
        if (a is None or d is None or a < d) and c is not None and (b is None or c <= b)
    ]
    assert rows(overlap_join(*input_dfs, LEFT, RIGHT, condition), "l", "r") == expected


def test_outlier_and_unbounded_ends_do_not_skew_bins(spark):
    start = "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 MINUTE"
    end = f"CASE id WHEN 0 THEN TIMESTAMP_NTZ '9999-12-31' WHEN 1 THEN NULL ELSE {start} + INTERVAL 90 SECOND END"
    intervals_df = spark.range(20_000).selectExpr(f"{start} AS a", f"{end} AS b")
    join_args = (intervals_df, intervals_df.toDF("c", "d"), LEFT, RIGHT)
    candidates_df = overlap_join(*join_args, F.lit(True))
    overlap_count = candidates_df.filter(
        "(d IS NULL OR a < d) AND (b IS NULL OR c < b)"
    ).count()
    assert (
        overlap_count == 7 * 20_000 - 12 and candidates_df.count() < 3 * overlap_count
    )
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(candidates_df))


def test_overlap_relationship_supports_joins_and_aggregates_from_either_side(
    spark, frame
):
    rng = random.Random(1)
    base_date = date(2025, 1, 1)
    starts = [base_date + timedelta(rng.randrange(60)) for _ in range(80)]
    ends = [
        rng.choice([None, date.max, start, *[start + timedelta(3)] * 9])
        for start in starts
    ]
    stays, leases = (
        list(zip(range(40), starts[part], ends[part]))
        for part in (slice(40), slice(40, 80))
    )
    condition = """stays.first < coalesce(leases.last, DATE '9999-12-31')
                   AND (leases.first <= stays.last OR stays.last IS NULL)"""
    manifest = {
        "models": [
            model(name, "id", "id", "first", "last") for name in ("stays", "leases")
        ],
        "relationships": [link("during", "stays leases", "MANY_TO_MANY", condition)],
    }
    schema = "id int, first date, last date"
    tables = {"stays": frame(schema, *stays), "leases": frame(schema, *leases)}
    layer = SemanticLayer(spark, Manifest.from_json(manifest), tables)

    pairs = [
        (s[0], t[0])
        for s in stays
        for t in leases
        if s[1] < (t[2] or date.max) and t[1] <= (s[2] or date.max)
    ]
    assert rows(layer.related("stays", "during", ["id"], {"lease": "id"})) == pairs
    counts = [
        (lease_id, sum(matched_id == lease_id for _, matched_id in pairs))
        for lease_id in range(40)
    ]
    assert (
        rows(layer.select("leases", {"id": "id", "stays": "count(during.id)"}))
        == counts
    )


@pytest.mark.parametrize(
    "condition, spans",
    [
        ("s.id < t.id AND s.a < t.d AND t.c < s.b", (Span("a", "b"), Span("c", "d"))),
        ("s.a BETWEEN t.c AND coalesce(t.d, s.a)", (Span("a", "a"), RIGHT)),
        ("s.a < t.d AND (t.id IS NULL OR t.c < s.b)", None),
        ("s.a < t.d AND NOT (s.b IS NULL OR t.c < s.b)", None),
        ("s.a < t.d OR t.c < s.b", None),
    ],
)
def test_spans_are_inferred_only_from_required_predicates(condition, spans):
    assert Hop("link", "s", "t", True, condition).spans == spans


def test_overlap_excludes_adjacent_and_zero_duration_calls_but_includes_unbounded_calls(
    spark, frame, tmp_path
):
    base_time = datetime(2025, 3, 30, 2, 30)
    max_duration_ms = 2**63 - 1
    calls = [
        ("a", 1, base_time, 10),
        ("b", 1, base_time + timedelta(milliseconds=10), 5),
        ("c", 2, base_time + timedelta(microseconds=9500), max_duration_ms),
        ("d", 3, base_time + timedelta(milliseconds=1), 0),
        ("e", 3, base_time + timedelta(days=1), -max_duration_ms),
    ]
    calls_df = frame(
        "request_id string, project_id long, created_at timestamp_ntz, duration_ms long",
        *calls,
    )
    calls_df.withColumn("api_type", F.lit("RUN_SQL")).write.parquet(
        str(tmp_path / "api_history.parquet")
    )
    unmatched_rows = [(request_id, 0, 0, 0.0, None) for request_id in "de"]
    expected = [
        ("a", 1, 1, 0.5, "c"),
        ("b", 1, 1, 5.0, "c"),
        ("c", 2, 1, 5.5, "a"),
        *unmatched_rows,
    ]
    assert rows(related_by_overlap(spark, str(tmp_path))) == sort_values(expected)
