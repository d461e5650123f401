"""Tests comparing the generic operators with brute-force results, with and without skew handling."""

import random
from datetime import date, datetime
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetwise.operators import joins
from facetwise.operators.calendar import Calendar, expand_interval, fill_calendar
from facetwise.operators.intervals import Span, overlap_join
from facetwise.operators.nearest import DIMENSIONS_SETTING, nearest
from facetwise.operators.nested import flatten_structs
from facetwise.operators.ordered import with_running_aggregates, with_previous_values
from facetwise.operators.skew import find_hot_keys
from facetwise.session import configured
from tests.comparing import sort_values, get_physical_plan, rows
from tests.conftest import FORCE_SKEW_HANDLING_CONF

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
EVENTS = [
    (
        None if n % 7 == 0 else "hot" if n % 2 else f"k{n % 5}",
        n,
        None if n % 4 == 0 else n,
    )
    for n in range(3000)
]


@pytest.fixture(scope="module")
def events(frame):
    return frame(
        "key string, place int, value int",
        *random.Random(0).sample(EVENTS, len(EVENTS)),
    )


def test_detects_hot_keys_only_above_skew_threshold(spark, events):
    assert find_hot_keys(events, ["key"]) is None
    with configured(spark, FORCE_SKEW_HANDLING_CONF):
        assert len(find_hot_keys(events, ["key"]).hashes) == 2
        assert find_hot_keys(events, ["place"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, frame, events, how):
    labels = frame(
        "key string, label int",
        ("hot", 1),
        ("hot", 2),
        ("k1", 3),
        (None, 4),
        ("other", 5),
    )
    with configured(spark, FORCE_SKEW_HANDLING_CONF):
        assert rows(joins.salted_join(events, labels, ["key"], how)) == rows(
            events.join(labels, "key", how)
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, frame, events):
    conf = {
        **FORCE_SKEW_HANDLING_CONF,
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, conf):
        joined = joins.salted_join(events, frame("key string", ("hot",)), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_aqe_splits_skewed_join_with_repartitioned_aggregate(spark):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    totals = spark.range(1000).groupBy(F.expr("id % 100 AS key")).count()
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, {**NO_BROADCAST_CONF, **small_partition_conf}):
        joined = facts.join(joins.repartition_for_skew_join(totals), "key", "left")
        assert joined.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined)


def test_lookup_above_broadcast_threshold_returns_same_rows(
    spark, frame, events, monkeypatch
):
    lookup = frame("key string, size int", ("hot", 1), ("k1", 2))
    expected = rows(joins.broadcast_or_salted_join(events, lookup, ["key"], "left"))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    with configured(spark, {**FORCE_SKEW_HANDLING_CONF, **NO_BROADCAST_CONF}):
        shuffled = joins.broadcast_or_salted_join(events, lookup, ["key"], "left")
        assert rows(shuffled) == expected and "Broadcast" not in get_physical_plan(
            shuffled
        )


def test_running_aggregates_and_previous_values_match_brute_force(events, any_split):
    running_sums = {}
    prev_positions = {}
    prev_values = {}
    for key in {key for key, _, _ in EVENTS}:
        positions, values = zip(
            *[(pos, value) for event_key, pos, value in EVENTS if event_key == key]
        )
        totals = accumulate(
            values,
            lambda total, value: total if value is None else (total or 0) + value,
        )
        running_sums |= dict(zip(positions, totals))
        prev_positions |= dict(zip(positions, (None, *positions)))
        prev_values |= {
            pos: [v for v in values[max(n - 3, 0) : n] if v is not None]
            for n, pos in enumerate(positions)
        }

    def collect_results(df):
        return dict(df.select("place", "result").collect())

    assert (
        collect_results(
            with_running_aggregates(
                events, ["key"], ["place"], {"result": ("sum", "value")}
            )
        )
        == running_sums
    )
    assert (
        collect_results(
            with_running_aggregates(
                events, ["key"], ["place"], {"result": ("max", "place")}, exclusive=True
            )
        )
        == prev_positions
    )
    assert (
        collect_results(
            with_previous_values(
                events, ["key"], ["place"], F.col("value"), 3, "result"
            )
        )
        == prev_values
    )


def test_tied_rows_share_running_total(frame):
    scores = frame("score int, n int", (3, 1), (2, 2), (2, 4))
    assert rows(
        with_running_aggregates(scores, [], [F.desc("score")], {"total": ("sum", "n")}),
        "total",
    ) == [(1,), (7,), (7,)]


def test_range_join_handles_unbounded_overlapping_and_reversed_ranges(frame):
    values = [-1e300, 0.0, 5.0, 9.99, 10.0, float("inf"), None]
    bounds = [(None, 0.0), (0.0, 10.0), (5.0, None), (7.0, 3.0), (None, None)]
    in_range = F.expr("(lo IS NULL OR lo <= v) AND (hi IS NULL OR v < hi)")
    points = frame("v double", *zip(values))
    ranges = frame("lo double, hi double", *bounds)
    joined = overlap_join(
        points,
        ranges,
        Span("v", "v"),
        Span("lo", "hi", frozenset(["lo", "hi"])),
        in_range,
    )
    expected = [
        (v, lo, hi)
        for v in values[:-1]
        for lo, hi in bounds
        if (lo is None or lo <= v) and (hi is None or v < hi)
    ]
    assert rows(joined) == sort_values(expected)


def test_expands_intervals_to_overlapping_months(frame):
    intervals = frame(
        "id int, start date, end date",
        (1, date(2025, 1, 31), date(2025, 3, 1)),
        (2, date(2025, 3, 5), date(2025, 2, 28)),
        (3, None, date(2025, 2, 28)),
    )
    months = expand_interval(intervals, "start", "end", "MONTH", "month")
    assert rows(months, "id", "month") == [
        (1, datetime(2025, month, 1)) for month in (1, 2, 3)
    ]


def test_calendar_fills_every_hour_for_every_series(spark, frame):
    calendar = Calendar("HOUR", "2025-03-30 01:00:00", "2025-03-30 03:00:00")
    hours = [datetime(2025, 3, 30, hour) for hour in (1, 2, 3)]
    totals = frame(
        "name string, hour timestamp_ntz, n int",
        ("a", hours[1], 5),
        (None, datetime(2020, 1, 1), 9),
    )
    assert rows(calendar.spine(spark, "hour")) == list(zip(hours))
    assert rows(fill_calendar(totals, ["name"], "hour", calendar)) == [
        *[(None, hour, None) for hour in hours],
        *zip("aaa", hours, (None, 5, None)),
    ]


def test_flatten_structs_sanitizes_names_and_rejects_collisions(frame):
    nested = frame(
        "a struct<`b c`: int, d: struct<e: int>>", ({"b c": 1, "d": None},), (None,)
    )
    flat = flatten_structs(nested)
    assert flat.columns == ["a_b_c", "a_d_e"] and rows(flat) == [
        (None, None),
        (1, None),
    ]
    with pytest.raises(ValueError, match="two columns"):
        flatten_structs(nested.withColumn("a_d_e", F.lit(1)))


def test_nearest_matches_brute_force(spark, frame, any_split):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 8)).astype(np.float32)
    # A third of the documents are exact or scaled duplicates of one vector, and 20 more are near-duplicates.
    vectors[::3] = vectors[0] * 2.0 ** rng.integers(-3, 3, size=(50, 1))
    vectors[1:60:3] = vectors[0] + rng.normal(size=(20, 8)) * 1e-6
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0] * 7,
        [None] + [1.0] * 7,
        [float("nan")] * 8,
        [float("inf")] * 8,
    ]
    documents = [
        (500 - n, n % 10 // 9, vector) for n, vector in enumerate(vectors.tolist())
    ]
    queries = [
        (n, n % 3, vector)
        for n, vector in enumerate(rng.normal(size=(45, 8)).astype(np.float32).tolist())
    ]

    expected = []
    for query_id, scope, query in queries:
        scores = {
            doc_id: (
                1
                + np.dot(query, vector) / np.linalg.norm(query) / np.linalg.norm(vector)
            )
            / 2
            for doc_id, doc_scope, vector in documents
            if doc_scope == scope
        }
        top_ids = sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[:5]
        expected += [
            (query_id, rank, doc_id, pytest.approx(scores[doc_id]))
            for rank, doc_id in enumerate(top_ids, 1)
        ]

    invalid_rows = [
        (1000 + n, 0, vector) for n, vector in enumerate(invalid_vectors)
    ] + [(2000, None, [1.0] * 8)]
    with configured(spark, {DIMENSIONS_SETTING: "8"}):
        result = nearest(
            frame(
                "id bigint, scope bigint, embedding array<float>",
                *queries,
                *invalid_rows,
            ),
            frame(
                "doc_id bigint, scope int, embedding array<float>",
                *documents,
                *invalid_rows,
            ),
            "id",
            ["scope"],
            k=5,
        )
        assert rows(result, "id", "rank", "doc_id", "score") == expected


def test_broadcast_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = joins.bloom_filter_rows(
        spark.range(50_000), [F.col("id")], spark.range(0, 50_000, 10), blocks=1250
    )
    assert (
        filtered.filter("id % 10 = 0").count() == 5000
        and filtered.count() < 5000 + 0.02 * 45_000
    )


@pytest.mark.parametrize("wanted", [0, 3, joins.MAX_LISTED_KEYS + 1])
def test_filters_rows_by_small_and_large_key_sets(spark, wanted):
    keys = (
        spark.range(2 * wanted)
        .selectExpr("id DIV 2 AS key")
        .union(spark.sql("SELECT NULL"))
    )
    result = joins.among(
        spark.range(2000).selectExpr("-id AS value", "id AS key"), "key", keys
    )
    assert rows(result) == sort_values((-key, key) for key in range(wanted))
