"""Tests for concurrency levels and peaks on synthetic intervals, using a per-minute brute-force reference."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from facetwise.operators.concurrency import levels, compute_concurrency_by_period
from tests.comparing import sort_values, rows

# On this date, 02:00-03:00 falls in the DST gap of the test session's time zone.
START = datetime(2025, 3, 30)


def at(minute):
    return None if minute is None else START + timedelta(minutes=minute)


def brute_force(spans):
    horizon = (max(start for _, start, _ in spans if start is not None) // 60 + 1) * 60
    counts_by_hour = defaultdict(Counter)
    for group, start, end in spans:
        for minute in range(
            horizon if start is None else start,
            min(horizon if end is None else end, horizon),
        ):
            counts_by_hour[group, minute // 60 * 60][minute] += 1
    return sort_values(
        (
            group,
            at(hour),
            max(load.values()),
            at(max(sorted(load), key=load.get)),
            60 * len(load),
            60 * load.total(),
        )
        for (group, hour), load in counts_by_hour.items()
    )


def test_peak_concurrency_matches_brute_force(frame, any_split):
    rng = random.Random(1)
    starts = [rng.randrange(400) for _ in range(200)]
    spans = [
        (
            rng.choice([1, 1, 1, 2, None]),
            start,
            start + rng.choice([-5, 0, 1, 7, 60, 130]),
        )
        for start in starts
    ]
    spans += [
        (3, 30, 60),
        (3, 60, 120),
        (4, 90, None),
        (4, None, 95),
        (4, 100, 4_000_000_000),
        (5, 9, 9),
        *spans[:9],
    ]
    df = frame(
        "team int, began timestamp_ntz, ended timestamp_ntz",
        *((g, at(a), at(b)) for g, a, b in spans),
    )
    assert rows(
        compute_concurrency_by_period(df, ["team"], "began", "ended", "HOUR")
    ) == brute_force(spans)


def test_levels_row_count_is_linear_in_overlapping_intervals(spark):
    burst_df = spark.range(100_000).selectExpr("id AS low", "id + 100000 AS high")
    assert rows(
        levels(burst_df, [], "low", "high").selectExpr("count(*)", "max(level)")
    ) == [(199_999, 100_000)]
