"""Tests for the date, JSON, numeric and text column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from facetwise.functions import dates, json, numbers, text


@pytest.fixture(scope="module")
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_truncate_ignores_session_time_zone_dst_gap(evaluate):
    berlin_dst_gap_ts = dates.moment("2025-03-30 02:34:56.789")
    assert evaluate(
        *[dates.truncate(berlin_dst_gap_ts, unit) for unit in dates.UNIT_INTERVALS]
    ) == [
        datetime(2025, 1, 1),
        datetime(2025, 1, 1),
        datetime(2025, 3, 1),
        datetime(2025, 3, 24),
        datetime(2025, 3, 30),
        datetime(2025, 3, 30, 2),
        datetime(2025, 3, 30, 2, 34),
        datetime(2025, 3, 30, 2, 34, 56),
    ]


def test_week_start_time_zone_offset_and_epoch_conversions(evaluate):
    sunday = dates.moment("2025-03-30 01:00:00")
    assert evaluate(
        dates.week_start(sunday),
        dates.week_start(sunday, sunday_first=True),
        dates.to_local_time(sunday, "Europe/Berlin"),
        dates.add_periods(sunday, -1, "month"),
        F.unix_seconds(dates.as_instant(sunday)),
        *[
            dates.from_epoch(F.lit(-1), unit)
            for unit in ("seconds", "millis", "micros")
        ],
    ) == [
        date(2025, 3, 24),
        date(2025, 3, 30),
        datetime(2025, 3, 30, 3),
        datetime(2025, 2, 28, 1),
        1743296400,
        *[
            datetime(1969, 12, 31, 23, 59, 59, micros)
            for micros in (0, 999_000, 999_999)
        ],
    ]


def test_periods_are_half_open_and_cross_year_boundaries():
    assert dates.Period.months_before(date(2024, 1, 31), 2) == dates.Period(
        date(2023, 11, 1), date(2024, 1, 1)
    )
    assert dates.Period.days_before(date(2024, 3, 1), 2) == dates.Period(
        date(2024, 2, 28), date(2024, 3, 1)
    )
    with pytest.raises(ValueError, match="Unknown time unit"):
        dates.normalize_time_unit("fortnight")


def test_rounded_ratio_rounds_exact_quotient(evaluate):
    pairs = [(201, 200), (-201, 200), (1, 3), (1, 0)]
    assert evaluate(*[numbers.rounded_ratio(F.lit(a), F.lit(b)) for a, b in pairs]) == [
        1.01,
        -1.01,
        0.33,
        None,
    ]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(frame):
    datasets = [
        [(1, None), (2, 3)],
        [(2, 3), (1, None)],
        [(None, 1), (2, 3)],
        [(1, None), (2, 3), (2, 3)],
    ]
    baseline, reordered, *others = (
        frame("a int, b int", *data).agg(numbers.fingerprint("a", "b")).first()
        for data in datasets
    )
    assert baseline == reordered and baseline not in others


def test_text_cleaning(evaluate):
    assert evaluate(
        text.strip(F.lit("\xa0\t a b\r\n")),
        text.split_list(F.lit(" a ;;\xa0; a;b")),
        text.is_true_string(F.lit(" TRUE ")),
        text.is_true_string(F.lit("yes")),
        text.sanitize_column_name(F.lit("1st (in/out)")),
        text.estimate_tokens(F.lit("😀" * 5)),
    ) == ["a b", ["a", "a", "b"], True, False, "col_1st__in/out_", 2]


def test_json_parse_returns_null_for_malformed_input_or_trailing_content(evaluate):
    payloads = [
        '{"a": 1}',
        '{"a": 1} x',
        '{"a": 1}, 2',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a":',
        "",
    ]
    assert (
        evaluate(*[F.to_json(json.parse(F.lit(payload))) for payload in payloads])
        == ['{"a":1}'] + [None] * 6
    )


@pytest.mark.parametrize(
    "read, expected",
    [
        (json.as_string, {'"a"': "a", "1": None, "null": None}),
        (json.lax_boolean, {"true": True, '"FALSE"': False, "1": None, '"yes"': None}),
        (
            json.lax_integer,
            {
                "-7": -7,
                '"007"': 7,
                '"-7"': None,
                "7.0": None,
                '"9223372036854775808"': None,
            },
        ),
        (json.lax_double, {"1.5": 1.5, '"2e1"': 20.0, '"NaN"': None, "true": None}),
    ],
)
def test_lenient_json_readers(evaluate, read, expected):
    assert evaluate(
        *[read(F.parse_json(F.lit(payload))) for payload in expected]
    ) == list(expected.values())
