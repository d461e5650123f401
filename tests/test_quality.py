"""Tests for data profiling, date parsing and relationship checks."""

from datetime import date

import pytest

from facetwise import Manifest, SemanticLayer
from facetwise.quality import queries
from facetwise.quality.profile import profile_tables
from facetwise.quality.text_dates import parse_dates
from facetwise.quality.text_keys import (
    find_candidate_columns,
    list_text_columns,
    find_text_relationships,
)
from facetwise.quality.validation import build_relationship_report
from tests.comparing import rows, read_table_rows


def test_approx_distinct_counts_are_within_five_percent(spark, sample_dir):
    records = read_table_rows(sample_dir, "learning_records")
    for name, row_count, null_count, estimate in queries.profile_columns_approx(
        spark, sample_dir
    ).collect():
        values = [row[name] for row in records if row[name] is not None]
        assert (row_count, null_count) == (len(records), len(records) - len(values))
        assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))


def test_distinct_count_normalizes_signed_zero_and_nan(frame):
    table = frame(
        "x double, s string",
        (0.0, ""),
        (-0.0, "a"),
        (float("nan"), "A"),
        (float("nan"), " "),
        (None, "b"),
    )
    profile = profile_tables({"t": table})
    assert rows(profile, "position", "null_count", "distinct_count", "is_unique") == [
        (1, 1, 2, False),
        (2, 0, 5, True),
    ]


def test_validates_relationship_with_composite_key(spark, frame):
    models = [
        {
            "name": name,
            "tableReference": {"table": name},
            "columns": [{"name": "x"}, {"name": "y"}],
        }
        for name in "ab"
    ]
    relationship = {
        "name": "r",
        "models": ["a", "b"],
        "joinType": "ONE_TO_ONE",
        "condition": "a.x = b.y AND b.x = a.y",
    }
    tables = {
        "a": frame("x int, y int", (1, 2), (1, 2), (2, 1), (1, None)),
        "b": frame("x int, y int", (2, 1), (None, 1)),
    }
    layer = SemanticLayer(
        spark,
        Manifest.from_json({"models": models, "relationships": [relationship]}),
        tables,
    )
    assert rows(build_relationship_report(layer, layer.manifest.relationships[0])) == [
        ("r", 1, 1, 1, 2, 1, 2, "MANY_TO_ONE", False)
    ]


def test_parses_date_strings_into_column_and_quarantines_invalid_values(
    spark, frame, store
):
    valid_dates = {
        " 2024-02-29 ": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "1/02/0001": date(1, 2, 1),
    }
    invalid_dates = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        "2024-02-09\n",
        "1/2/24",
        "1/13/2024",
        "١/2/2024",
        "\t",
    ]
    raw_values = [*valid_dates, None, "  ", *invalid_dates]
    columns = [{"name": "id"}, {"name": "typed", "expression": '"as typed"'}]
    people = {
        "name": "people",
        "tableReference": {"table": "t"},
        "primaryKey": "id",
        "columns": columns,
    }
    tables = {"t": frame("id int, `as typed` string", *enumerate(raw_values))}
    layer = SemanticLayer(spark, Manifest.from_json({"models": [people]}), tables)

    parsed = parse_dates(
        layer, "people", "typed", ["yyyy-MM-dd", "d/M/yyyy"], "born", store
    )
    statuses = [
        ("parsed", 1),
        ("parsed", 1),
        ("parsed", 2),
        *[("missing", None)] * 2,
        *[("unreadable", None)] * 8,
    ]
    assert [
        row[1:] for row in rows(parsed.report, "id", "status", "pattern_no")
    ] == statuses
    assert (
        dict(
            rows(
                parsed.layer.sql(
                    "SELECT typed, born FROM people WHERE born IS NOT NULL"
                )
            )
        )
        == valid_dates
    )
    assert rows(store.read("quarantine")) == list(enumerate(invalid_dates, start=5))
    with pytest.raises(ValueError, match="must have a year"):
        parse_dates(layer, "people", "typed", ["d/M/yy"], "born", store)


def test_detects_text_join_keys_at_threshold_and_skips_free_text(spark):
    def make_table(num_rows, **columns):
        return spark.range(num_rows).selectExpr(
            "id", *(f"{sql} AS `{name}`" for name, sql in columns.items())
        )

    tables = {
        "parents": make_table(
            20_000,
            code="concat('k', id)",
            remark="md5(string(id))",
            kind="if(id < 5, 'a', '')",
        ),
        "children": make_table(
            10_000,
            code="concat(if(id < 500, 'gone', 'k'), id)",
            nearly="concat(if(id < 501, 'lost', 'k'), id)",
            spelled="elt(int(id % 3) + 1, 'K1', 'k1 ', 'b')",
            **{"a.list": "array(concat('k', id % 7), NULL, '')"},
            unset="string(NULL)",
        ),
    }
    candidates = find_candidate_columns(tables, list_text_columns(tables), 0.95)
    assert [column.column for column in candidates] == [
        "code",
        "code",
        "nearly",
        "a.list",
    ]
    assert rows(find_text_relationships(tables)) == [
        ("children", "a.list", "parents", "code", 7, 1.0, 7 / 20_000, "MANY_TO_ONE", 1),
        ("children", "code", "parents", "code", 9500, 0.95, 0.475, "ONE_TO_ONE", 1),
    ]
