"""Tests for chart sampling, series and specifications."""

import json
from collections import Counter

from facetwise.charts import queries
from facetwise.charts.points import compute_chart_points
from facetwise.charts.samples import draw_random_sample
from tests.comparing import rows, read_table_rows

# Column names and types of a synthetic query result that covers every field type.
HEADER = (["day", "town", "sales", "costs"], ["DATE", "VARCHAR", "BIGINT", "DOUBLE"])


def chart(chart_type, mark, fold=None, **fields):
    """Build a mock JSON model response containing a chart specification."""
    spec = {
        "mark": mark,
        "encoding": {channel: {"field": field} for channel, field in fields.items()},
    }
    transform = (
        {"transform": [{"fold": fold, "as": ["name", "amount"]}]} if fold else {}
    )
    return json.dumps(
        {
            "reasoning": "Why not",
            "chart_type": chart_type,
            "chart_schema": spec | transform,
        }
    )


def test_samples_contain_distinct_source_rows_for_every_result(spark, rough_dir):
    columns = ("content_kind", "record_id", "created_at", "seconds_taken")
    records = {
        tuple(row[name] for name in columns)
        for row in read_table_rows(rough_dir, "learning_records")
    }
    sample = queries.chart_sample_rows(spark, rough_dir).collect()
    assert len(
        {tuple(row[name] for name in columns) for row in sample} & records
    ) == len(sample)
    group_sizes = Counter(record[0] for record in records)
    expected = [
        (kind, size, i + 1)
        for kind, size in group_sizes.items()
        for i in range(min(size, 15))
    ]
    assert Counter(
        (row.content_kind, row.result_rows, row.sample_no) for row in sample
    ) == Counter(expected)


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(30_000).selectExpr("id div 30 AS result", "id % 30 AS row")
    sampled_rows = rows(draw_random_sample(df, ["result"], "row"))
    assert all(
        430 < count < 570
        for count in Counter(row for _, row, _ in sampled_rows).values()
    )
    assert (
        rows(draw_random_sample(df.repartition(5), ["result"], "row")) == sampled_rows
    )
    assert rows(draw_random_sample(df, ["result"], "row", seed=1)) != sampled_rows


def test_chart_points_handle_missing_and_malformed_input(frame):
    def nominal_encoding(field):
        return {"field": field, "type": "nominal"}

    fold_spec = {
        "transform": [{"fold": ["a", "gone"], "as": ["b", "amount"]}],
        "encoding": {
            "x": {"field": "day", "type": "temporal", "timeUnit": "year"},
            "y": {"field": "amount"},
        },
    }
    fold_spec["encoding"]["color"] = nominal_encoding("b")
    pie_spec = {
        "encoding": {
            "theta": {"field": "b"},
            "y": nominal_encoding("a"),
            "x": 5,
            "color": None,
        },
        "transform": "none",
    }
    result_rows = [
        ["2025-01-02", "1.5", "7"],
        ["2025-09-09", "NaN", "1e999"],
        None,
        ["2025-01-02", "1.5"],
        [],
    ]
    specs = [
        json.dumps(fold_spec),
        json.dumps(pie_spec),
        json.dumps(pie_spec)[:-1],
        "[]",
        None,
    ]
    schema = "chart int, spec string, column_names array<string>, result_rows array<array<string>>"
    charts_df = frame(
        schema,
        *(
            (n, spec, ["day", "a", "b", "a"], result_rows)
            for n, spec in enumerate(specs)
        ),
        (9, "{}"),
    )
    assert rows(compute_chart_points(charts_df, "chart", "spec", max_categories=2)) == [
        (0, None, None, "a", 1, None, 2, True),
        (0, None, None, "gone", 1, None, 2, True),
        (0, "2025", None, "a", 3, 3.0, 2, True),
        (0, "2025", None, "gone", 3, None, 2, True),
        (1, None, None, None, 4, 7.0, 3, False),
    ]
