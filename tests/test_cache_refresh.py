"""Tests for incremental cache refresh from changed source rows against a full recompute, using synthetic tables."""

import pytest
from pyspark.sql import functions as F

from facetwise import Manifest, ManifestError, SemanticLayer
from facetwise.service.cache_refresh import refresh_cache
from facetwise.sources.results import ResultCache
from facetwise.sources.workspace import checkpoint
from tests.comparing import rows
from tests.test_stored_metric import (
    FEBRUARY,
    HAULAGE_MANIFEST,
    HAULAGE_ROWS,
    MARCH,
    SCHEMAS,
    monthly_metric,
)

OLD, NEW = (2, 1, MARCH), (2, 2, FEBRUARY)


def derived_model(name, **kwargs):
    columns = [{"name": column} for column in ("id", "parent", "left_at")]
    return {"name": name, "primaryKey": "id", "columns": columns, **kwargs}


def monthly_count_metric(name, base_object):
    return monthly_metric(name, base_object, "left_at", "parent", "count(*)")


# Downstream objects are declared before their upstream dependencies.
DEPENDENCY_MANIFEST = {
    **HAULAGE_MANIFEST,
    "models": [
        derived_model("timetable", baseObject="later_trips", cached=True),
        derived_model(
            "later_trips", refSql="SELECT * FROM trips WHERE id > 1", cached=True
        ),
        derived_model(
            "first_trips",
            refSql="SELECT min(id) id, parent, min(left_at) left_at FROM trips GROUP BY parent",
        ),
        {**HAULAGE_MANIFEST["models"][0], "cached": True},
        *HAULAGE_MANIFEST["models"][1:],
    ],
    "metrics": [
        monthly_count_metric("departures", "timetable"),
        monthly_count_metric("debuts", "first_trips"),
        {**monthly_count_metric("traffic", "all_trips"), "storedGrain": None},
        HAULAGE_MANIFEST["metrics"][0],
    ],
    "views": [
        {"name": "all_trips", "statement": "SELECT id, parent, left_at FROM trips"}
    ],
}


@pytest.fixture
def before(frame):
    return {name: frame(SCHEMAS[name], *HAULAGE_ROWS[name]) for name in HAULAGE_ROWS}


@pytest.fixture
def after(frame, before):
    return {
        **before,
        "trips": frame(
            SCHEMAS["trips"],
            *(NEW if row == OLD else row for row in HAULAGE_ROWS["trips"])
        ),
    }


@pytest.fixture
def layer_over(spark, tmp_path):
    return lambda tables: SemanticLayer(
        spark,
        Manifest.from_json(DEPENDENCY_MANIFEST),
        tables,
        ResultCache(spark, tmp_path),
    )


def answers(layer):
    metric_dfs = [
        layer.metric(name).by("place", grain="MONTH")
        for name in ("departures", "debuts", "freight")
    ]
    return [
        rows(df)
        for df in (
            *metric_dfs,
            layer.table("timetable"),
            layer.sql("SELECT place, total FROM traffic"),
        )
    ]


def test_refresh_is_minimal_and_follows_dependency_order(
    spark, frame, layer_over, before, after
):
    stale_results = answers(layer_over(before))
    layer = layer_over(after)
    outcomes_df = refresh_cache(layer, {"trips": frame(SCHEMAS["trips"], OLD, NEW)})
    assert rows(outcomes_df) == [
        ("debuts", "whole", None, None),
        ("departures", "periods", 2, None),
        ("depots", "unchanged", None, None),
        ("freight", "periods", 3, None),
        ("later_trips", "whole", None, None),
        ("timetable", "whole", None, None),
        ("traffic", "expired", None, None),
    ]
    expected = answers(SemanticLayer(spark, layer.manifest, after))
    assert answers(layer) == expected and all(
        old != new for old, new in zip(stale_results, expected)
    )

    outcomes_df = refresh_cache(layer, {"parcels": None}).filter(
        "outcome <> 'unchanged'"
    )
    assert rows(outcomes_df, "item", "outcome") == [("freight", "whole")]
    with pytest.raises(ManifestError, match="reads the table 'trisp'"):
        refresh_cache(layer, {"trisp": None})


def test_failed_refresh_keeps_cached_result_and_skips_only_dependents(
    layer_over, before
):
    cached_rows = rows(layer_over(before).table("timetable"))
    failing_df = before["trips"].withColumn(
        "left_at", F.raise_error(F.lit("made-up outage")).cast("date")
    )
    layer = layer_over({**before, "trips": failing_df})
    outcomes = {
        row.item: row
        for row in refresh_cache(layer, {"trips": None, "depots": None}).collect()
    }
    expected = {"later_trips": "failed", "departures": "skipped", "depots": "whole"}
    assert {name: outcomes[name].outcome for name in expected} == expected
    assert (
        "made-up outage" in outcomes["later_trips"].error
        and rows(layer.table("timetable")) == cached_rows
    )


def test_refreshing_metric_invalidates_its_other_grains(layer_over, before, after):
    query = "SELECT place, total FROM traffic"
    assert (
        rows(layer_over(before).sql(query))
        == rows(layer_over(after).sql(query))
        == [(1, 2), (2, 1)]
    )
    layer_over(after).table("traffic", refresh=True)
    assert (
        rows(layer_over(after).sql(query))
        == rows(layer_over(before).sql(query))
        == [(1, 1), (2, 2)]
    )


@pytest.mark.parametrize(
    "statement, is_followed",
    [
        ("SELECT id, explode(array(parent, 9)) parent, left_at FROM trips", True),
        (
            "SELECT * FROM trips UNION ALL SELECT -id, parent, left_at + 40 FROM trips",
            True,
        ),
        (
            "SELECT id, parent, lag(left_at) OVER (PARTITION BY parent ORDER BY id) left_at FROM trips",
            False,
        ),
        ("SELECT * FROM trips WHERE left_at = (SELECT max(left_at) FROM trips)", False),
        ("SELECT * FROM trips ORDER BY left_at LIMIT 2", False),
        (
            "SELECT id, parent, NULL left_at FROM parcels WHERE parent NOT IN (SELECT id FROM trips)",
            False,
        ),
        ("SELECT id, parent, NULL left_at FROM parcels AS trips", False),
    ],
)
def test_changes_propagate_only_through_row_wise_statements(
    spark, frame, before, statement, is_followed
):
    manifest = Manifest.from_json(
        {"models": [derived_model("chosen", refSql=statement)]}
    )
    changes = {"trips": checkpoint(frame(SCHEMAS["trips"], OLD, NEW))}
    assert (
        SemanticLayer(spark, manifest, before).rows_from("chosen", changes) is not None
    ) == is_followed
