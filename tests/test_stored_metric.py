"""Tests comparing metrics materialised by period with metrics recomputed from synthetic fact tables."""

import copy
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from facetwise import Manifest, ManifestError, SemanticLayer
from facetwise.operators.calendar import Calendar
from facetwise.sources.results import ResultCache
from tests.comparing import rows
from tests.test_layer import SHOP_MANIFEST, tables

__all__ = ["tables"]

CACHED_SHOP_MANIFEST = copy.deepcopy(SHOP_MANIFEST)
CACHED_SHOP_MANIFEST["metrics"][0].update(
    cached=True, storedGrain={"dimensions": ["town"], "timeUnit": "MONTH"}
)
# Declare the types so that SQL statements resolve without reading the fact tables' schemas.
TYPES = {
    "town": "VARCHAR",
    "is_large": "BOOLEAN",
    "revenue": "DOUBLE",
    "per_order": "DOUBLE",
}
for declared in (
    *CACHED_SHOP_MANIFEST["metrics"][0]["dimension"],
    *CACHED_SHOP_MANIFEST["metrics"][0]["measure"],
):
    declared["type"] = TYPES.get(declared["name"], "BIGINT")
JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)


@pytest.fixture
def shop_over(spark, tmp_path):
    return lambda source_tables, manifest=CACHED_SHOP_MANIFEST: SemanticLayer(
        spark, Manifest.from_json(manifest), source_tables, ResultCache(spark, tmp_path)
    )


def last_refreshed_periods(stored_metric):
    return [
        period for (period,) in rows(stored_metric.log().filter("is_latest"), "period")
    ]


def get_input_files(stored_metric):
    return set(stored_metric.query().by().inputFiles())


def test_rollups_match_recomputation_without_reading_fact_tables(
    spark, shop_over, tables
):
    shop_over(tables).stored_metric("trade").rebuild()
    uncached_layer = SemanticLayer(spark, Manifest.from_json(SHOP_MANIFEST), tables)
    cache_only_layer = shop_over({})
    for run_query in (
        lambda layer: layer.metric("trade").by(grain="YEAR"),
        lambda layer: layer.sql(
            "SELECT grades, per_order FROM trade WHERE town <> 'Brook'"
        ),
        lambda layer: layer.metric("trade", ["grades"]).over_calendar(
            Calendar("MONTH", JANUARY, MARCH), cumulative={"to_date": "grades"}
        ),
    ):
        assert rows(run_query(cache_only_layer)) == rows(run_query(uncached_layer))

    stored_metric = cache_only_layer.stored_metric("trade")
    for finer_grain_query in (
        lambda: stored_metric.query().by(grain="WEEK"),
        lambda: stored_metric.query(where="id > 1").by(),
    ):
        with pytest.raises(ManifestError, match="stored figures"):
            finer_grain_query()
    assert rows(shop_over(tables).metric("trade", ["orders"]).by("is_large")) == [
        (False, 3),
        (True, 1),
    ]


def test_refresh_overwrites_only_changed_periods_and_is_idempotent(
    spark, shop_over, tables
):
    stored_metric = shop_over(tables).stored_metric("trade")
    stored_metric.refresh()
    january_files = {
        path for path in get_input_files(stored_metric) if "2025-01-01" in path
    }
    assert (
        last_refreshed_periods(stored_metric) == [None, JANUARY, MARCH]
        and january_files
    )

    # Move the only March order to February and delete the order with a null date.
    updated_placed = F.when(
        F.col("id") == 3, F.lit("2025-02-28").cast("timestamp_ntz")
    ).otherwise(F.col("placed"))
    updated_tables = {
        **tables,
        "orders": tables["orders"]
        .filter("id < 4")
        .withColumn("placed", updated_placed),
    }
    changes_df = (
        tables["orders"]
        .filter("id > 2")
        .union(updated_tables["orders"].filter("id > 2"))
    )
    expected = rows(
        SemanticLayer(spark, Manifest.from_json(SHOP_MANIFEST), updated_tables)
        .metric("trade")
        .by("town", grain="MONTH")
    )
    stored_metric = shop_over(updated_tables).stored_metric("trade")
    for _ in range(2):
        stored_metric.refresh({"orders": changes_df})
        assert rows(stored_metric.query().by("town", grain="MONTH")) == expected
    assert last_refreshed_periods(stored_metric) == [
        None,
        date(2025, 2, 1),
        MARCH,
    ] and january_files < get_input_files(stored_metric)

    stored_metric = shop_over(
        {**updated_tables, "items": tables["items"].filter("price <> 40")}
    ).stored_metric("trade")
    stored_metric.refresh({"items": tables["items"].filter("price = 40")})
    assert last_refreshed_periods(stored_metric) == [JANUARY]
    assert rows(stored_metric.query(["revenue"]).by(grain="YEAR")) == [
        (datetime(2025, 1, 1), 60.0)
    ]


def test_cache_is_invalidated_by_definition_change_but_not_failed_refresh_or_unrelated_edit(
    shop_over, tables
):
    manifest = copy.deepcopy(CACHED_SHOP_MANIFEST)
    del manifest["metrics"][0]["measure"][1:]
    shop_over(tables, manifest).stored_metric("trade").rebuild()
    failing_items_df = tables["items"].withColumn(
        "price", F.raise_error(F.lit("made-up outage")).cast("double")
    )
    with pytest.raises(Exception, match="made-up outage"):
        shop_over({**tables, "items": failing_items_df}, manifest).stored_metric(
            "trade"
        ).refresh(days=[date(2025, 1, 20)])

    manifest["views"].append({"name": "unrelated", "statement": "SELECT 1"})
    assert rows(shop_over({}, manifest).metric("trade").by()) == [(100.0,)]
    manifest["models"][2]["columns"][1]["expression"] = "2 * price"
    assert rows(shop_over(tables, manifest).metric("trade").by()) == [(200.0,)]


def model(name, *columns, **calculated):
    calculated_columns = [
        {"name": field, "isCalculated": True, "expression": sql}
        for field, sql in calculated.items()
    ]
    source_columns = [{"name": column} for column in ("id", *columns)]
    return {
        "name": name,
        "tableReference": {"table": name},
        "primaryKey": "id",
        "columns": source_columns + calculated_columns,
    }


def monthly_metric(name, base_object, time_expr, place_expr, total_expr):
    return {
        "name": name,
        "baseObject": base_object,
        "dimension": [
            {"name": "place", "expression": place_expr},
            {"name": "moment", "expression": time_expr},
        ],
        "measure": [{"name": "total", "expression": total_expr}],
        "timeGrain": [
            {"name": "period", "refColumn": "moment", "dateParts": ["MONTH"]}
        ],
        "cached": True,
        "storedGrain": {"dimensions": ["place"], "timeUnit": "MONTH"},
    }


# The time dimension comes from a join: parcels use their trip's date, and depots their earliest trip's date.
HAULAGE_MANIFEST = {
    "catalog": "tests",
    "schema": "haulage",
    "models": [
        model("depots", "city"),
        model("trips", "parent", "left_at", origin="depots.city"),
        model("parcels", "parent", "weight"),
    ],
    "relationships": [
        {
            "name": f"of_{parent}",
            "models": [child, parent],
            "joinType": "MANY_TO_ONE",
            "condition": f"{child}.parent={parent}.id",
        }
        for child, parent in (("parcels", "trips"), ("trips", "depots"))
    ],
    "metrics": [
        monthly_metric(
            "freight", "parcels", "trips.left_at", "trips.origin", "sum(weight)"
        ),
        monthly_metric("openings", "depots", "min(trips.left_at)", "city", "count(*)"),
    ],
}
SCHEMAS = {
    "depots": "id long, city string",
    "trips": "id long, parent long, left_at date",
    "parcels": "id long, parent long, weight long",
}
FEBRUARY, MAY = date(2025, 2, 1), date(2025, 5, 1)
HAULAGE_ROWS = {
    "depots": [(1, "Ash"), (2, "Brook")],
    "trips": [(1, 1, JANUARY), (2, 1, MARCH), (3, 2, MAY)],
    "parcels": [(1, 1, 1), (2, 2, 10), (3, 2, 100), (4, 3, 1000), (5, 9, 10_000)],
}


@pytest.mark.parametrize(
    "metric, edited, old, new, periods",
    [
        (
            "freight",
            "trips",
            [(2, 1, MARCH)],
            [(2, 1, FEBRUARY)],
            [None, FEBRUARY, MARCH],
        ),
        ("freight", "trips", [(3, 2, MAY)], [(9, 2, MARCH)], [None, MARCH, MAY]),
        ("freight", "depots", [(1, "Ash")], [(1, "Aspen")], [JANUARY, MARCH]),
        ("openings", "trips", [(1, 1, JANUARY)], [], [MARCH, MAY]),
    ],
    ids=[
        "redated_parent",
        "deleted_and_added_parent",
        "two_steps_away",
        "aggregated_time",
    ],
)
def test_change_anywhere_on_join_path_refreshes_affected_periods(
    shop_over, frame, metric, edited, old, new, periods
):
    original_tables = {
        name: frame(SCHEMAS[name], *HAULAGE_ROWS[name]) for name in HAULAGE_ROWS
    }
    updated_tables = {
        **original_tables,
        edited: frame(
            SCHEMAS[edited],
            *(row for row in HAULAGE_ROWS[edited] if row not in old),
            *new,
        ),
    }
    shop_over(original_tables, HAULAGE_MANIFEST).stored_metric(metric).rebuild()
    stored_metric = shop_over(updated_tables, HAULAGE_MANIFEST).stored_metric(metric)
    stored_metric.refresh({edited: frame(SCHEMAS[edited], *old, *new)})

    uncached_layer = SemanticLayer(
        updated_tables[edited].sparkSession,
        Manifest.from_json(HAULAGE_MANIFEST),
        updated_tables,
    )
    assert rows(stored_metric.query().by("place", grain="MONTH")) == rows(
        uncached_layer.metric(metric).by("place", grain="MONTH")
    )
    assert last_refreshed_periods(stored_metric) == periods
