"""Tests for the semantic layer, using a synthetic shop dataset small enough to verify by hand."""

import copy
import random
import re
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from facetwise import Manifest, ManifestError, SemanticLayer, usable_part
from facetwise.marts import open_mart
from facetwise.operators.calendar import Calendar
from facetwise.plans.calculated import Calculation
from facetwise.plans.expressions import to_spark_sql
from facetwise.plans.statements import Step, build_chained_statement
from facetwise.plans.types import to_spark_type
from facetwise.session import configured
from facetwise.sources.results import ResultCache
from tests.comparing import get_physical_plan, rows, read_table_rows
from tests.exchanges import find_operators, capture_plan_operators


def model(name, primary_key, *columns):
    fields = [
        {"name": column} if isinstance(column, str) else column for column in columns
    ]
    return {
        "name": name,
        "tableReference": {"table": name},
        "primaryKey": primary_key,
        "columns": fields,
    }


def calculated(name, expression):
    return {"name": name, "isCalculated": True, "expression": expression}


def link(name, models, join_type, condition):
    return {
        "name": name,
        "models": models.split(),
        "joinType": join_type,
        "condition": condition,
    }


SHOP_MANIFEST = {
    "catalog": "demo",
    "schema": "shop",
    "unknownMember": True,
    "macros": [
        {"name": "doubled", "definition": "(x DOUBLE) => 2 * x"},
        {"name": "gross", "definition": "(x DOUBLE) => doubled(x) + 1"},
    ],
    "models": [
        model(
            "buyers",
            "id",
            "id",
            {"name": "home town", "type": "VARCHAR", "expression": '"town"'},
        ),
        model(
            "orders",
            "id",
            *"id buyer_id payer_id placed".split(),
            {"name": "payer", "type": "buyers", "relationship": "paid_by"},
            calculated("size", "count(items.price)"),
            calculated("is_large", "size > 1"),
            calculated("town", 'bought_by."home town"'),
        ),
        model("items", None, "order_id", "price"),
        model("reviews", None, "order_id", "stars"),
    ],
    "relationships": [
        link(
            "bought_by",
            "buyers orders",
            "ONE_TO_MANY",
            '"buyers".id = "orders".buyer_id',
        ),
        link("paid_by", "orders buyers", "MANY_TO_ONE", "orders.payer_id = buyers.id"),
        link("contents", "items orders", "MANY_TO_ONE", "orders.id = items.order_id"),
        link(
            "feedback", "orders reviews", "ONE_TO_MANY", "orders.id = reviews.order_id"
        ),
        link(
            "praise",
            "orders reviews",
            "ONE_TO_MANY",
            "orders.id = reviews.order_id AND reviews.stars > orders.id",
        ),
    ],
    "metrics": [
        {
            "name": "trade",
            "baseObject": "orders",
            "dimension": [{"name": "town"}, {"name": "is_large"}],
            "measure": [
                {"name": "revenue", "expression": "sum(items.price)"},
                {"name": "orders", "expression": "count(*)"},
                {"name": "reviews", "expression": "count(feedback.stars)"},
                {"name": "grades", "expression": "count(DISTINCT feedback.stars)"},
                {"name": "per_order", "expression": "sum(items.price) / count(id)"},
            ],
            "timeGrain": [
                {
                    "name": "placed",
                    "refColumn": "placed",
                    "dateParts": ["YEAR", "MONTH", "WEEK"],
                }
            ],
        }
    ],
    "cumulativeMetrics": [
        {
            "name": "mean_size",
            "baseObject": "orders",
            "measure": {"name": "to_date", "operator": "AVG", "refColumn": "size"},
            "window": {
                "name": "month",
                "refColumn": "placed",
                "timeUnit": "MONTH",
                "start": "2024-12-01",
                "end": "2025-03-01",
            },
        }
    ],
    "views": [
        {
            "name": "large orders",
            "statement": 'SELECT "id", town FROM orders WHERE is_large;',
        }
    ],
}


@pytest.fixture(scope="module")
def tables(frame):
    january = datetime(2025, 1, 1)
    march = datetime(2025, 3, 9)
    return {
        "buyers": frame("id int, town string", (1, "Ashby"), (2, "Brook"), (3, "Cole")),
        "orders": frame(
            "id int, buyer_id int, payer_id int, placed timestamp_ntz",
            (1, 1, 2, january),
            (2, 1, 1, january),
            (3, 2, None, march),
            (4, 99, 1, None),
        ),
        "items": frame(
            "order_id int, price double", (1, 10), (2, 20), (2, 30), (2, 40), (99, 1)
        ),
        "reviews": frame("order_id int, stars int", (2, 5), (2, 5), (2, 1), (1, 5)),
    }


@pytest.fixture(scope="module")
def shop(spark, tables):
    return SemanticLayer(spark, Manifest.from_json(SHOP_MANIFEST), tables)


def test_join_paths_preserve_all_rows_and_resolve_role_playing_dimensions(shop):
    columns = {
        "id": "id",
        "buyer": "town",
        "payer": 'payer."home town"',
        "spent": "sum(items.price)",
        "n": "size",
    }
    assert rows(shop.select("orders", columns)) == [
        (1, "Ashby", "Brook", 10.0, 1),
        (2, "Ashby", "Ashby", 90.0, 3),
        (3, "Brook", None, None, 0),
        (4, None, "Ashby", None, 0),
    ]


def test_two_hop_average_is_not_an_average_of_averages(shop):
    columns = {
        "id": "id",
        "mean": "avg(bought_by.items.price)",
        "mean_size": "avg(bought_by.size)",
        "grades": "count(DISTINCT bought_by.feedback.stars)",
    }
    assert rows(shop.select("buyers", columns)) == [
        (1, 25.0, 2.0, 2),
        (2, None, 0.0, 0),
        (3, None, None, 0),
    ]


def test_aggregates_after_lookup_join_and_over_non_equi_condition(shop):
    columns = {
        "id": "id",
        "payer_orders": "count(payer.bought_by.id)",
        "praised": "count(praise.stars)",
    }
    assert rows(shop.select("orders", columns, where="id < 4")) == [
        (1, 1, 1),
        (2, 2, 2),
        (3, 0, 0),
    ]


def test_measures_at_different_grains_do_not_fan_out(shop):
    assert rows(shop.metric("trade").by()) == [(100.0, 4, 4, 2, 25.0)]
    assert rows(shop.metric("trade").by("town")) == [
        (None, None, 1, 0, 0, None),
        ("Ashby", 100.0, 2, 4, 2, 50.0),
        ("Brook", None, 1, 0, 0, None),
    ]


def test_metric_filters_on_one_dimension_and_groups_by_another(shop):
    query = shop.metric("trade", ["revenue"], where="town = 'Ashby'")
    january = datetime(2025, 1, 1)
    assert rows(query.by("is_large", grain="month")) == [
        (False, january, 10.0),
        (True, january, 90.0),
    ]
    assert rows(query.by_grains(), "grain", "period_start") == [
        ("MONTH", january),
        ("WEEK", datetime(2024, 12, 30)),
        ("YEAR", january),
    ]


def test_cumulative_average_is_row_weighted_and_forward_fills_empty_periods(shop):
    assert [mean for _, mean in rows(shop.table("mean_size"))] == [
        None,
        2.0,
        2.0,
        pytest.approx(4 / 3),
    ]


def test_cumulative_distinct_measures_include_each_value_from_its_first_period(
    spark, frame
):
    rng = random.Random(0)
    facts = [
        (rng.choice(["a", None]), rng.randint(1, 12), rng.choice([None, *range(15)]))
        for _ in range(80)
    ]
    measures = [
        {"name": name, "expression": f"{name}(DISTINCT value)"}
        for name in ("count", "avg")
    ]
    grain = {"name": "day", "refColumn": "day", "dateParts": ["DAY"]}
    metric = {
        "name": "m",
        "baseObject": "t",
        "dimension": [{"name": "kind"}],
        "measure": measures,
    }
    manifest = {
        "models": [model("t", None, "kind", "day", "value")],
        "metrics": [{**metric, "timeGrain": [grain]}],
    }
    records = [(kind, date(2025, 1, 2 * day), value) for kind, day, value in facts]
    layer = SemanticLayer(
        spark,
        Manifest.from_json(manifest),
        {"t": frame("kind string, day date, value int", *records)},
    )

    def compute_expected(kind, first_day, last_day):
        values = {
            value
            for row_kind, day, value in records
            if row_kind == kind and first_day <= day.day <= last_day
        } - {None}
        return len(values), pytest.approx(sum(values) / len(values)) if values else None

    calendar = Calendar("DAY", "2025-01-05", "2025-01-21")
    cumulative_measures = {"ever": "count", "mean": "avg"}
    assert rows(
        layer.metric("m").over_calendar(
            calendar, "kind", cumulative=cumulative_measures
        )
    ) == [
        (
            kind,
            datetime(2025, 1, day),
            *compute_expected(kind, day, day),
            *compute_expected(kind, 5, day),
        )
        for kind in (None, "a")
        for day in range(5, 22)
    ]


def test_sql_resolves_views_macros_and_qualified_names(shop):
    assert rows(
        shop.sql(
            """SELECT id, '"{town}"', gross(id) FROM demo.shop."large orders" -- it's one"""
        )
    ) == [(2, '"{town}"', 5.0)]
    assert rows(
        shop.sql("WITH t AS (SELECT * FROM trade) SELECT sum(revenue) FROM t")
    ) == [(100.0,)]
    assert shop.preview("items", 2).count() == 2


def test_sql_supports_other_warehouse_dialects(shop):
    statement = """
        SELECT lax_int64(json_query(doc, '$.n')), lax_float64(json_query(doc, '$.n')),
               lax_bool(json_query(doc, '$.ok')), lax_string(json_query(doc, '$.gone')), safe_divide(id, 0),
               to_timestamp_seconds(id), to_timestamp_millis(1000) = to_timestamp_micros(1000000)
        FROM (SELECT *, '{"n": "7", "ok": "TRUE"}' AS doc FROM orders)
        WHERE CAST(placed AS TIMESTAMP WITH TIME ZONE) > CAST('2025-02-01' AS timestamp with time zone)
    """
    assert rows(shop.sql(statement)) == [
        (7, 7.0, True, None, None, datetime(1970, 1, 1, 0, 0, 3), True)
    ]


def test_sql_rejects_non_query_statements_and_leaves_no_temp_views(spark, shop):
    for statement in (
        "DROP TABLE IF EXISTS anything",
        "SET spark.sql.ansi.enabled = false",
    ):
        with pytest.raises(AnalysisException):
            shop.sql(statement)
    assert not spark.catalog.tableExists("orders")


def test_register_exposes_objects_as_temp_views(spark, shop):
    shop.register()
    try:
        assert rows(spark.sql("SELECT id FROM `large orders`")) == [(2,)]
    finally:
        for obj in shop.manifest.objects:
            spark.catalog.dropTempView(obj.name)


def test_relationship_returns_same_pairs_from_either_side(shop):
    from_orders_df = shop.related("orders", "praise", ["id"], ["stars"])
    from_reviews_df = shop.related("reviews", "praise", ["stars"], ["id"])
    assert (
        rows(from_orders_df)
        == rows(from_reviews_df, "id", "stars")
        == [(1, 5), (2, 5), (2, 5)]
    )


def test_chained_steps_can_reference_earlier_steps(shop):
    steps = [
        Step("dear", "SELECT * FROM items WHERE price > 15;"),
        Step("total", "SELECT sum(price) FROM dear"),
    ]
    assert rows(shop.sql(build_chained_statement(steps))) == [(90.0,)]
    assert shop.sql(build_chained_statement(steps, upto=0)).count() == 3
    for index in (-1, 2):
        with pytest.raises(IndexError):
            build_chained_statement(steps, upto=index)


def test_rounding_functions_do_not_overflow_on_large_doubles(spark, frame):
    layer = SemanticLayer(
        spark,
        Manifest.from_json({"models": [model("t", None, "x")]}),
        {"t": frame("x double", (1e30,), (-2.5,))},
    )
    calculations = [
        Calculation(function, function, "x") for function in ("ceil", "floor", "round")
    ]
    assert rows(layer.with_calculations("t", calculations).table("t")) == [
        (-2.5, -2.0, -3.0, -3.0),
        (1e30,) * 4,
    ]


def test_cached_model_is_reused_until_refreshed_or_expired(spark, frame, tmp_path):
    def read_model(value, refresh=False, ttl="1h"):
        manifest = Manifest.from_json(
            {"models": [{**model("t", None, "x"), "cached": True, "refreshTime": ttl}]}
        )
        layer = SemanticLayer(
            spark,
            manifest,
            {"t": frame("x int", (value,))},
            ResultCache(spark, tmp_path),
        )
        return layer.table("t", refresh).first().x

    assert [
        read_model(1),
        read_model(2),
        read_model(3, refresh=True),
        read_model(4, ttl="1ms"),
        read_model(5, ttl="1ms"),
    ] == [1, 1, 3, 4, 5]


def test_unused_calculated_fields_are_pruned_and_filters_are_pushed_down(
    spark, sample_dir
):
    plan = get_physical_plan(
        open_mart(spark, sample_dir, "sales").sql(
            "SELECT o_orderkey FROM orders WHERE o_custkey = 7"
        )
    )
    assert "Join" not in plan
    assert (
        "EqualTo(o_custkey,7)" in plan
        and "struct<o_orderkey:bigint,o_custkey:bigint>" in plan
    )


def test_metric_in_sql_is_aggregated_by_referenced_dimensions(shop):
    expected_by_town = [(None, None, 0), ("Ashby", 100.0, 2), ("Brook", None, 0)]
    assert rows(shop.sql("SELECT town, revenue, grades FROM trade")) == expected_by_town
    assert rows(shop.sql("SELECT 2 * revenue FROM trade")) == [(200.0,)]
    assert "Join" not in get_physical_plan(shop.sql('SELECT "orders" FROM trade'))
    assert shop.sql("SELECT t.* FROM trade t").count() == 4
    assert (
        rows(
            shop.sql("SELECT * FROM trade", {"trade": ["town"]}),
            "town",
            "revenue",
            "grades",
        )
        == expected_by_town
    )


def test_select_and_sql_match_on_duplicate_keys_without_deduplicating(
    spark, tables, frame
):
    buyers_df = frame("id int, town string", (1, "Ashby"), (1, "Brook"))
    layer = SemanticLayer(
        spark, Manifest.from_json(SHOP_MANIFEST), {**tables, "buyers": buyers_df}
    )
    sql_df = layer.sql("SELECT id, town FROM orders")
    assert "Aggregate" not in get_physical_plan(sql_df)
    assert rows(sql_df) == rows(layer.select("orders", ["id", "town"]))


@pytest.mark.parametrize(
    "condition",
    [
        "orders.placed BETWEEN seasons.first AND seasons.last",
        '"seasons".last >= "orders".placed AND seasons.first <= orders.placed AND (orders.id > 0 OR orders.id < 0)',
    ],
)
def test_range_relationship_uses_binned_join_in_both_directions(
    spark, tables, frame, condition, any_split
):
    manifest = copy.deepcopy(SHOP_MANIFEST)
    manifest["models"].append(model("seasons", "name", "name", "first", "last"))
    manifest["relationships"].append(
        link("season", "orders seasons", "MANY_TO_ONE", condition)
    )
    spans = [
        ("winter", date(2025, 1, 1), date(2025, 2, 28)),
        ("summer", date(2025, 6, 1), date(2025, 8, 31)),
    ]
    seasons_df = frame("name string, first date, last date", *spans)
    layer = SemanticLayer(
        spark, Manifest.from_json(manifest), {**tables, "seasons": seasons_df}
    )

    lookup_df = layer.select("orders", {"id": "id", "season": "season.name"})
    aggregated_df = layer.select(
        "seasons",
        {"name": "name", "n": "count(season.id)", "sum": "sum(season.items.price)"},
    )
    assert rows(lookup_df) == [(1, "winter"), (2, "winter"), (3, None), (4, None)]
    assert rows(aggregated_df) == [("summer", 0, None), ("winter", 2, 100.0)]
    assert not re.search(
        "NestedLoop|Cartesian",
        get_physical_plan(lookup_df) + get_physical_plan(aggregated_df),
    )


def test_metric_filter_is_pushed_to_child_tables_and_distinct_values_are_deduplicated_once(
    spark, sample_dir
):
    sales = open_mart(spark, sample_dir, "sales")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_plan = get_physical_plan(
            sales.metric("sales", ["price_sum"], where="o_custkey = 7").by()
        )
        distinct_plan = get_physical_plan(
            sales.metric("customer_activity", ["distinct_parts"]).by("c_mktsegment")
        )
    assert re.search(
        r"partial_sum[^\n]*\n[^\n]*Project[^\n]*\n[^\n]*BroadcastHashJoin[^\n]*LeftSemi",
        filtered_plan,
    )
    assert (
        distinct_plan.count("functions=[]") == 2
        and distinct_plan.count("lineitem.parquet") == 1
    )


def test_distinct_values_over_join_path_are_rebalanced_before_aggregation(spark, frame):
    measure = {"name": "prices", "expression": "count(DISTINCT items.price)"}
    manifest = {
        "models": [
            model("orders", "id", "id", "town"),
            model("items", None, "order_id", "price"),
        ],
        "relationships": [
            link(
                "contents", "orders items", "ONE_TO_MANY", "orders.id = items.order_id"
            )
        ],
        "metrics": [
            {
                "name": "variety",
                "baseObject": "orders",
                "dimension": [{"name": "town"}],
                "measure": [measure],
            }
        ],
    }
    tables = {
        "orders": frame(
            "id int, town string", (1, "Ash"), (2, "Ash"), (3, "Elm"), (4, "Oak")
        ),
        "items": frame(
            "order_id int, price int", (1, 7), (2, 7), (2, 8), (3, 7), (3, None)
        ),
    }
    totals_df = (
        SemanticLayer(spark, Manifest.from_json(manifest), tables)
        .metric("variety")
        .by("town")
    )
    assert rows(totals_df) == [("Ash", 2), ("Elm", 1), ("Oak", 0)]
    shuffles = find_operators(
        capture_plan_operators(spark, lambda: totals_df), "Exchange"
    )
    assert any(
        re.search(r"hashpartitioning\(_count_\w+#\d+, \d+\), REBALANCE", shuffle.text)
        for shuffle in shuffles
    )


def test_child_tables_are_filtered_when_keys_exceed_broadcast_limit(
    spark, sample_dir, monkeypatch
):
    def query_quantities():
        get_metric = open_mart(spark, sample_dir, "sales").metric
        return get_metric(
            "customer_activity", ["total_quantity"], where="c_nationkey = 7"
        ).by("c_mktsegment")

    expected = rows(query_quantities())
    monkeypatch.setattr("facetwise.plans.fields.BROADCAST_ROWS", 0)
    assert re.search(
        r"partial_sum.*\n.*Project.*\n.*BroadcastHashJoin.*_block.*LeftSemi",
        get_physical_plan(query_quantities()),
    )
    assert rows(query_quantities()) == expected


@pytest.mark.parametrize(
    "owner, calculation, complaint",
    [
        ("buyers", Calculation("f", "abs", "home town"), "numeric"),
        ("buyers", Calculation("f", "length", "id"), "text"),
        ("buyers", Calculation("f", "median", "id"), "Unknown function"),
        ("buyers", Calculation("f", "sum", "id"), "must cross"),
        ("buyers", Calculation("f", "abs", "id", ["bought_by"]), "needs an aggregate"),
        (
            "buyers",
            Calculation("f", "count", "id", ["bought_by", "bought_by"]),
            "twice",
        ),
        (
            "buyers",
            Calculation("f", "count", "id", ["orders"]),
            "Several relationships",
        ),
        ("buyers", Calculation("id", "abs", "id"), "More than one"),
        (
            "items",
            Calculation("f", "count", "stars", ["orders", "feedback"]),
            "no primary key",
        ),
    ],
)
def test_invalid_calculations_are_rejected(shop, owner, calculation, complaint):
    with pytest.raises(ManifestError, match=complaint):
        shop.with_calculations(owner, [calculation])


@pytest.mark.parametrize(
    "change, complaint",
    [
        (
            lambda manifest: manifest["models"][0].update(refSql="SELECT 1"),
            "exactly one",
        ),
        (
            lambda manifest: manifest["models"][0].update(tableReference=None),
            "exactly one",
        ),
        (
            lambda manifest: manifest["models"][0].update(
                tableReference=None, baseObject="buyers"
            ),
            "cycle",
        ),
        (lambda manifest: manifest["models"][0].pop("name"), "lacks 'name'"),
        (
            lambda manifest: manifest["models"][1]["columns"].extend(
                [calculated("a", "b"), calculated("b", "a")]
            ),
            "cycle",
        ),
        (
            lambda manifest: manifest["relationships"][0].update(
                condition="buyers.id <= orders.id"
            ),
            "needs an equality",
        ),
        (
            lambda manifest: manifest["relationships"][0].update(
                condition="buyers.id = orders.nope"
            ),
            "Unknown column",
        ),
        (
            lambda manifest: manifest["relationships"][0].update(joinType="SOME"),
            "join type",
        ),
        (
            lambda manifest: manifest["metrics"][0].update(measure=[]),
            "at least one measure",
        ),
    ],
)
def test_invalid_manifests_are_rejected(spark, change, complaint):
    invalid_manifest = copy.deepcopy(SHOP_MANIFEST)
    change(invalid_manifest)
    with pytest.raises(ManifestError, match=complaint):
        SemanticLayer(spark, Manifest.from_json(invalid_manifest))


def test_usable_part_drops_invalid_declarations_and_their_dependents(spark, tables):
    invalid_manifest = copy.deepcopy(SHOP_MANIFEST)
    del invalid_manifest["models"][2]["name"]
    manifest, reasons = usable_part(invalid_manifest)
    assert [reason.split(":")[0] for reason in reasons[1:]] == [
        "contents",
        "size",
        "is_large",
    ]
    assert (
        SemanticLayer(spark, manifest, tables).table("orders").columns
        == "id buyer_id payer_id placed town".split()
    )


def test_every_parseable_deployed_manifest_has_a_valid_subset(spark, sample_dir):
    raw_manifests = [
        row["manifest"]
        for row in read_table_rows(sample_dir, "deploy_log")
        if row["manifest"].endswith("]}")
    ]
    layers = [SemanticLayer(spark, usable_part(text)[0]) for text in raw_manifests]
    fields = [
        field
        for layer in layers
        for item in layer.manifest.models
        for field in item.columns
        if field.calculated
    ]
    assert (
        len(fields)
        > sum(text.count('"isCalculated":true') for text in raw_manifests) / 3
    )


def test_undeclared_time_grain_is_rejected(shop):
    with pytest.raises(ManifestError, match="does not declare"):
        shop.metric("trade").by(grain="HOUR")


def test_identifiers_and_types_are_translated_to_spark_sql():
    assert (
        to_spark_sql(""""a""b"."c", 'it''s "d"' /* "e" */""")
        == """`a"b`.`c`, 'it''s "d"' /* "e" */"""
    )
    source_types = [
        "int8",
        "NUMERIC",
        "decimal(10, 2)",
        "VARCHAR(20)",
        "TIMESTAMP WITH TIME ZONE",
        "STRUCT(a INT)",
        None,
    ]
    expected = [
        "bigint",
        "decimal(38,9)",
        "decimal(10, 2)",
        "string",
        "timestamp_ltz",
        None,
        None,
    ]
    assert [to_spark_type(name) for name in source_types] == expected
