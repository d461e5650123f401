"""Tests for querying a metric as a SQL table: filters apply first, then rows aggregate by the selected dimensions."""

from datetime import date, datetime

import pytest

from facetwise import Manifest, ManifestError, SemanticLayer
from facetwise.marts import load_mart_manifest, open_mart
from facetwise.plans.shared import SharedResultCache
from facetwise.service.queries import METRIC_REQUESTS, metric_sql_requests
from tests.comparing import get_physical_plan, rows
from tests.exchanges import capture_plan_operators
from tests.test_layer import model

VISITS = [
    ("north", "web", date(2024, 12, 31), 1, 1),
    ("north", "web", date(2025, 1, 5), 1, 2),
    ("north", "app", date(2025, 1, 6), 2, 4),
    ("south", "app", date(2025, 1, 6), 2, 8),
    ("south", None, date(2025, 2, 1), 3, 16),
    (None, "it's", None, None, 32),
]
MANIFEST = {
    "models": [
        model("visits", None, "region", "channel", "date", "visitor", "paid"),
        model("regions", "name", "name"),
    ],
    "metrics": [
        {
            "name": "takings",
            "baseObject": "visits",
            "dimension": [{"name": "region"}, {"name": "channel"}, {"name": "date"}],
            "measure": [
                {"name": "total", "expression": "sum(paid)"},
                {"name": "visitors", "expression": "count(DISTINCT visitor)"},
            ],
        }
    ],
    "views": [
        {
            "name": "this_year",
            "statement": "SELECT region, total FROM takings WHERE year(date) = 2025",
        }
    ],
    "macros": [{"name": "shouted", "definition": "(word STRING) => upper(word)"}],
}
ALL_TIME_TOTALS = [(None, 32), ("north", 7), ("south", 24)]
CURRENT_YEAR_TOTALS = [("north", 6), ("south", 24)]


@pytest.fixture(scope="module")
def layer(spark, frame):
    visits = frame(
        "region string, channel string, date date, visitor int, paid int", *VISITS
    )
    regions = frame("name string", ("north",), ("west",))
    return SemanticLayer(
        spark, Manifest.from_json(MANIFEST), {"visits": visits, "regions": regions}
    )


@pytest.mark.parametrize(
    "statement, expected",
    [
        (
            "/* by channel, 😀 {date} */ SELECT region AS channel, total FROM takings;",
            ALL_TIME_TOTALS,
        ),
        ("SELECT * FROM (SELECT region, total FROM takings)", ALL_TIME_TOTALS),
        ("SELECT count(*) FROM (SELECT region, total FROM takings)", [(3,)]),
        ("SELECT * FROM this_year", CURRENT_YEAR_TOTALS),
        (
            "SELECT region, total FROM takings WHERE date >= DATE '2025-02-01' - INTERVAL 1 MONTH",
            CURRENT_YEAR_TOTALS,
        ),
        (
            "SELECT t.region, sum(total) FROM takings t WHERE extract(YEAR FROM t.date) = 2025 GROUP BY 1",
            CURRENT_YEAR_TOTALS,
        ),
        (
            "SELECT visitors FROM takings WHERE date BETWEEN '2024-01-01' AND '2025-01-31'",
            [(2,)],
        ),
        (
            "SELECT total FROM takings WHERE date < DATE_TRUNC('month', CURRENT_DATE - INTERVAL '1 month')",
            [(31,)],
        ),
        (
            "SELECT total FROM takings WHERE channel IS NULL OR channel IN ('it\\'s', 'x')",
            [(48,)],
        ),
        (
            "SELECT region, total FROM takings WHERE channel LIKE 'w%' OR region > 's'",
            [("north", 3), ("south", 24)],
        ),
        (
            "SELECT region FROM takings WHERE channel <> 'web' AND total > 4 AND total < 9",
            [("south",)],
        ),
        (
            "SELECT shouted(region), total FROM takings WHERE channel = 'web'",
            [("NORTH", 3)],
        ),
        ("SELECT total AS a, a + 1 FROM takings WHERE channel = 'web'", [(3, 4)]),
        (
            "SELECT name, total FROM takings JOIN regions ON region = name WHERE channel = 'web'",
            [("north", 3)],
        ),
        (
            "SELECT total FROM takings JOIN (SELECT name AS region FROM regions) USING (region)",
            [(7,)],
        ),
        (
            "SELECT name, total FROM regions LEFT JOIN takings ON region = name AND channel = 'web'",
            [("north", 3), ("west", None)],
        ),
        (
            "SELECT (SELECT max(total) FROM takings WHERE region = name) FROM regions",
            [(None,), (7,)],
        ),
        (
            "SELECT region FROM takings WHERE total > (SELECT total / 3 FROM takings) -- 😀",
            [(None,), ("south",)],
        ),
        (
            "SELECT a.total, b.total FROM takings a JOIN takings AS b ON a.region = b.region WHERE a.channel = 'app'",
            [(4, 7), (8, 24)],
        ),
        (
            "SELECT total FROM takings UNION ALL SELECT takings.total FROM takings WHERE date IS NULL",
            [(32,), (63,)],
        ),
        (
            "WITH unread AS (SELECT total FROM takings) SELECT count(*) FROM regions",
            [(2,)],
        ),
        (
            """WITH web AS (SELECT region, total FROM takings WHERE channel = 'web')
               SELECT region, web.total / whole.total FROM web JOIN takings whole USING (region)""",
            [("north", 3 / 7)],
        ),
        (
            "SELECT region, rank() OVER (ORDER BY total) FROM takings WHERE channel = 'app' ORDER BY total LIMIT 1",
            [("north", 1)],
        ),
        (
            "SELECT sum(total) FROM takings GROUP BY ROLLUP(region) HAVING region IS NULL",
            [(32,), (63,)],
        ),
        ("WITH takings AS (SELECT 1 AS total) SELECT total FROM takings", [(1,)]),
    ],
)
def test_filters_before_aggregating_by_selected_dimensions(layer, statement, expected):
    assert rows(layer.sql(statement)) == expected


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT region, total FROM takings ORDER BY channel",
        "SELECT region FROM takings WHERE channel = 'web' OR total > 4",
        "SELECT total FROM takings WHERE region IN (SELECT name FROM regions)",
        "SELECT total FROM takings WHERE shouted(channel) = 'WEB'",
        "SELECT name, total FROM takings JOIN regions ON region > name",
        "SELECT name, total FROM regions LEFT JOIN takings ON region = name WHERE channel IS NULL",
    ],
)
def test_rejects_ambiguous_statement(layer, statement):
    with pytest.raises(ManifestError, match="ambiguous"):
        layer.sql(statement)


def test_accepts_explicit_dimensions_and_filters(layer):
    result = layer.sql(
        "SELECT * FROM takings",
        {"takings": ["region"]},
        {"TAKINGS": "shouted(channel) = 'APP'"},
    )
    assert rows(result) == [("north", 4, 1), ("south", 8, 1)]


def test_pushes_down_filter_and_scans_only_required_tables(spark, sample_dir):
    sales = open_mart(spark, sample_dir, "gross_sales")
    plan = get_physical_plan(
        sales.sql(
            "SELECT buyers AS region FROM sales WHERE o_orderdate >= DATE '1998-01-01'"
        )
    )
    assert (
        "GreaterThanOrEqual(o_orderdate,1998-01-01" in plan
        and plan.count(".parquet") == 1
    )
    api_result = sales.metric(
        "sales", ["buyers"], where="o_orderdate >= DATE '1998-01-01'"
    ).by("region")
    assert (
        rows(sales.sql("SELECT region, buyers FROM recent_regions")) == rows(api_result)
        and api_result.count() == 5
    )


def test_request_batch_scans_facts_once_and_aggregates_once_per_distinct_metric_query(
    spark, sample_dir
):
    operators = capture_plan_operators(
        spark, lambda: metric_sql_requests(spark, sample_dir)
    )
    scans = [
        operator.columns
        for operator in operators
        if operator.name.startswith("Scan parquet")
    ]
    assert [
        sum(column in scan for scan in scans)
        for column in ("l_orderkey", "o_orderkey", "r_name")
    ] == [1, 1, 3]


@pytest.mark.parametrize("has_orders", [True, False])
def test_shared_cache_preserves_totals_with_null_and_duplicate_keys(
    spark, frame, has_orders
):
    early = datetime(1995, 1, 1)
    late = datetime(2001, 2, 3)
    orders = [
        (1, 1, early),
        (2, 1, late),
        (2, 1, late),
        (3, 2, late),
        (4, None, late),
        (5, 9, None),
        (None, 3, late),
    ]
    line_items = [
        (1, 1.0),
        (2, 2.0),
        (2, 2.0),
        (3, None),
        (4, 8.0),
        (5, 16.0),
        (None, 32.0),
        (7, 64.0),
    ]
    customers = [(1, 1, "AUTO"), (1, 1, "AUTO"), (2, 1, "BUILDING"), (3, None, None)]
    tables = {
        "orders": frame(
            "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz",
            *orders * has_orders
        ),
        "lineitem": frame("l_orderkey long, l_extendedprice double", *line_items),
        "customer": frame(
            "c_custkey long, c_nationkey int, c_mktsegment string", *customers
        ),
        "nation": frame(
            "n_nationkey int, n_name string, n_regionkey int", (1, "PERU", 1)
        ),
        "region": frame("r_regionkey int, r_name string", (1, "AMERICA")),
    }
    uncached_layer = SemanticLayer(spark, load_mart_manifest("gross_sales"), tables)
    cached_layer = SemanticLayer(
        spark, load_mart_manifest("gross_sales"), tables, shared=SharedResultCache()
    )
    extra_sql = [
        "SELECT * FROM recent_regions a JOIN recent_regions b USING (region)",
        "SELECT buyers FROM sales",
    ]
    for statement in [
        *(
            METRIC_REQUESTS[name]
            for name in ("plain", "aliased", "sliced", "last_month")
        ),
        *extra_sql,
    ]:
        assert rows(cached_layer.sql(statement)) == rows(uncached_layer.sql(statement))
