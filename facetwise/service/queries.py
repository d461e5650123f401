"""Serving-layer jobs that run on a directory of tables."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.marts import load_mart_manifest, open_mart
from facetwise.operators.joins import union_by_name
from facetwise.plans.shared import SharedResultCache
from facetwise.service.dashboard import Dashboard
from facetwise.service.request_log import paginate_log, compact_responses
from facetwise.service.requests import NO_LIMIT, run_sql
from facetwise.sources.tables import TableFolder, create_literal_df, read_table
from facetwise.sources.workspace import new_scratch_path

LARGEST_ORDERS_SQL = """
    SELECT o_orderkey, c_name, o_orderstatus, o_totalprice, date(o_orderdate) AS order_date
    FROM order_customers
    ORDER BY o_totalprice DESC NULLS LAST, o_orderkey
"""

SALES_DASHBOARD = {
    "orders_by_status": "SELECT o_orderstatus AS label, double(count(*)) AS value FROM orders GROUP BY 1",
    "value_by_month": """
        SELECT date_format(month, 'yyyy-MM') AS label, value
        FROM (SELECT trunc(date(o_orderdate), 'month') AS month, sum(o_totalprice) AS value FROM orders GROUP BY 1)
    """,
    "top_nations": """
        SELECT nation AS label, double(sum(orders)) AS value
        FROM (SELECT o_custkey, count(*) AS orders FROM orders GROUP BY 1)
        JOIN customer ON o_custkey = c_custkey
        JOIN (SELECT n_nationkey, n_name AS nation FROM nation) ON c_nationkey = n_nationkey
        GROUP BY 1 ORDER BY value DESC, label LIMIT 3
    """,
    # References a missing column to simulate schema drift.
    "broken": "SELECT o_channel AS label, double(count(*)) AS value FROM orders GROUP BY 1",
}

_SALES_BY_REGION_SQL = "SELECT region, revenue, buyers FROM sales"
METRIC_REQUESTS = {
    "plain": _SALES_BY_REGION_SQL,
    "dated": f"{_SALES_BY_REGION_SQL} WHERE o_orderdate >= DATE '1998-01-01'",
    "sliced": f"{_SALES_BY_REGION_SQL} WHERE segment <> 'BUILDING'",
    "aliased": "SELECT region AS nation, revenue, buyers FROM sales",
    "commented": f"/* by segment */ {_SALES_BY_REGION_SQL}",
    "nested": f"SELECT * FROM ({_SALES_BY_REGION_SQL})",
    "last_month": """
        SELECT o_custkey, revenue, buyers FROM sales
        WHERE o_orderdate >= DATE '2001-02-01' AND o_orderdate < DATE '2001-03-01'
    """,
}


def run_sql_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the largest orders from a saved view as JSON records, up to the default row limit."""
    output = output or new_scratch_path(spark, "requests")
    records = run_sql(
        spark,
        load_mart_manifest("sales"),
        LARGEST_ORDERS_SQL,
        output,
        tables=TableFolder(spark, data_dir),
    )
    fields = F.from_json("record", "o_orderkey bigint, c_name string, order_date date")
    return records.withColumn("fields", fields).select(
        "position", "fields.*", "record", "total_rows"
    )


def metric_sql_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    requests: Mapping[str, str] = METRIC_REQUESTS,
) -> DataFrame:
    """Return revenue and buyers for SQL requests that filter a metric on some dimensions and group it by others."""
    output = output or new_scratch_path(spark, "requests")
    manifest = load_mart_manifest("gross_sales")
    tables = TableFolder(spark, data_dir)
    shared_cache = SharedResultCache()

    def run_request(name: str) -> DataFrame:
        records = run_sql(
            spark,
            manifest,
            requests[name],
            f"{output}/{name}",
            NO_LIMIT,
            tables,
            shared=shared_cache,
        )
        label = F.map_values(F.from_json("record", "map<string,string>"))[0].alias(
            "label"
        )
        totals = F.from_json("record", "revenue double, buyers bigint").alias("totals")
        return records.select(label, totals).select(
            F.lit(name).alias("statement"), "label", "totals.*"
        )

    with ThreadPoolExecutor(4) as pool:
        return union_by_name(
            *pool.map(inheritable_thread_target(spark)(run_request), requests)
        )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the sales dashboard and return its cached results, with one placeholder row per failed item."""
    dashboard = Dashboard(
        open_mart(spark, data_dir, "sales"),
        SALES_DASHBOARD,
        output or new_scratch_path(spark, "dashboard"),
    )
    placeholder_df = create_literal_df(spark, [{}], "label string, value double")
    results = []
    for item, status in dashboard.refresh().items():
        item_df = dashboard.serve(item) if status == "success" else placeholder_df
        results.append(
            item_df.select(
                F.lit(item).alias("item"),
                "label",
                "value",
                F.lit(status).alias("status"),
            )
        )
    return union_by_name(*results)


def request_log_page(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 1, 8),
    end: datetime = datetime(2025, 6, 23),
    offset: int = 5,
    limit: int = 50,
) -> DataFrame:
    """Return one page of successful SQL requests in a time range, newest first."""
    log_df = read_table(spark, data_dir, "api_history")
    page_df = paginate_log(
        log_df, {"api_type": "RUN_SQL", "status_code": 200}, start, end, offset, limit
    )
    return page_df.select(
        "position",
        "request_id",
        "project_id",
        "created_at",
        "duration_ms",
        "total",
        "has_more",
    )


def request_log_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged response with its result rows omitted."""
    compacted_df = compact_responses(read_table(spark, data_dir, "api_history"))
    return compacted_df.select(
        "request_id", "api_type", "omitted", "note", "slim_payload"
    )
