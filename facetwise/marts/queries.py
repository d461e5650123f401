"""Semantic layer queries covering models, relationship paths, calculated fields and metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.functions.dates import Period, day_of, from_epoch
from facetwise.functions.numbers import null_to_zero
from facetwise.marts import open_mart
from facetwise.operators.calendar import Calendar, with_lagged_values
from facetwise.operators.concurrency import compute_concurrency_by_period
from facetwise.operators.joins import union_by_name
from facetwise.operators.nested import flatten_structs
from facetwise.operators.ranking import limit_with_row_number
from facetwise.plans.calculated import Calculation
from facetwise.plans.statements import PREVIEW_ROWS, Step, build_chained_statement
from facetwise.sources.tables import read_table

BUSY_SUPPLIER_STEPS = (
    Step(
        "supplier_lines",
        "SELECT l_suppkey AS id, count(*) AS value FROM lineitem WHERE l_suppkey IS NOT NULL GROUP BY 1",
    ),
    Step(
        "busy_suppliers",
        "SELECT * FROM supplier_lines WHERE value > (SELECT avg(value) FROM supplier_lines)",
    ),
    Step(
        "busy_nations",
        """SELECT bigint(s_nationkey) AS id, sum(value) AS value
           FROM busy_suppliers LEFT JOIN supplier ON s_suppkey = busy_suppliers.id GROUP BY 1""",
    ),
)


def layered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mid-sized line items of open orders from a view over table, SQL and derived models, an enum and a macro."""
    return open_mart(spark, data_dir, "sales").sql("SELECT * FROM open_order_lines")


def step_chain_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top rows by value at each step of the query for nations with above-average-volume suppliers."""
    sales = open_mart(spark, data_dir, "sales")
    previews = []
    for step in range(len(BUSY_SUPPLIER_STEPS)):
        step_df = sales.sql(build_chained_statement(BUSY_SUPPLIER_STEPS, upto=step))
        preview = limit_with_row_number(
            step_df.orderBy(F.desc("value"), F.asc_nulls_last("id")), PREVIEW_ROWS
        )
        previews.append(
            preview.select(F.lit(step).alias("step"), "position", "id", "value")
        )
    return union_by_name(*previews)


def calculated_row_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every math and string function of the model editor to each customer's balance and name."""
    balance_functions = ("abs", "ceil", "floor", "round", "sign", "cbrt", "ln", "log10")
    fields = [
        *(
            Calculation(f"bal_{function}", function, "c_acctbal")
            for function in balance_functions
        ),
        Calculation("bal_exp", "exp", "balance_thousands"),
        Calculation("name_length", "length", "c_name"),
        Calculation("name_reversed", "reverse", "c_name"),
    ]
    sales = open_mart(spark, data_dir, "sales").with_calculations("customer", fields)
    return sales.select("customer", ["c_custkey", *(field.name for field in fields)])


def flatten_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated usage records with their log timestamp and flattened ``client`` struct."""
    records = read_table(spark, data_dir, "learning_records")
    logged_at = from_epoch("logged_ms", "millis").alias("logged_at")
    return flatten_structs(records.select("record_id", logged_at, "client")).distinct()


def related_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line item with its customer's name, nation and region, and its supplier's nation."""
    columns = {
        "l_orderkey": "l_orderkey",
        "l_linenumber": "l_linenumber",
        "l_suppkey": "l_suppkey",
        "customer_name": "orders.customer.c_name",
        "customer_nation": "orders.customer.nation.n_name",
        "customer_region": "orders.customer.nation.region.r_name",
        "supplier_nation": "supplier.nation.n_name",
    }
    return open_mart(spark, data_dir, "sales").select("lineitem", columns)


def related_many_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per usage record and folder placement of its content."""
    return open_mart(spark, data_dir, "learning").related(
        "learning_records",
        "record_placements",
        ["record_id", "content_id", "seconds_taken"],
        ["subject", "course", "unit_name"],
    )


def related_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage per class, attributing each record to the classes its learner was enrolled in that day.

    Records are pre-aggregated to one row per learner and day, so highly active learners do not skew the join.
    """
    learning = open_mart(spark, data_dir, "learning")
    daily_usage = learning.related(
        "study_days",
        "enrolment",
        ["user_id", "day", "records", "seconds"],
        ["class_id"],
    )
    return (
        daily_usage.filter(F.col("class_id").isNotNull())
        .distinct()
        .groupBy("class_id")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("user_id").alias("users"),
            null_to_zero(F.sum("seconds")).alias("seconds"),
        )
    )


def related_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the calls overlapping each API call: count, distinct projects and total overlap duration."""
    traffic = open_mart(spark, data_dir, "traffic")
    other_columns = {
        "other_id": "request_id",
        "project_id": "project_id",
        "other_start": "started",
        "other_ms": "duration_ms",
    }
    pairs = traffic.related(
        "calls", "concurrency", ["request_id", "started", "duration_ms"], other_columns
    )

    start_offset_ms = (
        (F.col("other_start") - F.col("started")).cast("decimal(20,6)") * 1000
    ).cast("double")
    overlap_ms = F.least(
        "duration_ms", start_offset_ms + F.col("other_ms")
    ) - F.greatest(start_offset_ms, F.lit(0))
    totals = pairs.groupBy("request_id").agg(
        F.count("*").alias("overlapping"),
        F.count_distinct("project_id").alias("projects"),
        F.sum(overlap_ms).alias("shared_ms"),
        F.min(F.struct("other_start", "other_id"))["other_id"].alias(
            "first_request_id"
        ),
    )
    return (
        traffic.select("calls", ["request_id"])
        .join(totals, "request_id", "left")
        .fillna(0)
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak API call concurrency and busy time per project and hour."""
    calls = open_mart(spark, data_dir, "traffic").select(
        "calls", ["project_id", "started", "ended"]
    )
    return compute_concurrency_by_period(
        calls, ["project_id"], "started", "ended", "HOUR"
    )


def orders_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and order value per price band, using a relationship with no equi-join key."""
    sales = open_mart(spark, data_dir, "sales")
    banded_orders = sales.related(
        "orders", "price_band", ["o_custkey", "o_totalprice"], ["band", "low", "high"]
    )
    return banded_orders.groupBy("band", "low", "high").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("o_custkey").alias("customers"),
        F.sum("o_totalprice").alias("total_price"),
    )


def related_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's three latest order keys and the total price of the most recent order."""
    sales = open_mart(spark, data_dir, "sales")
    customers = sales.first_related(
        "customer", "orders", ["c_custkey"], ["o_orderkey", "o_totalprice"], n=3
    )
    return customers.select(
        "c_custkey",
        F.col("orders.o_orderkey").alias("order_keys"),
        F.get("orders", 0)["o_totalprice"].alias("latest_total"),
    )


def calculated_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with five line item aggregates and a flag derived from the line count."""
    fields = [
        Calculation("line_count", "count", "l_linenumber", ["items"]),
        Calculation("total_quantity", "sum", "l_quantity", ["items"]),
        Calculation("avg_price", "avg", "l_extendedprice", ["items"]),
        Calculation("first_ship", "min", "l_shipdate", ["items"]),
        Calculation("max_discount", "max", "l_discount", ["items"]),
    ]
    sales = open_mart(spark, data_dir, "sales").with_calculations("orders", fields)
    columns = {name: name for name in ("o_orderkey", *(field.name for field in fields))}
    return sales.select("orders", {**columns, "is_large": "line_count > 1"})


def calculated_multi_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with aggregates over the line items, parts and a calculated field of its orders."""
    fields = [
        Calculation("line_count", "count", "l_extendedprice", ["orders", "items"]),
        Calculation("total_price", "sum", "l_extendedprice", ["orders", "items"]),
        Calculation("avg_price", "avg", "l_extendedprice", ["orders", "items"]),
        Calculation("max_part_size", "max", "p_size", ["orders", "items", "part"]),
        Calculation("avg_order_size", "avg", "order_size", ["orders"]),
    ]
    sales = open_mart(spark, data_dir, "sales").with_calculations("customer", fields)
    return sales.select("customer", ["c_custkey", *(field.name for field in fields)])


def revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line item revenue and order count per region and month, without double counting."""
    metric = open_mart(spark, data_dir, "sales").metric(
        "sales", ["revenue", "order_count"]
    )
    totals = metric.by("region", grain="MONTH")
    return totals.select(
        "region", day_of("period").alias("month"), "revenue", "order_count"
    )


def metric_across_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer, order, line item and event measures independently per market segment."""
    return (
        open_mart(spark, data_dir, "sales")
        .metric("customer_activity")
        .by("c_mktsegment")
    )


def metric_last_month(
    spark: SparkSession, data_dir: str, as_of: date = date(2001, 3, 31)
) -> DataFrame:
    """Compute each customer's line price total and order count for the calendar month before ``as_of``."""
    last_month_filter = Period.months_before(as_of, 1).sql("o_orderdate")
    sales = open_mart(spark, data_dir, "sales")
    return sales.metric(
        "sales", ["price_sum", "order_count"], where=last_month_filter
    ).by("o_custkey")


def metric_time_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage records and points at every declared time grain, from year to second."""
    return open_mart(spark, data_dir, "learning").metric("usage").by_grains()


def metric_on_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average, minimum and maximum monthly revenue per order priority and year."""
    sales = open_mart(spark, data_dir, "sales")
    return sales.metric("yearly_revenue", where="order_month IS NOT NULL").by(
        "o_orderpriority", "year"
    )


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers and order value overall, by region and nation, and by market segment."""
    levels = {
        "total": [],
        "region": ["region"],
        "nation": ["region", "nation"],
        "segment": ["segment"],
        "region_segment": ["region", "segment"],
    }
    sales = open_mart(spark, data_dir, "sales")
    return sales.metric("sales", ["order_count", "customers", "total_price"]).by_levels(
        levels
    )


def cumulative_metric(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 15),
    end: date = date(2025, 7, 5),
) -> DataFrame:
    """Compute daily and cumulative points per content kind for every day from ``start`` to ``end``."""
    usage = open_mart(spark, data_dir, "learning").metric(
        "usage", where="content_kind IS NOT NULL"
    )
    daily_usage = usage.over_calendar(
        Calendar("DAY", start, end),
        "content_kind",
        cumulative={"cumulative_points": "points"},
    )
    return daily_usage.select(
        "content_kind",
        day_of("period").alias("day"),
        "records",
        "points",
        "cumulative_points",
    ).fillna(0)


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly running total of order value by querying a cumulative metric of the manifest in SQL."""
    return open_mart(spark, data_dir, "sales").sql(
        "SELECT date(week) AS week, revenue FROM revenue_to_date"
    )


def customers_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and cumulative distinct customers per day, overall and per order priority."""
    sales = open_mart(spark, data_dir, "sales")
    levels = {"total": {}, "priority": {"priority": "o_orderpriority"}}
    level_dfs = (
        sales.cumulative(
            "customer_base", dimensions, per_period="customers"
        ).withColumn("level", F.lit(level))
        for level, dimensions in levels.items()
    )
    daily_counts = with_lagged_values(
        union_by_name(*level_dfs),
        ["level", "priority"],
        "day",
        "customers_to_date",
        {"known": 1},
    )
    new_customers = (F.col("customers_to_date") - null_to_zero("known")).alias(
        "new_customers"
    )
    return daily_counts.select(
        "level",
        "priority",
        day_of("day").alias("day"),
        "customers",
        new_customers,
        "customers_to_date",
    )


def period_compare(
    spark: SparkSession,
    data_dir: str,
    start: date = date(1995, 1, 1),
    end: date = date(2001, 12, 1),
) -> DataFrame:
    """Compare each market segment's monthly revenue month over month and year over year."""
    metric = open_mart(spark, data_dir, "sales").metric("sales", ["total_price"])
    monthly_revenue = metric.over_calendar(
        Calendar("MONTH", start, end), "segment"
    ).select(
        "segment",
        day_of("period").alias("month"),
        null_to_zero("total_price").alias("revenue"),
    )
    lagged_df = with_lagged_values(
        monthly_revenue,
        ["segment"],
        "month",
        "revenue",
        {"previous_month": 1, "previous_year": 12},
    )
    return lagged_df.withColumns(
        {
            "month_ratio": F.try_divide("revenue", "previous_month"),
            "year_ratio": F.try_divide("revenue", "previous_year"),
        }
    )
