"""Test built-in queries against their reference SQL on sample and dirty data, and check row counts on empty tables."""

import pytest

from facetwise.catalogue import get_all_queries, get_reference_sql, get_required_options
from facetwise.session import configured
from tests.comparing import assert_same_rows, get_physical_plan, run_reference_sql
from tests.conftest import FORCE_SKEW_HANDLING_CONF
from tests.plans import run_selected_queries

# Queries that require a model are tested with one in their operators' test modules.
QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if not get_required_options(query)
}

# These queries report on declared metadata, so they return rows even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "cumulative_revenue": 366,
    "customers_to_date": 2404,
    "dashboard_refresh": 1,
    "platform_overview": 1,
    "profile_columns": 32,
    "profile_columns_approx": 12,
    "validate_model_columns": 10,
    "validate_relationships": 3,
}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_queries(
        request,
        spark,
        QUERIES,
        sample_dir,
        test_query_equals_its_sql_and_has_a_scalable_plan,
    )


@pytest.fixture(scope="module")
def on_rough(request, spark, rough_dir):
    with configured(spark, FORCE_SKEW_HANDLING_CONF):
        return run_selected_queries(
            request,
            spark,
            QUERIES,
            rough_dir,
            test_query_copes_with_nulls_repeats_and_hot_keys,
        )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_queries(
        request, spark, QUERIES, empty_dir, test_query_copes_with_empty_tables
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_equals_its_sql_and_has_a_scalable_plan(name, on_sample, sample_dir):
    query_run = on_sample[name].result()
    result = query_run.result
    assert result.num_rows > 0
    query_run.assert_scalable(sample_dir)
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_same_rows(result, run_reference_sql(reference_sql, sample_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_query_copes_with_nulls_repeats_and_hot_keys(name, on_rough, rough_dir):
    result, _ = on_rough[name].result()
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_same_rows(result, run_reference_sql(reference_sql, rough_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_query_copes_with_empty_tables(name, on_empty):
    result, _ = on_empty[name].result()
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name, fragment",
    [
        ("metric_last_month", "GreaterThanOrEqual(o_orderdate,2001-02-01"),
        ("layered_models", "In(o_orderstatus"),
        (
            "revenue_by_region_month",
            "struct<l_orderkey:bigint,l_extendedprice:double,l_discount:double>",
        ),
        ("calculated_multi_hop", "ReadSchema: struct<l_orderkey"),
        (
            "trim_result_to_budget",
            "executions:array<struct<gold_rows:array<array<string>>>>",
        ),
        ("related_ordered", "row_number(), 3, Partial"),
        ("quiz_answer_stats", "parseJson"),
        ("request_log_slim", "ArrowEvalPython"),
        ("request_log_slim", "parseJson"),
        ("chart_points_from_specs", "parseJson"),
    ],
)
def test_plan_applies_pushdown_and_avoids_recomputation(
    spark, sample_dir, name, fragment
):
    assert get_physical_plan(QUERIES[name](spark, sample_dir)).count(fragment) == 1
