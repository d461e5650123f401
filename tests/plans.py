"""Helpers for running queries concurrently and capturing the physical plans they execute."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import get_physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# Use a Spark local property so that threads spawned by a query inherit the query name.
_QUERY_PROPERTY = "watched.query"


class QueryRun(NamedTuple):
    """A query's result, with its final physical plan and those of all intermediate checkpoints, writes and actions."""

    result: pa.Table
    plans: str

    def assert_scalable(self, data_dir: str) -> None:
        assert data_dir in self.plans, "No watched plan reads an input table"
        assert [
            operator for operator in UNSCALABLE_OPERATORS if operator in self.plans
        ] == []


def run_selected_queries(
    request, spark: SparkSession, queries: Mapping, data_dir: str, test_func: Callable
) -> dict[str, Future]:
    """Run the queries selected for ``test_func`` in a thread pool, since planning dominates runtime on small tables."""
    plans = defaultdict(list)
    sc = spark.sparkContext
    df_class = type(spark.range(0))

    def with_plan_capture(method: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            plans[sc.getLocalProperty(_QUERY_PROPERTY)].append(get_physical_plan(df))
            return method(df, *args, **kwargs)

        return wrapper

    def run_query(name: str) -> QueryRun:
        sc.setLocalProperty(_QUERY_PROPERTY, name)
        result_df = queries[name](spark, data_dir)
        return QueryRun(
            result_df.toArrow(), "\n".join([*plans[name], get_physical_plan(result_df)])
        )

    patched_methods = {
        name: with_plan_capture(getattr(df_class, name))
        for name in ("checkpoint", "collect", "count")
    }
    query_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    )
    with patch.multiple(
        df_class,
        write=property(with_plan_capture(df_class.write.fget)),
        **patched_methods
    ):
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(inheritable_thread_target(spark)(run_query), name)
                for name in query_names
            }
