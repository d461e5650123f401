"""Helpers for inspecting which columns a job's physical plans shuffle, sort and broadcast."""

from collections.abc import Callable, Iterator
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession


class PlanOperator(NamedTuple):
    """A physical plan operator and its output columns."""

    name: str
    columns: frozenset[str]
    text: str


def capture_plan_operators(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[PlanOperator]:
    """Return the physical operators planned for a job's result and for every intermediate checkpoint and write."""
    operators, df_class = [], type(spark.range(0))

    def record_plan(df: DataFrame) -> None:
        plan = df._jdf.queryExecution().executedPlan()
        operators.extend(
            _steps(
                plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            )
        )

    def spy_on(method: Callable) -> Callable:
        def wrapper(df: DataFrame):
            record_plan(df)
            return method(df)

        return wrapper

    spies = {
        "checkpoint": spy_on(df_class.checkpoint),
        "write": property(spy_on(df_class.write.fget)),
    }
    with patch.multiple(df_class, **spies):
        record_plan(job())
    return operators


def find_operators(
    operators: list[PlanOperator], name: str, *columns: str
) -> list[PlanOperator]:
    """Return the operators named ``name`` whose output includes all of ``columns``."""
    return [
        op for op in operators if op.name == name and op.columns.issuperset(columns)
    ]


def _steps(node) -> Iterator[PlanOperator]:
    yield PlanOperator(
        node.nodeName(), frozenset(node.schema().fieldNames()), node.simpleString(100)
    )
    children = node.children()
    for i in range(children.size()):
        yield from _steps(children.apply(i))
