"""Batch document retrieval by filter condition instead of similarity.

A join on ``a OR b`` would compare every request with every document in its project, so conditions are
stored in disjunctive normal form. Within each alternative, predicates on literals filter the index scan
and predicates on request columns become the keys of a single equi-join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwise.operators.joins import salted_join, union_by_name

# A predicate: a document field and its allowed values, given as literals or as an array column of the request.
Test = tuple[str, Column | Sequence[Any]]


@dataclass(frozen=True)
class Condition:
    """A filter that matches when all predicates of any alternative match. Combine with ``&`` and ``|``."""

    alternatives: Sequence[Sequence[Test]]

    def __or__(self, other: "Condition") -> "Condition":
        return Condition([*self.alternatives, *other.alternatives])

    def __and__(self, other: "Condition") -> "Condition":
        return Condition(
            [
                [*left, *right]
                for left in self.alternatives
                for right in other.alternatives
            ]
        )


def is_in(field: str, values: Column | Sequence[Any]) -> Condition:
    """Match documents whose ``field`` is in a list of literals or in an array column of the request."""
    return Condition([[(field, values)]])


def equals(field: str, value: Any) -> Condition:
    """Match documents whose ``field`` equals a literal or a column of the request."""
    return is_in(field, F.array(value) if isinstance(value, Column) else [value])


def fetch_documents(
    requests: DataFrame,
    index: DataFrame,
    key: str,
    condition: Condition,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the documents in each request's project that satisfy ``condition``, with their count as ``matches``.

    A request with no matches gets one row with null document columns. Nulls never satisfy a condition.
    """
    match_dfs = [
        _join_matching_documents(requests, index, key, predicates).select(
            key, "doc_id", *columns
        )
        for predicates in condition.alternatives
    ]
    # Add a placeholder row per request. It is not counted, and is kept only if the request has no matches.
    deduplicated = (
        union_by_name(*match_dfs, requests.select(key)).repartition(key).distinct()
    )
    with_counts = deduplicated.withColumn(
        "matches", F.count("doc_id").over(Window.partitionBy(key))
    )
    return with_counts.filter(F.col("doc_id").isNotNull() | (F.col("matches") == 0))


def _join_matching_documents(
    requests: DataFrame, index: DataFrame, key: str, predicates: Sequence[Test]
) -> DataFrame:
    join_keys = ["project_id"]
    for field, values in predicates:
        if isinstance(values, Column):
            join_keys.append(f"_value{len(join_keys)}")
            requests = requests.withColumn(
                join_keys[-1], F.explode(F.array_distinct(values))
            )
            index = index.withColumn(join_keys[-1], F.col(field))
        else:
            index = index.filter(F.col(field).isin(*values))
    return salted_join(requests.select(key, *join_keys), index, join_keys)
