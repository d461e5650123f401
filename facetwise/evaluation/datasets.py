"""Build evaluation datasets."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions.arrays import item_count, array_or_empty, distinct_non_null
from facetwise.functions.text import null_to_empty
from facetwise.operators.joins import salted_join, repartition_for_skew_join
from facetwise.operators.ordered import with_previous_values
from facetwise.operators.ranking import top_n_per_group
from facetwise.sources.store import Store

logger = logging.getLogger(__name__)

EXAMPLES_PER_CASE = 5


class EvaluationSet(NamedTuple):
    cases: DataFrame
    size: int


def add_few_shot_examples(cases: DataFrame, n: int = EXAMPLES_PER_CASE) -> DataFrame:
    """Return ``example_ids`` per case: the next ``n`` cases in its project, wrapping around and excluding itself."""
    case_ids = cases.select("project_id", "case_id")
    next_ids = with_previous_values(
        case_ids, ["project_id"], [F.desc("case_id")], F.col("case_id"), n, "following"
    )
    lowest_ids = (
        top_n_per_group(case_ids, ["project_id"], ["case_id"], n)
        .groupBy("project_id")
        .agg(F.sort_array(F.collect_list("case_id")).alias("lowest"))
    )
    wraparound_ids = F.filter("lowest", lambda other_id: other_id < F.col("case_id"))
    example_ids = F.slice(F.concat(F.reverse("following"), wraparound_ids), 1, n)
    return next_ids.join(repartition_for_skew_join(lowest_ids), "project_id").select(
        "case_id", example_ids.alias("example_ids")
    )


def resolve_gold_schema(
    cases: DataFrame, columns: DataFrame, relations: DataFrame
) -> DataFrame:
    """Resolve each case's gold labels to ``column_ids``, plus the ``relation_ids`` linking those columns."""
    outgoing_relations = relations.groupBy(
        F.col("from_column_id").alias("column_id")
    ).agg(F.collect_list(F.struct("relation_id", "to_column_id")).alias("links"))
    column_labels = columns.select(
        "project_id",
        F.concat("model_name", F.lit("."), "column_name").alias("label"),
        "column_id",
    )
    gold_columns = (
        cases.select(
            "case_id",
            "project_id",
            F.explode(distinct_non_null("gold_context")).alias("label"),
        )
        .join(
            column_labels.join(outgoing_relations, "column_id", "left"),
            ["project_id", "label"],
        )
        .groupBy("case_id")
        .agg(
            F.sort_array(F.collect_list("column_id")).alias("column_ids"),
            F.flatten(F.collect_list("links")).alias("links"),
        )
    )
    gold_relations = F.filter(
        "links", lambda link: F.array_contains("column_ids", link["to_column_id"])
    )
    return gold_columns.select(
        "case_id",
        "column_ids",
        F.sort_array(gold_relations["relation_id"]).alias("relation_ids"),
    )


def build_evaluation_set(
    cases: DataFrame, columns: DataFrame, relations: DataFrame, store: Store
) -> EvaluationSet:
    """Save the cases that have gold columns and whose project appears in ``columns`` as ``evaluation_set``.

    The files are sorted by project to enable data skipping when reading a single project.
    """
    answerable_cases = cases.filter(item_count("gold_context") > 0).select(
        "case_id",
        "project_id",
        "question",
        "gold_sql",
        null_to_empty("evidence").alias("instruction"),
    )
    enriched_cases = (
        salted_join(
            answerable_cases,
            columns.select("project_id").distinct(),
            ["project_id"],
            "left_semi",
        )
        .join(add_few_shot_examples(cases), "case_id")
        .join(resolve_gold_schema(cases, columns, relations), "case_id", "left")
        .withColumns(
            {name: array_or_empty(name) for name in ("column_ids", "relation_ids")}
        )
    )
    saved_cases = store.save(
        "evaluation_set", enriched_cases.sortWithinPartitions("project_id", "case_id")
    )
    case_count = saved_cases.count()
    logger.info("The evaluation set has %d cases", case_count)
    return EvaluationSet(saved_cases, case_count)
