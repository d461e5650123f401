"""Context metrics over each case's gold, retrieved and predicted arrays of ``model.column`` labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions.arrays import item_count, array_or_empty, distinct_non_null
from facetwise.functions.numbers import null_to_zero
from facetwise.operators.joins import repartition_for_skew_join
from facetwise.retrieval.schema import MODEL, find_relevant_tables
from facetwise.sources.store import Store

GOLD = "gold_context"
RETRIEVED = "retrieved_context"
PREDICTED = "predicted_context"


def count_shared_labels(left_col: str, right_col: str) -> Column:
    """Count the distinct non-null labels present in both array columns."""
    return F.size(
        F.array_intersect(distinct_non_null(left_col), array_or_empty(right_col))
    )


def overlap_scores() -> dict[str, Column]:
    """Return the four set-overlap metrics by name. Each is null when its denominator is 0."""
    return {
        "recall": F.try_divide(
            count_shared_labels(GOLD, RETRIEVED), F.size(distinct_non_null(GOLD))
        ),
        "relevancy": F.try_divide(
            count_shared_labels(GOLD, RETRIEVED), item_count(RETRIEVED)
        ),
        "answer_relevancy": F.try_divide(
            count_shared_labels(PREDICTED, GOLD), F.size(distinct_non_null(PREDICTED))
        ),
        "faithfulness": F.try_divide(
            count_shared_labels(PREDICTED, RETRIEVED),
            F.size(distinct_non_null(PREDICTED)),
        ),
    }


def context_precision() -> Column:
    """Compute rank-aware precision of the retrieved labels, relative to the order of the gold labels.

    For each rank k whose retrieved label is in the gold top k, take the overlap of the two top-k lists
    divided by k. The sum of these terms is normalized by the overlap of the full lists.
    """

    def precision_at_rank(label: Column, index: Column) -> Column:
        gold_top_k, retrieved_top_k = (
            F.slice(labels, 1, index + 1) for labels in (GOLD, RETRIEVED)
        )
        overlap = F.size(
            F.array_intersect(distinct_non_null(gold_top_k), retrieved_top_k)
        )
        return F.when(
            F.array_contains(gold_top_k, label), overlap / (index + 1)
        ).otherwise(0.0)

    total = F.aggregate(
        F.transform(RETRIEVED, precision_at_rank), F.lit(0.0), lambda acc, x: acc + x
    )
    return null_to_zero(F.try_divide(total, count_shared_labels(GOLD, RETRIEVED)))


def compute_context_scores(cases: DataFrame) -> DataFrame:
    """Compute all five context metrics for each case."""
    scores = {**overlap_scores(), "context_precision": context_precision()}
    return cases.select(
        "case_id", *[score.alias(name) for name, score in scores.items()]
    )


def evaluate_retrieval(
    cases: DataFrame, index: DataFrame, columns: DataFrame, store: Store
) -> DataFrame:
    """Retrieve tables for each case, save their columns to the ``predictions`` table, and score them."""
    label = F.concat("model_name", F.lit("."), "column_name")
    model_labels = columns.groupBy(*MODEL).agg(F.collect_set(label).alias("labels"))
    retrieved = (
        find_relevant_tables(cases, index, "case_id")
        .join(repartition_for_skew_join(model_labels), MODEL)
        .groupBy("case_id")
        .agg(
            F.count("*").cast("int").alias("tables_found"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("labels")))).alias(
                RETRIEVED
            ),
        )
    )
    predictions = store.save(
        "predictions",
        cases.select("case_id", "project_id", "question", GOLD).join(
            retrieved, "case_id", "left"
        ),
    )
    scores = overlap_scores()
    return predictions.select(
        "case_id",
        null_to_zero("tables_found").alias("tables_found"),
        item_count(RETRIEVED).alias("columns_found"),
        count_shared_labels(GOLD, RETRIEVED).alias("hits"),
        *[scores[name].alias(name) for name in ("recall", "relevancy")],
    )
