"""Compare gold and predicted SQL using their pre-parsed clause components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions.arrays import array_or_empty


def is_exact_match() -> Column:
    """Return whether the gold and predicted statements have the same multiset of components."""
    return F.sort_array(_extract_components("gold_clauses")) == F.sort_array(
        _extract_components("predicted_clauses")
    )


def compute_clause_scores(cases: DataFrame) -> DataFrame:
    """Count the gold, predicted and common components per case and clause, and flag whether they all match."""
    tagged_components = F.concat(
        _extract_components("gold_clauses", F.lit(True).alias("is_gold")),
        _extract_components("predicted_clauses", F.lit(False).alias("is_gold")),
    )
    counts = {
        "gold_count": F.col("gold"),
        "predicted_count": F.col("predicted"),
        "common_count": F.least("gold", "predicted"),
    }
    return (
        cases.withColumn("exact_match", is_exact_match())
        .select("case_id", "exact_match", F.inline(tagged_components))
        .repartition("case_id")
        .groupBy("case_id", "exact_match", "clause", "component")
        .agg(
            F.count_if("is_gold").alias("gold"),
            F.count_if(~F.col("is_gold")).alias("predicted"),
        )
        .groupBy("case_id", "exact_match", "clause")
        .agg(
            *[F.sum(count).cast("int").alias(name) for name, count in counts.items()],
            F.bool_and(F.col("gold") == F.col("predicted")).alias("clause_match"),
        )
        .select("case_id", "clause", *counts, "clause_match", "exact_match")
    )


def _extract_components(clauses_col: str, *extra_fields: Column) -> Column:
    def build_component(item: Column) -> Column:
        return F.struct(
            item["clause"].alias("clause"),
            item["component"].alias("component"),
            *extra_fields,
        )

    return array_or_empty(F.transform(clauses_col, build_component))
