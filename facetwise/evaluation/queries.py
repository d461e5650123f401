"""Evaluation jobs that read their tables from a data directory and write any output tables to ``output``."""

from pyspark.sql import DataFrame, SparkSession

from facetwise.evaluation.clauses import compute_clause_scores
from facetwise.evaluation.context import compute_context_scores, evaluate_retrieval
from facetwise.evaluation.datasets import build_evaluation_set
from facetwise.evaluation.results import (
    compute_execution_match,
    compute_result_accuracy,
)
from facetwise.retrieval.schema import build_table_ddl
from facetwise.sources.store import Store
from facetwise.sources.tables import read_table, read_tables
from facetwise.sources.workspace import new_scratch_path


def eval_set_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save an evaluation set of valid cases with their columns, relationships and few-shot examples."""
    tables = read_tables(
        spark, data_dir, "eval_cases", "model_columns", "model_relations"
    )
    eval_set = build_evaluation_set(*tables, _store(spark, output))
    return eval_set.cases.select(
        "case_id",
        "project_id",
        "example_ids",
        "column_ids",
        "relation_ids",
        "instruction",
    )


def eval_retrieval_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrieve tables for every case and score their columns against the gold columns."""
    tables = read_tables(
        spark, data_dir, "eval_cases", "knowledge_docs", "model_columns"
    )
    return evaluate_retrieval(*tables, _store(spark, output))


def eval_result_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each predicted result against the gold result on the columns they share by name."""
    return compute_result_accuracy(read_table(spark, data_dir, "eval_cases"))


def eval_execution_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether predicted and gold SQL return the same rows on every test database, ignoring column order."""
    return compute_execution_match(read_table(spark, data_dir, "eval_cases"))


def eval_context_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute context recall, relevancy, answer relevancy, faithfulness and rank-aware precision per case."""
    return compute_context_scores(read_table(spark, data_dir, "eval_cases"))


def eval_clause_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold and predicted SQL clause by clause."""
    return compute_clause_scores(read_table(spark, data_dir, "eval_cases"))


def _store(spark: SparkSession, output: str | None) -> Store:
    return Store(spark, output or new_scratch_path(spark, "evaluation"))
