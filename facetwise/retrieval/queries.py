"""Retrieval jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.indexing import ITEM_KEY
from facetwise.indexing.index import SearchIndex
from facetwise.retrieval import approximate, matching, schema
from facetwise.retrieval.budget import trim_to_budget
from facetwise.retrieval.filters import equals, fetch_documents, is_in
from facetwise.retrieval.history import build_search_texts
from facetwise.retrieval.inverted_file import InvertedFile
from facetwise.sources.store import Store
from facetwise.sources.tables import read_table, read_tables
from facetwise.sources.workspace import new_scratch_path

KEY = "turn_id"


def thread_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every question with the recent answered turns in its thread and the search text built from them."""
    return build_search_texts(read_table(spark, data_dir, "ask_turns"))


def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's ten nearest documents in its project, by exact search."""
    matches = matching.search(
        *_read_turns_and_index(spark, data_dir), KEY, ["doc_kind"]
    )
    return matches.select(KEY, "rank", "doc_id", "doc_kind", "score")


def vector_topk_quantised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's ten nearest documents in its project, rescored from a one-bit shortlist."""
    return approximate.search_quantised(
        *_read_turns_and_index(spark, data_dir), KEY
    ).select(KEY, "rank", "doc_id", "score")


def search_stored_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a quantised index and search it for all turns, then patch it and search it for all evaluation questions.

    The patch adds the instructions and removes every item that was ever deleted.
    """
    table_names = ("knowledge_docs", "knowledge_changes", "ask_turns", "eval_cases")
    documents, changes, turns, cases = read_tables(spark, data_dir, *table_names)
    index = SearchIndex(spark, output or new_scratch_path(spark, "index"))
    is_instruction = matching.is_kind("instruction")

    def run_search(search_no: int, questions: DataFrame, key: str) -> DataFrame:
        matches = approximate.search_index(
            questions.withColumnRenamed(key, "question_id"), index, "question_id"
        )
        return matches.select(
            F.lit(search_no).alias("search_no"),
            "question_id",
            "rank",
            "doc_id",
            "score",
        )

    index.build(documents.filter(~is_instruction))
    initial_matches = run_search(1, turns, KEY)
    index.patch(
        added=documents.filter(is_instruction),
        removed=changes.filter(F.col("change_type") == "delete"),
    )
    return initial_matches.union(run_search(2, cases, "case_id"))


def vector_search_unscoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's ten nearest example pairs of any project, without comparing every pair."""
    turns, index = _read_turns_and_index(spark, data_dir)
    matches = approximate.search_all_projects(
        turns, index.filter(matching.is_kind("sql_pair")), KEY
    )
    return matches.select(KEY, "rank", "doc_id", "score")


def search_inverted_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Each test question's ten nearest documents of any project, from stored cells that were patched since.

    The patch adds the instructions and removes every item that was ever deleted.
    """
    documents, changes, cases = read_tables(
        spark, data_dir, "knowledge_docs", "knowledge_changes", "eval_cases"
    )
    index = InvertedFile(spark, output or new_scratch_path(spark, "cells"))
    is_instruction = matching.is_kind("instruction")
    deleted_docs = documents.join(
        changes.filter(F.col("change_type") == "delete"), ITEM_KEY, "left_semi"
    )
    index.build(documents.filter(~is_instruction))
    index.patch(added=documents.filter(is_instruction), removed=deleted_docs)
    return index.search(cases, "case_id").select("case_id", "rank", "doc_id", "score")


def match_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored question-SQL pairs that can serve as few-shot examples for each question."""
    return matching.find_similar_examples(*_read_turns_and_index(spark, data_dir), KEY)


def match_saved_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every question with the saved view whose SQL it can reuse, if there is one."""
    return matching.find_saved_answers(*_read_turns_and_index(spark, data_dir), KEY)


def match_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's default instructions, followed by instructions with similar trigger questions."""
    return matching.find_applicable_instructions(
        *_read_turns_and_index(spark, data_dir), KEY
    )


def index_filter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the selected tables' descriptions and the default instructions for every turn with non-empty ``picks``."""
    turns, index = _read_turns_and_index(spark, data_dir)
    is_selected_table = equals("doc_kind", "table_description") & is_in(
        "item_id", F.col("picks.model_name")
    )
    is_default_instruction = equals("doc_kind", "instruction") & equals(
        "is_default", True
    )
    requests = turns.filter(F.array_size("picks") > 0)
    return fetch_documents(
        requests,
        index,
        KEY,
        is_selected_table | is_default_instruction,
        ["doc_kind", "item_id"],
    )


def retrieve_schema_ddl(
    spark: SparkSession, data_dir: str, budget: int = 500
) -> DataFrame:
    """Return the DDL of each question's most relevant tables, flagged when it exceeds the token budget."""
    tables = schema.find_relevant_tables(*_read_turns_and_index(spark, data_dir), KEY)
    ddl = schema.build_table_ddl(read_table(spark, data_dir, "model_columns"))
    schema_context = schema.build_schema_context(tables, ddl, KEY, budget)
    return schema_context.select(
        KEY, "model_name", "ddl", "has_calculated", "tokens", "needs_pruning"
    )


def prune_schema_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune each question's schema to the selected tables and columns and the join keys between them."""
    tables = read_tables(
        spark, data_dir, "ask_turns", "model_columns", "model_relations"
    )
    return schema.prune_schema(*tables, KEY).drop("project_id")


def trim_result_to_budget(
    spark: SparkSession, data_dir: str, budget: int = 300
) -> DataFrame:
    """Return the row and token counts of each stored result before and after trimming it to the token budget."""
    cases = read_table(spark, data_dir, "eval_cases")
    results = cases.select(
        "case_id", F.posexplode("executions.gold_rows").alias("result_no", "rows")
    )
    return trim_to_budget(
        results.withColumn("result_no", F.col("result_no") + 1), "rows", budget
    ).drop("rows")


def _read_turns_and_index(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "ask_turns", "knowledge_docs")
