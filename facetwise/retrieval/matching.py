"""Match questions to documents in the same project."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions.numbers import null_to_zero
from facetwise.operators.joins import (
    salted_join,
    repartition_for_skew_join,
    union_by_name,
)
from facetwise.operators.nearest import nearest
from facetwise.operators.ordered import with_row_number

TOP_K = 10
MIN_EXAMPLE_SCORE = 0.7
MIN_INSTRUCTION_SCORE = 0.7
MIN_SAVED_ANSWER_SCORE = 0.9


def is_kind(doc_kind: str) -> Column:
    return F.col("doc_kind") == doc_kind


def search(
    questions: DataFrame,
    documents: DataFrame,
    key: str,
    columns: Sequence[str] = (),
    k: int = TOP_K,
    min_score: float | Mapping[str, float] | None = None,
    group_col: str | None = None,
) -> DataFrame:
    """Return each question's ``k`` nearest ``documents`` in its project, with their ``columns``, score and rank."""
    return nearest(
        questions.select(key, "project_id", "embedding"),
        documents.select("doc_id", "project_id", "embedding", *columns),
        key,
        ["project_id"],
        k,
        min_score,
        group_col,
    )


def find_similar_examples(
    questions: DataFrame,
    index: DataFrame,
    key: str,
    k: int = TOP_K,
    min_score: float = MIN_EXAMPLE_SCORE,
) -> DataFrame:
    """Return the stored question-SQL pairs similar enough to each question to serve as few-shot examples."""
    matches = search(
        questions,
        index.filter(is_kind("sql_pair")),
        key,
        ["item_id", "doc_text", "payload"],
        k,
        min_score,
    )
    return matches.selectExpr(
        key,
        "rank",
        "doc_id",
        "item_id AS pair_id",
        "doc_text AS question",
        "payload AS sql_text",
        "score",
    )


def find_saved_answers(
    questions: DataFrame,
    index: DataFrame,
    key: str,
    min_score: float = MIN_SAVED_ANSWER_SCORE,
) -> DataFrame:
    """Return every question with the saved view that already answers it, or nulls if there is none."""
    matches = search(
        questions,
        index.filter(is_kind("view_question")),
        key,
        ["item_id", "payload"],
        1,
        min_score,
    )
    saved_answers = matches.selectExpr(
        key, "doc_id", "item_id AS view_name", "payload AS sql_text", "score"
    )
    return questions.select(key).join(saved_answers, key, "left")


def find_applicable_instructions(
    questions: DataFrame,
    index: DataFrame,
    key: str,
    k: int = TOP_K,
    min_score: float = MIN_INSTRUCTION_SCORE,
) -> DataFrame:
    """Return each question's instructions, numbered by ``position``: all project defaults, then similarity matches."""
    instructions = index.filter(is_kind("instruction"))
    columns = ["item_id", "payload", "is_default"]
    defaults = instructions.filter("is_default").select(
        "project_id", "doc_id", *columns
    )
    numbered_defaults = with_row_number(
        defaults, ["project_id"], ["doc_id"], "position"
    )
    default_matches = salted_join(
        questions.select(key, "project_id"), numbered_defaults, ["project_id"]
    )
    similarity_matches = (
        search(
            questions,
            instructions.filter(~F.col("is_default")),
            key,
            columns,
            k,
            min_score,
        )
        .join(
            repartition_for_skew_join(defaults.groupBy("project_id").count()),
            "project_id",
            "left",
        )
        .withColumn("position", null_to_zero("count") + F.col("rank"))
    )
    aliased_columns = ("item_id AS instruction_id", "payload AS instruction")
    all_matches = union_by_name(default_matches, similarity_matches)
    return all_matches.selectExpr(
        key,
        "int(position) AS position",
        "doc_id",
        *aliased_columns,
        "is_default",
        "score"
    )
