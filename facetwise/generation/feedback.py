"""Regenerate SQL for previously answered questions based on user feedback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.generation.ask import Services
from facetwise.generation.sql_writing import DOCUMENT_COLUMNS, sql_prompt, write_sql
from facetwise.indexing.embedding import embed_for_search
from facetwise.retrieval.deployed import with_named_models
from facetwise.retrieval.routing import gather_context, with_default_instructions
from facetwise.sources.store import Store
from facetwise.sources.workspace import checkpoint

ANSWER_KEY = "answer_id"
FEEDBACK_COLUMNS = [
    "turn_id",
    "project_id",
    "question",
    "sql_text",
    "corrected_reasoning",
    "chosen_tables",
]
MAX_CORRECTIONS = 1

REWRITE_SQL_PROMPT = """
    The user has corrected the reasoning behind an earlier SQL query. Rewrite the query so that it follows
    the corrected reasoning, with the tables in the schema.
"""


def answer_id() -> Column:
    """Hash the feedback columns into an answer ID, so different feedback on the same turn gets a different ID."""
    return F.sha2(F.to_json(F.struct(*FEEDBACK_COLUMNS)), 256)


def regenerate_sql(
    feedback: DataFrame, documents: DataFrame, services: Services, store: Store
) -> DataFrame:
    """Generate an answer for each ``feedback`` row, upsert the answers into ``reworked_answers`` and return them.

    ``feedback`` must contain ``FEEDBACK_COLUMNS``. The prompt includes the chosen tables that are deployed
    (listed in ``table_names``) and the question's examples and instructions. A failing statement gets one
    correction attempt, and ``new_sql`` is set only for valid SQL. Each answer references its ``turn_id``; the
    turn's original SQL is not modified. Feedback already answered by the same model is skipped.
    """
    feedback = (
        feedback.select(*FEEDBACK_COLUMNS)
        .withColumn(ANSWER_KEY, answer_id())
        .distinct()
    )
    with store.update() as version:
        pending_df = feedback
        if "reworked_answers" in version:
            is_answered = (F.col("outcome") != "no_reply") & (
                F.col("answered_by") == services.model.name
            )
            pending_df = pending_df.join(
                version.read("reworked_answers").filter(is_answered),
                ANSWER_KEY,
                "left_anti",
            )
        embedded_df = embed_for_search(pending_df, "question", services.embedder)
        context_df = gather_context(
            embedded_df, documents, ANSWER_KEY, DOCUMENT_COLUMNS
        ).drop("tables", "saved")
        context_df = checkpoint(
            with_named_models(context_df, documents, ANSWER_KEY, "chosen_tables")
        )

        prompt = sql_prompt(
            REWRITE_SQL_PROMPT,
            question="question",
            earlier_sql="sql_text",
            reasoning="corrected_reasoning",
        )
        requests_df = with_default_instructions(
            context_df.withColumn("schema", F.col("objects.ddl")), documents
        )
        run_dir = f"{store.path}/run-{version.number + 1}"
        generated_df = write_sql(
            requests_df.withColumn("prompt", prompt),
            ANSWER_KEY,
            services.model,
            services.dry_run,
            run_dir,
            MAX_CORRECTIONS,
        )
        metadata_df = context_df.select(
            ANSWER_KEY, "turn_id", F.col("objects.name").alias("table_names")
        )
        new_sql = F.when(F.col("outcome") == "valid", F.col("sql_text"))
        new_columns = {"new_sql": new_sql, "answered_by": F.lit(services.model.name)}
        answers_df = (
            metadata_df.join(generated_df, ANSWER_KEY)
            .withColumns(new_columns)
            .drop("sql_text")
        )
        version.patch("reworked_answers", [ANSWER_KEY], answers_df)
        return version.read("reworked_answers").join(feedback, ANSWER_KEY, "left_semi")
