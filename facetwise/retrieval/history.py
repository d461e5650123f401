"""Conversation history used as context for follow-up questions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions.text import null_to_empty
from facetwise.operators.ordered import with_previous_values

TURNS_FETCHED = 10
TURNS_KEPT = 5


def with_history(
    turns: DataFrame,
    *fields: str,
    lookback: int = TURNS_FETCHED,
    max_turns: int = TURNS_KEPT
) -> DataFrame:
    """Return each turn's ``fields`` and a ``history`` array of the same fields from earlier turns in its thread.

    The history holds the latest ``max_turns`` turns that have SQL among the previous ``lookback``, oldest first.
    """
    order_by = ["created_at", "turn_id"]
    columns = dict.fromkeys(["thread_id", *order_by, *fields])
    projected = turns.select(*columns, (F.col("sql_text") != "").alias("_answered"))
    history_entry = F.when(F.col("_answered"), F.struct(*fields))
    excess_turns = F.greatest(F.size("history") - max_turns, F.lit(0))
    return (
        with_previous_values(
            projected, ["thread_id"], order_by, history_entry, lookback, "history"
        )
        .withColumn("history", F.slice("history", excess_turns + 1, max_turns))
        .drop("_answered")
    )


def search_text() -> Column:
    """Build a turn's search text by concatenating the questions in its ``history`` and its own question."""
    return F.concat(
        F.array_join("history.question", "\n", ""),
        F.lit("\n"),
        null_to_empty("question"),
    )


def build_search_texts(turns: DataFrame) -> DataFrame:
    """Return the history turn IDs and search text for each turn."""
    return with_history(turns, "turn_id", "question").select(
        "turn_id",
        "thread_id",
        F.col("history.turn_id").alias("history_ids"),
        search_text().alias("search_text"),
    )
