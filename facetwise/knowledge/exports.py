"""Export the index's example pairs and instructions in the CSV import format."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions.arrays import collect_ordered_list
from facetwise.functions.text import null_to_empty
from facetwise.indexing import ITEM_KEY
from facetwise.operators.ranking import latest_per_key
from facetwise.sources.csv import read_csv, write_csv

EXPORTED_ID_PREFIX = "exported_instruction_"


class ExportResult(NamedTuple):
    pairs: DataFrame
    instructions: DataFrame


def export_knowledge(documents: DataFrame, path: str) -> ExportResult:
    """Write one record per item to the ``sql_pairs`` and ``instructions`` CSV directories and read them back.

    Each item's text and flags come from its latest document, the one with the highest ``doc_id``.
    """
    pairs_df = latest_per_key(
        documents.filter(F.col("doc_kind") == "sql_pair"), ITEM_KEY, ["doc_id"]
    ).select(
        "project_id",
        null_to_empty("doc_text").alias("question"),
        null_to_empty("payload").alias("sql"),
    )
    # Deduplicate questions first so that each appears only once in an instruction's list.
    questions_df = (
        documents.filter(F.col("doc_kind") == "instruction")
        .groupBy(*ITEM_KEY, "doc_text")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max(F.struct("doc_id", "payload", "is_default")).alias("latest"),
        )
    )
    latest_doc = F.max("latest")
    instruction_id = F.concat(F.lit(EXPORTED_ID_PREFIX), "item_id").alias(
        "instruction_id"
    )
    instructions_df = questions_df.groupBy("project_id", instruction_id).agg(
        null_to_empty(latest_doc["payload"]).alias("instruction"),
        F.array_join(
            collect_ordered_list("doc_text", "first_id", where=F.col("doc_text") != ""),
            ";",
        ).alias("questions"),
        latest_doc["is_default"].eqNullSafe(True).cast("string").alias("is_default"),
    )
    return ExportResult(
        _write_and_read_back(pairs_df, f"{path}/sql_pairs"),
        _write_and_read_back(instructions_df, f"{path}/instructions"),
    )


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
