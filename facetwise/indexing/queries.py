"""Indexing jobs that run on a directory of tables. Each job stores its index under ``output``."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.indexing import ITEM_KEY, KNOWLEDGE_KINDS
from facetwise.indexing.hints import add_field_hints
from facetwise.indexing.index import SearchIndex
from facetwise.marts import get_mart_path
from facetwise.sources.store import Store
from facetwise.sources.tables import (
    TableFolder,
    create_literal_df,
    read_table,
    read_tables,
)
from facetwise.sources.workspace import checkpoint, new_scratch_path

SAMPLE_SQL_PAIRS = (
    {"tag": "crm", "item_id": "crm-1", "question": "Sample crm-1", "sql": "SELECT 1"},
    {"tag": "crm", "item_id": "crm-2", "question": "Sample crm-2", "sql": "SELECT 1"},
    {
        "tag": "shop",
        "item_id": "shop-1",
        "question": "Sample shop-1",
        "sql": "SELECT 1",
    },
)


def index_purge_projects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the documents of all projects with a purge event and return document counts before and after."""
    documents, changes = read_tables(
        spark, data_dir, "knowledge_docs", "knowledge_changes"
    )
    index = SearchIndex(spark, output or new_scratch_path(spark, "index"), documents)

    def count_documents(alias: str) -> DataFrame:
        return (
            index.documents()
            .groupBy("project_id", "doc_kind")
            .agg(F.count("*").alias(alias))
        )

    counts_before_df = count_documents("docs_before")
    index.purge(changes.filter(F.col("change_type") == "purge"))
    return counts_before_df.join(
        count_documents("docs_after"), ["project_id", "doc_kind"], "left"
    ).fillna(0)
