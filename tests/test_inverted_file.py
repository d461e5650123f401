"""Tests for the persisted inverted file (IVF) index used in cross-project search. Small inputs are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetwise.indexing import ITEM_KEY
from facetwise.retrieval.inverted_file import InvertedFile
from facetwise.retrieval.queries import search_inverted_file
from facetwise.sources.store import Version
from tests.comparing import rows, read_table_rows
from tests.test_retrieval import compute_recall
from tests.test_stored_index import parts_read

DOCUMENT_SCHEMA = "doc_id bigint, embedding array<float>"
QUESTION_SCHEMA = "turn_id bigint, embedding array<float>"


def topics(num_topics, topic_size, seed, offset=0.0):
    """Generate clustered vectors ordered by topic, mimicking IDs assigned project by project."""
    rng = np.random.default_rng(seed)
    centroids = offset + rng.normal(size=(num_topics, 64))
    return (
        (
            centroids.repeat(topic_size, axis=0)
            + 0.3 * rng.normal(size=(num_topics * topic_size, 64))
        )
        .astype(np.float32)
        .tolist()
    )


def max_cell_size(index):
    return index.documents().groupBy("cell").count().agg(F.max("count")).first()[0]


def test_sample_index_maintains_recall_after_incremental_update(spark, sample_dir):
    documents = read_table_rows(sample_dir, "knowledge_docs")
    changes = read_table_rows(sample_dir, "knowledge_changes")
    deleted_keys = {
        tuple(map(row.get, ITEM_KEY))
        for row in changes
        if row["change_type"] == "delete"
    }
    indexed_docs = [
        row for row in documents if tuple(map(row.get, ITEM_KEY)) not in deleted_keys
    ]
    queries = [
        {**row, "turn_id": row["case_id"]}
        for row in read_table_rows(sample_dir, "eval_cases")
    ]
    results_df = search_inverted_file(spark, sample_dir).withColumnRenamed(
        "case_id", "turn_id"
    )
    assert (
        len(indexed_docs) < len(documents)
        and compute_recall(results_df, queries, indexed_docs, lambda turn, row: True)
        >= 0.9
    )


def test_cells_are_balanced_and_search_scans_few_cells(
    spark, frame, tmp_path, monkeypatch
):
    vectors = topics(50, 200, seed=0)
    index = InvertedFile(spark, str(tmp_path))
    index.build(frame(DOCUMENT_SCHEMA, *enumerate(vectors)))
    assert max_cell_size(index) <= 600

    fetched_dfs = []
    original_look_up = Version.look_up
    monkeypatch.setattr(
        Version,
        "look_up",
        lambda *args: fetched_dfs.append(original_look_up(*args)) or fetched_dfs[-1],
    )
    results = rows(
        index.search(frame(QUESTION_SCHEMA, (1, vectors[7000])), "turn_id", k=11),
        "rank",
        "doc_id",
    )
    assert len(results) == 11 and results[0] == (1, 7000)
    assert sum(df.count() for df in fetched_dfs) <= 600
    assert (
        len(set().union(*map(parts_read, fetched_dfs)))
        <= len(parts_read(index.documents())) / 2
    )
