"""Tests for building, patching by project and searching the persisted quantised index. Small inputs are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetwise.indexing import ITEM_KEY
from facetwise.indexing.index import SearchIndex
from facetwise.retrieval.approximate import search_index
from facetwise.retrieval.queries import search_stored_index
from tests.comparing import get_physical_plan, rows, read_table_rows
from tests.test_retrieval import compute_recall

DOCUMENT_SCHEMA = "doc_id bigint, project_id bigint, doc_kind string, item_id string, embedding array<float>"
QUESTION_SCHEMA = "asked int, project_id int, embedding array<float>"
VECTORS = np.random.default_rng(0).normal(size=(12_000, 64)).astype(np.float32)
# Form clusters about the size of an index cell, so that a query's candidates fall in only a few cells.
VECTORS += (
    2
    * np.random.default_rng(1)
    .normal(size=(188, 64))
    .astype(np.float32)
    .repeat(64, axis=0)[:12_000]
)


def document(doc_id, project_id):
    return doc_id, project_id, "sql_pair", f"item {doc_id}", VECTORS[doc_id].tolist()


def parts_read(df):
    return {re.search(r"_part=(\d+)", path)[1] for path in df.inputFiles()}


def count_scanned_rows(node):
    """Return the total number of rows output by the Parquet scans in an executed plan."""
    if node.nodeName().startswith("Scan parquet"):
        return node.metrics().apply("numOutputRows").value()
    if node.nodeName() == "AdaptiveSparkPlan" or node.nodeName().endswith("QueryStage"):
        return count_scanned_rows(
            node.executedPlan()
            if node.nodeName() == "AdaptiveSparkPlan"
            else node.plan()
        )
    return sum(
        count_scanned_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_both_sample_index_searches_meet_recall_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    matches_df = search_stored_index(spark, data_dir).withColumnRenamed(
        "question_id", "turn_id"
    )
    documents = read_table_rows(data_dir, "knowledge_docs")
    changes = read_table_rows(data_dir, "knowledge_changes")
    deleted_keys = {
        tuple(map(row.get, ITEM_KEY))
        for row in changes
        if row["change_type"] == "delete"
    }
    searches = [
        (
            "ask_turns",
            "turn_id",
            [row for row in documents if row["doc_kind"] != "instruction"],
        ),
        (
            "eval_cases",
            "case_id",
            [
                row
                for row in documents
                if tuple(map(row.get, ITEM_KEY)) not in deleted_keys
            ],
        ),
    ]
    for search_no, (table, key, indexed_docs) in enumerate(searches, start=1):
        queries = [
            {**row, "turn_id": row[key]}
            for row in read_table_rows(data_dir, table)
            if row["project_id"] <= 20
        ]
        results_df = matches_df.filter(
            f"search_no = {search_no} AND turn_id IN ({', '.join(str(row[key]) for row in queries)})"
        )
        indexed_docs = [row for row in indexed_docs if row["project_id"] <= 20]
        recall = compute_recall(
            results_df.drop("search_no"),
            queries,
            indexed_docs,
            lambda a, b: a["project_id"] == b["project_id"],
        )
        assert recall >= 0.95


def test_search_reuses_stored_codes_and_scans_only_vectors_near_candidates(
    spark, frame, tmp_path, monkeypatch
):
    index = SearchIndex(spark, str(tmp_path))
    index.build(
        frame(DOCUMENT_SCHEMA, *(document(doc_id, 1) for doc_id in range(12_000)))
    )
    monkeypatch.delattr("facetwise.operators.quantisation._codes")
    matches_df = search_index(
        frame(QUESTION_SCHEMA, (1, 1, VECTORS[7000].tolist())),
        SearchIndex(spark, str(tmp_path)),
        "asked",
    )
    assert {row.rank: row.doc_id for row in matches_df.collect()}[1] == 7000
    assert "signs" not in get_physical_plan(matches_df)
    assert (
        0
        < count_scanned_rows(matches_df._jdf.queryExecution().executedPlan())
        <= 3 * 1024
    )


def test_patch_is_atomic_and_writes_only_to_its_project_partition(
    spark, frame, tmp_path
):
    index = SearchIndex(spark, str(tmp_path))
    project_df = frame("project_id int", (3,))
    index.build(
        frame(
            DOCUMENT_SCHEMA, *(document(doc_id, doc_id % 40) for doc_id in range(400))
        )
    )
    initial_rows = rows(index.coded_documents(), "doc_id", "signs", "centre")
    initial_folders = index.store.latest().folders()
    (partition,) = parts_read(index.documents(project_df))
    assert (
        len(parts_read(index.documents())) > 8
        and index.documents(project_df).count() == 10
    )

    added_df = frame(DOCUMENT_SCHEMA, document(400, 3), document(401, 3))
    removed_df = frame(DOCUMENT_SCHEMA, document(3, 3))
    with pytest.raises(Exception, match="made-up outage"):
        index.patch(
            added_df.withColumn(
                "doc_text", F.raise_error(F.lit("made-up outage")).cast("string")
            ),
            removed_df,
        )
    assert index.store.latest().folders() == initial_folders

    snapshots = []
    for _ in range(2):
        index.patch(added_df, removed_df.union(added_df.filter("doc_id = 401")))
        snapshots.append(rows(index.coded_documents(), "doc_id", "signs", "centre"))
    assert (
        snapshots[0] == snapshots[1]
        and snapshots[0][:-1] == initial_rows[:3] + initial_rows[4:]
        and snapshots[0][-1][0] == 400
    )
    assert all(
        folder.endswith(f"_part={partition}")
        for folder in index.store.latest().folders() ^ initial_folders
    )
    assert parts_read(index.documents(project_df)) == {partition}


def test_compaction_merges_cells_from_small_patches_and_skips_other_partitions(
    spark, frame, tmp_path
):
    index = SearchIndex(spark, str(tmp_path))
    project_df = frame("project_id int", (3,))
    index.compact()
    index.build(
        frame(DOCUMENT_SCHEMA, *(document(doc_id, doc_id % 8) for doc_id in range(80)))
    )
    for doc_id in (100, 101):
        index.patch(
            frame(DOCUMENT_SCHEMA, document(doc_id, 3)),
            removed=frame(DOCUMENT_SCHEMA, document(3, 3)),
        )

    def count_cells():
        return index.coded_documents(project_df).select("cell").distinct().count()

    (partition,) = parts_read(index.documents(project_df))
    other_folders = {
        folder
        for folder in index.store.latest().folders()
        if not folder.endswith(f"_part={partition}")
    }
    documents_before = rows(index.documents())
    cells_before = count_cells()
    index.compact()
    assert rows(index.documents()) == documents_before and (
        cells_before,
        count_cells(),
    ) == (3, 1)
    assert len(index.store.latest().folders() ^ other_folders) == 1
    matches_df = search_index(
        frame(QUESTION_SCHEMA, (1, 3, VECTORS[101].tolist())), index, "asked"
    )
    assert rows(matches_df.filter("rank = 1"), "doc_id") == [(101,)]
