"""Tests for approximate search recall against brute force, and for retrieval rules on synthetic data."""

import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from facetwise.retrieval import queries
from facetwise.retrieval.approximate import search_all_projects
from facetwise.retrieval.budget import trim_to_budget
from facetwise.retrieval.filters import equals, fetch_documents, is_in
from facetwise.retrieval.inverted_file import InvertedFile
from facetwise.retrieval.matching import (
    find_saved_answers,
    search,
    find_similar_examples,
)
from facetwise.sources.workspace import checkpoint
from tests.comparing import rows, read_table_rows
from tests.manifests import items


def unit_vectors(records, key):
    vectors = {row[key]: np.array(row["embedding"] or [], float) for row in records}
    valid_vectors = {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in valid_vectors.items()
        if vector.any()
    }


def compute_recall(result, turns, documents, may_match):
    """Validate the scores and ranks in ``result`` and return its recall@10 against exact search."""
    query_vectors = unit_vectors(turns, "turn_id")
    doc_vectors = unit_vectors(documents, "doc_id")
    hits_by_turn = defaultdict(list)
    for turn_id, rank, doc_id, score in rows(
        result, "turn_id", "rank", "doc_id", "score"
    ):
        hits_by_turn[turn_id].append((-score, doc_id))
        assert rank == len(hits_by_turn[turn_id]) <= 10
    assert hits_by_turn.keys() <= query_vectors.keys()

    num_correct = num_expected = 0
    for turn in (turn for turn in turns if turn["turn_id"] in query_vectors):
        candidate_ids = (
            row["doc_id"]
            for row in documents
            if row["doc_id"] in doc_vectors and may_match(turn, row)
        )
        scores = {
            doc_id: (1 + query_vectors[turn["turn_id"]] @ doc_vectors[doc_id]) / 2
            for doc_id in candidate_ids
        }
        top_scores, hits = sorted(scores.values())[-10:], hits_by_turn[turn["turn_id"]]
        assert hits == sorted(set(hits)) and all(
            abs(scores[doc_id] + score) < 1e-9 for score, doc_id in hits
        )
        num_correct += sum(
            scores[doc_id] >= top_scores[0] - 1e-12 for _, doc_id in hits
        )
        num_expected += len(top_scores)
    return num_correct / num_expected


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
@pytest.mark.parametrize(
    "query, may_match",
    [
        (
            queries.vector_topk_quantised,
            lambda turn, row: row["project_id"] == turn["project_id"],
        ),
        (
            queries.vector_search_unscoped,
            lambda turn, row: row["doc_kind"] == "sql_pair",
        ),
    ],
    ids=["quantised", "unscoped"],
)
def test_approximate_search_has_high_recall(spark, request, folder, query, may_match):
    data_dir = request.getfixturevalue(folder)
    turns = read_table_rows(data_dir, "ask_turns")
    documents = read_table_rows(data_dir, "knowledge_docs")
    assert compute_recall(query(spark, data_dir), turns, documents, may_match) >= 0.9


def test_unscoped_search_handles_unclustered_vectors_and_is_reproducible_from_persisted_index(
    frame, store
):
    vectors = (
        np.random.default_rng(0).normal(size=(900, 64)).astype(np.float32).tolist()
    )
    turns = frame("turn_id bigint, embedding array<float>", *enumerate(vectors[:400]))
    documents = frame(
        "doc_id bigint, embedding array<float>", *enumerate(vectors[400:])
    )
    result = search_all_projects(turns, documents, "turn_id")
    assert (
        compute_recall(
            result, turns.collect(), documents.collect(), lambda turn, row: True
        )
        >= 0.9
    )
    InvertedFile(store.spark, store.path).build(documents.repartition(3))
    assert rows(
        InvertedFile(store.spark, store.path).search(turns.repartition(5), "turn_id")
    ) == rows(result)


def test_unscoped_search_maintains_recall_with_many_clusters_per_ivf_cell(frame):
    rng = np.random.default_rng(1)
    vectors = np.tile(rng.normal(size=(1200, 64)), (21, 1)) + 0.7 * rng.normal(
        size=(25_200, 64)
    )
    vectors = vectors.astype(np.float32).tolist()
    turns = frame("turn_id bigint, embedding array<float>", *enumerate(vectors[:60]))
    documents = frame(
        "doc_id bigint, embedding array<float>", *enumerate(vectors[1200:])
    )
    result = search_all_projects(turns, documents, "turn_id")
    assert (
        compute_recall(
            result,
            turns.collect(),
            documents.toArrow().to_pylist(),
            lambda turn, row: True,
        )
        >= 0.9
    )


def test_search_supports_self_join(frame):
    vectors = [(1, 1, [1.0] * 64), (2, 1, [1.0] * 32 + [0.0] * 32)]
    documents = frame(
        "doc_id bigint, project_id bigint, embedding array<float>", *vectors
    )
    result = search(documents.withColumn("asked", F.col("doc_id")), documents, "asked")
    assert rows(result, "asked", "rank", "doc_id") == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 1, 2),
        (2, 2, 1),
    ]


def test_similarity_thresholds_are_inclusive(frame):
    def make_vector(x, y):
        return [x, y] + [0] * 62

    turns = frame(
        "turn_id bigint, project_id bigint, embedding array<float>",
        (1, 1, make_vector(1, 0)),
        (2, 1, make_vector(0, -1)),
    )
    points = [(4, 3), (3, 4), (0, 1), (-1, 0)]
    index = frame(
        "doc_id bigint, project_id bigint, embedding array<float>, item_id string, doc_text string, payload string",
        *[(doc_id, 1, make_vector(*point)) for doc_id, point in enumerate(points)],
    )
    assert rows(search(turns.limit(1), index, "turn_id"), "score") == [
        (0.0,),
        (0.5,),
        (0.8,),
        (0.9,),
    ]
    examples = find_similar_examples(
        turns, index.withColumn("doc_kind", F.lit("sql_pair")), "turn_id"
    )
    assert rows(examples, "turn_id", "doc_id") == [(1, 0), (1, 1)]
    saved_answers = find_saved_answers(
        turns, index.withColumn("doc_kind", F.lit("view_question")), "turn_id"
    )
    assert rows(saved_answers, "turn_id", "doc_id") == [(1, 0), (2, None)]


def test_deduplicates_documents_matching_multiple_or_conditions(frame):
    requests = frame(
        "id int, project_id int, names array<string>, kind string",
        (1, 1, ["a", "a", None], "x"),
        (2, 1, None, None),
    )
    index = frame(
        "doc_id int, project_id int, name string, kind string, live boolean",
        *[
            (1, 1, "a", "x", True),
            (2, 1, None, "x", True),
            (3, 1, "a", "y", False),
            (4, 2, "a", "x", True),
        ],
    )
    condition = (
        is_in("name", F.col("names")) | equals("kind", F.col("kind"))
    ) & equals("live", True)
    assert rows(fetch_documents(requests, index, "id", condition)) == [
        (1, 1, 2),
        (1, 2, 2),
        (2, None, 0),
    ]


@pytest.mark.parametrize("budget, kept", [(1200, 120), (1000, 70), (200, 20), (100, 0)])
def test_trims_results_to_token_budget_in_fifty_row_steps(frame, budget, kept):
    result = [[f"{i:036}", None] for i in range(120)]
    trimmed = trim_to_budget(
        frame("rows array<array<string>>", (result,)), "rows", budget
    ).first()
    assert (trimmed.rows, trimmed.kept_tokens, trimmed.total_tokens) == (
        result[:kept],
        10 * kept,
        1200,
    )
