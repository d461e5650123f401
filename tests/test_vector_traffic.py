"""Tests for how vector searches shuffle and broadcast embeddings, using synthetic vectors."""

import numpy as np
import pytest

from facetwise.operators.nearest import nearest
from facetwise.retrieval import approximate
from facetwise.sources.tables import write_table
from tests.comparing import rows
from tests.exchanges import find_operators, capture_plan_operators


@pytest.fixture
def vectors(frame, tmp_path):
    def write_embeddings(id_col, count):
        embeddings = np.random.default_rng(count).normal(size=(count, 64)).tolist()
        records = [
            (row_id, 1, embedding) for row_id, embedding in enumerate(embeddings)
        ]
        return write_table(
            frame(f"{id_col} long, project_id long, embedding array<float>", *records),
            str(tmp_path / id_col),
        )

    return write_embeddings("turn_id", 20), write_embeddings("doc_id", 100)


def test_cross_project_search_does_not_broadcast_vectors(spark, vectors):
    operators = capture_plan_operators(
        spark, lambda: approximate.search_all_projects(*vectors, "turn_id")
    )
    assert find_operators(operators, "Exchange", "turn_id", "embedding")
    assert find_operators(operators, "BroadcastExchange", "embedding") == []


def test_quantised_search_avoids_broadcast_and_per_pair_shuffle_of_vectors_and_codes(
    spark, vectors
):
    operators = capture_plan_operators(
        spark, lambda: approximate.search_quantised(*vectors, "turn_id")
    )
    for column in ("embedding", "_document", "_members", "centre"):
        assert find_operators(operators, "BroadcastExchange", column) == []
    assert find_operators(operators, "Exchange", "turn_id", "_document") == []


def test_nearest_filters_out_matches_below_per_kind_min_score(frame):
    query_vector = [1.0] + [0.0] * 63
    orthogonal_vector = [0.0] * 63 + [1.0]
    queries_df = frame(
        "turn_id long, project_id long, embedding array<float>",
        (1, 1, query_vector),
        (2, 2, query_vector),
    )
    documents = [
        ("pair", None),
        ("pair", orthogonal_vector),
        ("table", orthogonal_vector),
        ("pair", query_vector),
        (None, query_vector),
    ]
    schema = "doc_id long, project_id long, kind string, embedding array<float>"
    documents_df = frame(
        schema, *[(doc_id, 1, *document) for doc_id, document in enumerate(documents)]
    )
    matches_df = nearest(
        queries_df,
        documents_df,
        "turn_id",
        ["project_id"],
        5,
        min_score={"pair": 0.7},
        per="kind",
    )
    assert rows(matches_df, "turn_id", "doc_id", "score", "rank") == [
        (1, 2, 0.5, 1),
        (1, 3, 1.0, 1),
    ]
