"""Approximate vector search. Both methods approximate only candidate selection; returned scores are exact."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from facetwise.indexing.index import SearchIndex
from facetwise.operators.clustering import cell_centres, cluster
from facetwise.operators.joins import (
    among,
    broadcast_or_salted_join,
    disable_broadcast,
    repartition_for_skew_join,
    union_by_name,
)
from facetwise.operators.nearest import (
    top_k_matches,
    get_embedding_dimensions,
    compare_in_tiles,
    nearest,
    filter_valid_embeddings,
)
from facetwise.operators.quantisation import (
    CELL_ROWS,
    best_estimates,
    packed_cells,
    with_codes,
)
from facetwise.operators.ranking import top_n_per_group
from facetwise.operators.similarity import (
    paired_cosine_scores,
    extract_valid_vectors,
    find_candidate_cells,
)
from facetwise.retrieval.matching import TOP_K
from facetwise.sources.workspace import checkpoint

OVERSAMPLING = 3
# In high dimensions, only about this fraction of a distance projects onto any one direction.
DEFAULT_PROBE_FACTOR = 0.3
# The constant scope column that :func:`with_global_scope` adds to every row.
GLOBAL_SCOPE_KEY = ["_scope"]

_DOCUMENT_KEY = ["project_id", "doc_id"]


def search_index(
    questions: DataFrame,
    index: SearchIndex,
    key: str,
    k: int = TOP_K,
    oversampling: int = OVERSAMPLING,
) -> DataFrame:
    """Run :func:`search_binary_codes` on the current quantised index, reading only the queried projects' partitions."""
    return search_binary_codes(
        questions, index.coded_documents(questions), key, k, oversampling
    )


def search_quantised(
    questions: DataFrame,
    documents: DataFrame,
    key: str,
    k: int = TOP_K,
    oversampling: int = OVERSAMPLING,
) -> DataFrame:
    """Quantise ``documents`` on the fly and search them with :func:`search_binary_codes`."""
    quantised_docs = checkpoint(
        with_codes(documents.select(*_DOCUMENT_KEY, "embedding"), ["project_id"])
    )
    return search_binary_codes(questions, quantised_docs, key, k, oversampling)


def search_binary_codes(
    questions: DataFrame,
    quantised_docs: DataFrame,
    key: str,
    k: int = TOP_K,
    oversampling: int = OVERSAMPLING,
) -> DataFrame:
    """Return each question's ``k`` nearest documents in its project by rescoring a shortlist from one-bit codes.

    The tiles of a large project contain only codes. Full vectors are fetched just for the shortlisted documents
    and joined to a question's vector once per cell. Question vectors stay at full precision, which improves the
    shortlist at no extra cost.
    """
    dimensions = get_embedding_dimensions(quantised_docs)
    project_id = F.col("project_id").cast("bigint")
    questions = filter_valid_embeddings(
        questions.select(key, project_id, "embedding").dropna(subset="project_id")
    )
    quantised_docs = quantised_docs.withColumn("project_id", project_id)
    pair_schema = (
        questions.drop("embedding")
        .schema.add("cell", "long")
        .add("doc_id", "long")
        .add("score", "float")
    )
    empty_result = to_arrow_schema(pair_schema).empty_table()

    def shortlist_tile(question_batch: pa.Table, cells: pa.Table) -> pa.Table:
        if not (question_batch.num_rows and cells.num_rows):
            return empty_result
        top_estimates = best_estimates(
            extract_valid_vectors(question_batch["embedding"], dimensions)[1],
            cells,
            k * oversampling,
        )
        question_keys = question_batch.select([key, "project_id"]).take(
            top_estimates["query"]
        )
        return pa.table(
            [*question_keys.columns, *top_estimates.drop("query").columns],
            schema=empty_result.schema,
        )

    @F.arrow_udf("double")
    def exact_score(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            paired_cosine_scores(
                extract_valid_vectors(left, dimensions)[1],
                extract_valid_vectors(right, dimensions)[1],
            )
        )

    cells = checkpoint(packed_cells(quantised_docs, ["project_id"]))
    tile_results = compare_in_tiles(
        questions,
        cells,
        key,
        ["project_id"],
        shortlist_tile,
        pair_schema,
        documents_per_row=CELL_ROWS,
    )
    shortlist = checkpoint(
        top_k_matches(tile_results.rows, [key], k * oversampling)
        if tile_results.is_split
        else tile_results.rows
    )

    candidates = checkpoint(shortlist.select("cell", *_DOCUMENT_KEY).distinct())
    cell_docs = among(quantised_docs, "cell", candidates).select(
        "cell", *_DOCUMENT_KEY, F.col("embedding").alias("_document")
    )
    vectors = broadcast_or_salted_join(
        cell_docs, candidates.drop("cell"), _DOCUMENT_KEY, "left_semi"
    )
    vector_pairs = _join_vectors(shortlist, questions, vectors, key)
    return top_k_matches(
        vector_pairs.select(
            key, "doc_id", exact_score("embedding", "_document").alias("score")
        ),
        [key],
        k,
    )


def _join_vectors(
    shortlist: DataFrame, questions: DataFrame, vectors: DataFrame, key: str
) -> DataFrame:
    """Attach both vectors to each shortlisted pair. Pairs are exploded only after the final join, which is by cell."""
    cell_key = ["project_id", "cell"]
    candidate_ids = shortlist.groupBy(key, *cell_key).agg(
        F.collect_list("doc_id").alias("_wanted")
    )
    cell_members = vectors.groupBy(*cell_key).agg(
        F.collect_list(F.struct("doc_id", "_document")).alias("_members")
    )
    question_cells = candidate_ids.join(
        disable_broadcast(questions.select(key, "embedding")), key
    )
    joined = question_cells.join(
        disable_broadcast(repartition_for_skew_join(cell_members)), cell_key
    )
    matched_docs = F.transform(
        "_wanted",
        lambda doc_id: F.filter("_members", lambda member: member["doc_id"] == doc_id),
    )
    return joined.select(key, "embedding", F.inline(F.flatten(matched_docs)))


def with_global_scope(df: DataFrame) -> DataFrame:
    return df.withColumn(*GLOBAL_SCOPE_KEY, F.lit(0))


def search_all_projects(
    questions: DataFrame,
    documents: DataFrame,
    key: str,
    k: int = TOP_K,
    probe_factor: float = DEFAULT_PROBE_FACTOR,
) -> DataFrame:
    """Cluster the n ``documents`` into about sqrt(n) cells on the fly and search them with :func:`search_cells`."""
    valid_docs = filter_valid_embeddings(documents.select("doc_id", "embedding"))
    # Keep at most k duplicates of a vector: the rest can never be returned and would only inflate their cell.
    capped_docs = checkpoint(
        with_global_scope(
            top_n_per_group(valid_docs, ["embedding"], ["doc_id"], k).drop("rank")
        )
    )
    clustered = cluster(
        capped_docs, GLOBAL_SCOPE_KEY, F.lit(max(math.isqrt(capped_docs.count()), 1))
    )
    centroids = checkpoint(cell_centres(clustered, GLOBAL_SCOPE_KEY))
    return search_cells(
        questions,
        centroids,
        lambda _: clustered.drop(*GLOBAL_SCOPE_KEY),
        key,
        k,
        probe_factor,
    )


def search_cells(
    questions: DataFrame,
    centroids: DataFrame,
    load_cells: Callable[[DataFrame], DataFrame],
    key: str,
    k: int,
    probe_factor: float,
) -> DataFrame:
    """Return each question's ``k`` nearest documents across all projects.

    ``load_cells`` takes a DataFrame with a ``cell`` column and must return at least the documents in those cells.

    Each question probes its nearest cell first, then every cell that could still improve on its ``k``-th best
    match. A cell qualifies if its centroid is as close as that match, within a margin of the cell's radius, or as
    close as the nearest centroid, within a margin of that match's distance. ``probe_factor`` scales both margins.
    A question in a tight cluster therefore probes few cells, while an outlier or one between clusters probes many.
    """
    dimensions = get_embedding_dimensions(centroids)
    centroids = centroids.withColumnRenamed("cell", "doc_id")
    questions = filter_valid_embeddings(
        with_global_scope(questions.select(key, "embedding"))
    )

    def probe_cells(probes: DataFrame) -> DataFrame:
        cells = probes.select(key, F.col("doc_id").alias("cell"))
        question_cells = cells.join(
            disable_broadcast(questions.drop(*GLOBAL_SCOPE_KEY)), key
        )
        return nearest(question_cells, load_cells(cells), key, ["cell"], k)

    def select_extra_probes(question_batch: pa.Table, cells: pa.Table) -> pa.Table:
        question_vectors, centroid_vectors = (
            extract_valid_vectors(table["embedding"], dimensions)[1]
            for table in (question_batch, cells)
        )
        kth_cosine, centroid_cosine = (
            2 * question_batch[name].to_numpy() - 1 for name in ("to_beat", "to_home")
        )
        question_indices, candidate_cells = find_candidate_cells(
            question_vectors,
            centroid_vectors,
            kth_cosine,
            centroid_cosine,
            probe_factor,
        )
        candidate_cells = cells["doc_id"].to_numpy()[candidate_cells]
        unprobed_indices = np.flatnonzero(
            candidate_cells != question_batch["cell"].to_numpy()[question_indices]
        )
        return pa.table(
            {
                key: question_batch[key].take(question_indices[unprobed_indices]),
                "doc_id": candidate_cells[unprobed_indices],
            }
        )

    nearest_cells = checkpoint(nearest(questions, centroids, key, GLOBAL_SCOPE_KEY, 1))
    initial_matches = checkpoint(probe_cells(nearest_cells))
    kth_score = F.max(F.when(F.col("rank") == k, F.col("score")).otherwise(0.0)).alias(
        "to_beat"
    )
    bounds = (
        initial_matches.groupBy(key, "cell")
        .agg(kth_score)
        .join(nearest_cells.select(key, F.col("score").alias("to_home")), key)
    )
    questions_with_bounds = disable_broadcast(questions).join(bounds, key)
    probe_schema = questions.select(key).schema.add("doc_id", "long")
    extra_matches = probe_cells(
        checkpoint(
            compare_in_tiles(
                questions_with_bounds,
                centroids,
                key,
                GLOBAL_SCOPE_KEY,
                select_extra_probes,
                probe_schema,
            ).rows
        )
    )
    return top_k_matches(
        union_by_name(initial_matches, extra_matches).drop("cell"), [key], k
    )
