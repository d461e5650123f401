"""Exact batch nearest-neighbour search over a table of queries.

Queries and documents are cogrouped by scope (such as the project). Each group is scored with one matrix
multiplication that returns only the top documents per query, so pairs are never materialized as rows. Large
scopes are split into bounded-size tiles that run as separate tasks, and the per-tile top-k results are merged.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from facetwise.operators.joins import broadcast_or_salted_join, union_by_name
from facetwise.operators.ranking import top_n_per_group
from facetwise.operators.similarity import find_top_k_matches, extract_valid_vectors
from facetwise.sources.workspace import checkpoint

# Expected embedding dimension. Vectors of any other dimension never match.
DIMENSIONS_SETTING = "spark.facetwise.embeddingDimensions"
DEFAULT_DIMENSIONS = 64

# Approximate maximum number of rows per side (queries or documents) that a task holds in memory.
TILE_SETTING = "spark.facetwise.tileRows"
DEFAULT_TILE_ROWS = 16_384


class TiledResult(NamedTuple):
    """The combined output of all tiles. If ``is_split`` is true, a query may have rows from multiple tiles."""

    rows: DataFrame
    is_split: bool


def get_embedding_dimensions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(DIMENSIONS_SETTING, str(DEFAULT_DIMENSIONS)))


def get_tile_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TILE_SETTING, str(DEFAULT_TILE_ROWS)))


def filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is a non-zero vector of the configured dimension with only finite values."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_complete = (
        F.array_size("embedding") == get_embedding_dimensions(df)
    ) & ~F.exists("embedding", F.isnull)
    return df.filter(is_complete & (max_abs > 0) & (max_abs < math.inf))


def nearest(
    queries: DataFrame,
    documents: DataFrame,
    key: str,
    scope: Sequence[str],
    k: int,
    min_score: float | Mapping[str, float] | None = None,
    per: str | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` most similar documents within its scope, with ``score`` and ``rank``.

    Both DataFrames need the ``scope`` columns and an ``embedding``; queries are identified by ``key`` and
    documents by ``doc_id``. All other columns are passed through, so select only the ones needed.

    The score is ``(1 + cosine) / 2``, with ties broken by lowest ``doc_id``. Vectors that are null, zero,
    non-finite or of the wrong dimension never match. If ``per`` is set, documents are ranked separately for
    each non-null value of that column, and ``min_score`` may map some of those values to their own
    thresholds. If ``decimals`` is set, cosines that are equal to that many decimal places count as ties.
    """
    dimensions = get_embedding_dimensions(queries)
    queries = queries.dropna(subset=list(scope))
    documents = documents.dropna(subset=list(scope)).withColumns(
        {name: F.col(name).cast(queries.schema[name].dataType) for name in scope}
    )
    query_fields = [field for field in queries.schema if field.name != "embedding"]
    document_fields = [
        field for field in documents.schema if field.name not in (*scope, "embedding")
    ]
    schema = (
        StructType(query_fields + document_fields)
        .add("score", "double")
        .add("rank", "integer")
    )
    query_cols = [field.name for field in query_fields]
    document_cols = [field.name for field in document_fields]

    def search_tile(query_tile: pa.Table, document_tile: pa.Table) -> pa.Table:
        results = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int64),
                np.empty(0),
                np.empty(0, np.int64),
            )
        ]
        if query_tile.num_rows and document_tile.num_rows:
            document_tile = document_tile.sort_by("doc_id")
            query_rows, query_matrix = extract_valid_vectors(
                query_tile["embedding"], dimensions
            )
            document_rows, document_matrix = extract_valid_vectors(
                document_tile["embedding"], dimensions
            )
            for group, group_idx in _group_document_indices(
                document_tile, document_rows, per
            ).items():
                query_idx, document_idx, score, rank = find_top_k_matches(
                    query_matrix, document_matrix[group_idx], k, decimals
                )
                threshold = (
                    min_score.get(group)
                    if isinstance(min_score, Mapping)
                    else min_score
                )
                mask = slice(None) if threshold is None else score >= threshold
                results.append(
                    (
                        query_rows[query_idx[mask]],
                        document_rows[group_idx][document_idx[mask]],
                        score[mask],
                        rank[mask],
                    )
                )
        query_idx, document_idx, score, rank = map(np.concatenate, zip(*results))
        columns = [
            *query_tile.select(query_cols).take(query_idx).columns,
            *document_tile.select(document_cols).take(document_idx).columns,
            score,
            rank.astype(np.int32),
        ]
        return pa.table(columns, names=[*query_cols, *document_cols, "score", "rank"])

    matches, is_split = compare_in_tiles(
        queries, documents, key, scope, search_tile, schema
    )
    return (
        top_k_matches(matches, [key, *scope, *([per] if per else [])], k)
        if is_split
        else matches
    )


def compare_in_tiles(
    queries: DataFrame,
    documents: DataFrame,
    key: str,
    scope: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    documents_per_row: int = 1,
) -> TiledResult:
    """Apply ``compare`` to bounded-size tiles, covering each query-document pair in a scope exactly once."""
    large_scopes = checkpoint(
        _find_large_scopes(queries, documents, scope, documents_per_row)
    )
    tile_keys, is_split = list(scope), not large_scopes.isEmpty()
    if is_split:
        tile_keys += ["_query_block", "_document_block"]
        queries = _assign_tiles(
            queries, large_scopes, scope, key, "_query_block", "_document_block"
        )
        documents = _assign_tiles(
            documents, large_scopes, scope, "doc_id", "_document_block", "_query_block"
        )

    # Prefix the document columns to avoid ambiguous references when both sides derive from the same DataFrame.
    document_cols = documents.columns
    documents = documents.toDF(*[f"_document_{name}" for name in document_cols])

    def compare_tile(query_tile: pa.Table, document_tile: pa.Table) -> pa.Table:
        return compare(query_tile, document_tile.rename_columns(document_cols))

    cogrouped = queries.groupBy(*tile_keys).cogroup(
        documents.groupBy(*[f"_document_{name}" for name in tile_keys])
    )
    return TiledResult(cogrouped.applyInArrow(compare_tile, schema), is_split)


def top_k_matches(matches: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` highest-scoring matches per group, with ``rank`` recomputed."""
    return top_n_per_group(matches.drop("rank"), by, [F.desc("score"), "doc_id"], k)


def _group_document_indices(
    documents: pa.Table, row_indices: np.ndarray, per: str | None
) -> Mapping[object, list[int] | slice]:
    """Group positions in ``row_indices`` by the document's ``per`` value. Each group is ranked separately."""
    if per is None:
        return {None: slice(None)}
    values = documents[per].to_pylist()
    groups = defaultdict(list)
    for position, row_idx in enumerate(row_indices.tolist()):
        if values[row_idx] is not None:
            groups[values[row_idx]].append(position)
    return groups


def _find_large_scopes(
    queries: DataFrame,
    documents: DataFrame,
    scope: Sequence[str],
    documents_per_row: int,
) -> DataFrame:
    """Return the scopes that exceed one tile, with the number of blocks to split each side into."""
    tile_rows = get_tile_rows(queries)
    fill_ratio = F.count("document") * documents_per_row / tile_rows
    unioned = union_by_name(
        queries.select(*scope, F.lit(1).alias("query")),
        documents.select(*scope, F.lit(1).alias("document")),
    )
    # Tiles with many documents get fewer queries, which keeps the runtime per tile at about one second.
    query_weight = F.greatest(F.lit(1), 4 * F.least(fill_ratio, F.lit(1)))
    block_counts = unioned.groupBy(*scope).agg(
        F.ceil(F.count("query") * query_weight / tile_rows).alias("_query_blocks"),
        F.least(F.ceil(fill_ratio), F.count("document")).alias("_document_blocks"),
    )
    return block_counts.filter(F.greatest("_query_blocks", "_document_blocks") > 1)


def _assign_tiles(
    df: DataFrame,
    large_scopes: DataFrame,
    scope: Sequence[str],
    key: str,
    block_col: str,
    other_block_col: str,
) -> DataFrame:
    """Hash each row to one block on its own side, and replicate it for every block on the other side."""
    num_blocks, num_other_blocks = (
        F.coalesce(f"{name}s", F.lit(1)) for name in (block_col, other_block_col)
    )
    return (
        broadcast_or_salted_join(df, large_scopes, scope, "left")
        .withColumn(block_col, F.pmod(F.xxhash64(key), num_blocks) + 1)
        .withColumn(
            other_block_col,
            F.explode(
                F.when(num_other_blocks > 0, F.sequence(F.lit(1), num_other_blocks))
            ),
        )
        .drop("_query_blocks", "_document_blocks")
    )
