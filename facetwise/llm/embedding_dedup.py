"""Near-duplicate detection for embeddings, using Hamming-space hash tables and exact cosine verification.

Identical vectors are collapsed into one duplicate group with a single representative. Only the groups' binary
codes are indexed (see :mod:`facetwise.llm.binary_codes`). A group's vector is fetched for a table only if that
table is the first to match it with a nearby code, so each pair is scored once and vectors without candidates
are never shuffled.

Each bucket emits a match count per group and a spanning forest of the matches; pairs are never materialised as
rows. Large buckets are split into tiles of bounded size. Counting direct matches in a large cluster of distinct,
near-identical vectors is quadratic in the cluster size, with the work spread evenly across its tiles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.llm.binary_codes import HammingIndex, fit_index, normalize_vectors
from facetwise.llm.components import connected_components
from facetwise.operators.joins import broadcast_or_salted_join, union_by_name
from facetwise.session import shuffle_partitions
from facetwise.sources.workspace import checkpoint

DEFAULT_MIN_COSINE = 0.98
DEFAULT_RECALL = 0.995
DEFAULT_SAMPLE_ROWS = 4096
DEFAULT_BLOCK_ROWS = 2048

# The code substring length is chosen so that about this many unrelated groups collide in a bucket.
_BUCKET_ROWS = 16
# Whole buckets are assigned to shards of about _SHARD_ROWS rows and compared in batches of _STRIP_ROWS rows.
_SHARD_ROWS = 8192
_STRIP_ROWS = 128
# Ids are not guaranteed to be unique, so the key also includes the content fingerprint.
_DUPLICATE_GROUP_KEY = ["first_id", "fingerprint"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = DEFAULT_MIN_COSINE,
    recall: float = DEFAULT_RECALL,
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate embeddings, given rows of ``vec_id``, ``embedding`` and ``label``.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row. Two rows match if they
    have the same label and dimension and a cosine similarity of at least ``min_cosine``. ``n_links`` is the
    number of other rows that match directly. ``component_id`` is the smallest id in the connected component,
    and the row with that id is marked ``kept``.

    There are no false positives. The index covers every vector, but is trained on at most ``sample_rows`` of
    them to reach the target ``recall`` at the threshold; recall is higher for more similar pairs. A tile holds
    up to twice ``block_rows`` vectors; this setting does not affect the result.

    A row never matches if its id or label is null, or if its vector is null, empty, all zeros, or contains a
    null or non-finite value. Duplicate rows are counted individually. Rows that share an id belong to the same
    component, and a row with a null id is kept with a null component.
    """
    if not 0 < min_cosine < 1:
        raise ValueError(f"The cosine must lie between 0 and 1, not {min_cosine}")
    fingerprinted = _add_fingerprints(vectors)
    valid_vectors = fingerprinted.filter(F.col("fingerprint").isNotNull())
    index = _train_hamming_index(valid_vectors, min_cosine, recall, sample_rows)

    encoded = checkpoint(
        fingerprinted.withColumn("code", _codes(index))
        .select("*", "code.*")
        .drop("code", "embedding")
    )
    grouped = encoded.filter(F.col("fingerprint").isNotNull()).groupBy(
        *encoded.drop("vec_id").columns
    )
    duplicate_groups = checkpoint(
        grouped.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    bucket_assignments = checkpoint(
        _assign_buckets(duplicate_groups, index, block_rows)
    )
    matches = checkpoint(_links(valid_vectors, bucket_assignments, index, min_cosine))

    partial_counts = union_by_name(
        duplicate_groups.filter(F.col("copies") > 1).withColumn(
            "links", F.col("copies") - 1
        ),
        matches,
    )
    match_counts = checkpoint(
        partial_counts.groupBy(*_DUPLICATE_GROUP_KEY, "low", "high").agg(
            F.sum("links").alias("links")
        )
    )
    members = broadcast_or_salted_join(
        encoded, match_counts, ["fingerprint", "low", "high"], "left"
    )
    roots = connected_components(
        members.select("first_id", "vec_id")
        .dropna()
        .union(matches.select("first_id", "root"))
    )
    component_id = F.coalesce("root", "vec_id")
    return broadcast_or_salted_join(
        members, roots.withColumnRenamed("node", "vec_id"), ["vec_id"], "left"
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _add_fingerprints(vectors: DataFrame) -> DataFrame:
    """Add ``scope``, a hash of label and dimension, and ``fingerprint``, a content hash that is null for invalid rows."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & ~F.exists("embedding", F.isnull)
    )
    embedding = F.when(
        has_no_nulls & (max_abs > 0) & (max_abs < math.inf), F.col("embedding")
    ).alias("embedding")
    cleaned = vectors.select(
        F.col("vec_id").cast("long"),
        "label",
        embedding,
        F.array_size("embedding").alias("width"),
    )
    fingerprint = F.when(
        F.col("embedding").isNotNull(), F.xxhash64("label", "embedding")
    )
    return cleaned.withColumns(
        {"scope": F.xxhash64("label", "width"), "fingerprint": fingerprint}
    ).drop("label")


def _train_hamming_index(
    valid_vectors: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> HammingIndex:
    """Train the index on vectors of the most common dimension, sizing substrings for their largest scope."""
    dim_counts = (
        valid_vectors.groupBy("width", "scope")
        .count()
        .groupBy("width")
        .agg(F.sum("count").alias("rows"), F.max("count"))
    )
    dim, num_rows, max_scope_rows = dim_counts.orderBy(
        F.desc("rows"), "width"
    ).first() or (1, 1, 1)
    sample_key = F.pmod("fingerprint", 1 << 53) / (1 << 53)
    oversampled = valid_vectors.filter(
        (F.col("width") == dim) & (sample_key <= 2 * sample_rows / num_rows)
    )
    sample = (
        oversampled.select("fingerprint", "embedding")
        .dropDuplicates(["fingerprint"])
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    unit_vectors = _to_unit_vectors(sample.toArrow()["embedding"], dim)
    return fit_index(
        unit_vectors,
        min_cosine,
        recall,
        math.ceil(math.log2(max_scope_rows / _BUCKET_ROWS)),
    )


def _codes(index: HammingIndex) -> Column:
    def encode(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).fill_null(0).to_numpy()
        codes = np.zeros((len(dims), 2), np.uint64)
        for dim in np.unique(dims[dims > 0]):
            codes[dims == dim] = index.encode(
                _to_unit_vectors(embeddings.filter(dims == dim), dim)
            )
        return pa.StructArray.from_arrays(list(codes.view(np.int64).T), ["low", "high"])

    return F.arrow_udf(encode, "low long, high long")("embedding")


def _assign_buckets(
    duplicate_groups: DataFrame, index: HammingIndex, block_rows: int
) -> DataFrame:
    """Return a row per group for each ``table`` and ``bucket`` that needs its vector, with the bucket's ``blocks`` count."""
    masks = index.masks.view(np.int64).tolist()
    substrings = [
        F.xxhash64(F.col("low").bitwiseAND(low), F.col("high").bitwiseAND(high))
        for low, high in masks
    ]
    exploded = duplicate_groups.select(
        "*", F.posexplode(F.array(*substrings)).alias("table", "substring")
    )
    entries = exploded.withColumn(
        "bucket", F.xxhash64("scope", "table", "substring")
    ).drop("scope", "substring", "width")
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    entries = broadcast_or_salted_join(
        entries,
        checkpoint(block_counts.filter(F.col("blocks") > 1)),
        ["bucket"],
        "left",
    )

    def filter_candidates(shard: pa.Table) -> pa.Table:
        shard, is_candidate = shard.sort_by("bucket"), np.zeros(shard.num_rows, bool)
        for left, right in _iter_candidate_pairs(
            shard, shard["bucket"].to_numpy(), np.zeros(shard.num_rows, int), index
        ):
            is_candidate[left] = is_candidate[right] = True
        return shard.filter(is_candidate)

    small_buckets = _assign_shards(
        entries.filter(F.col("blocks").isNull()),
        "bucket",
        duplicate_groups.count() * len(index.masks),
    )
    candidates = (
        small_buckets.groupBy("shard")
        .applyInArrow(filter_candidates, small_buckets.schema)
        .drop("shard")
    )
    return union_by_name(
        candidates.withColumn("blocks", F.lit(1)),
        entries.filter(F.col("blocks").isNotNull()),
    )


def _links(
    valid_vectors: DataFrame,
    bucket_assignments: DataFrame,
    index: HammingIndex,
    min_cosine: float,
) -> DataFrame:
    """Return the matching row count (``links``) and local component ``root`` for each group and tile with matches."""

    def verify_candidates(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("tile", "ascending"), ("side", "ascending")])
        unit_vectors = _to_unit_vectors(shard["embedding"], shard["width"][0].as_py())
        group_sizes = shard["copies"].to_numpy()
        match_counts = np.zeros(shard.num_rows, np.int64)
        roots = np.arange(shard.num_rows)
        for left, right in _iter_candidate_pairs(
            shard, shard["tile"].to_numpy(), shard["side"].to_numpy(), index
        ):
            cosines = (
                unit_vectors[left.min() : left.max() + 1]
                @ unit_vectors[right.min() : right.max() + 1].T
            )
            is_match = cosines[left - left.min(), right - right.min()] >= min_cosine
            left, right = left[is_match], right[is_match]
            np.add.at(match_counts, left, group_sizes[right])
            np.add.at(match_counts, right, group_sizes[left])
            roots = _union_components(roots, left, right)
        result = shard.select([*_DUPLICATE_GROUP_KEY, "low", "high"]).append_column(
            "links", [match_counts]
        )
        return result.append_column("root", shard["first_id"].take(roots)).filter(
            match_counts > 0
        )

    keyed_vectors = valid_vectors.select(
        F.col("vec_id").alias("first_id"), "fingerprint", "width", "embedding"
    )
    candidate_vectors = broadcast_or_salted_join(
        keyed_vectors,
        bucket_assignments.select(*_DUPLICATE_GROUP_KEY),
        _DUPLICATE_GROUP_KEY,
        "left_semi",
    ).dropDuplicates(_DUPLICATE_GROUP_KEY)
    block = F.pmod("fingerprint", "blocks")
    other_block = F.col("other_block")
    tiles = (
        candidate_vectors.join(bucket_assignments, _DUPLICATE_GROUP_KEY)
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ),
        )
        .withColumn("side", F.signum(block - other_block).cast("int"))
        .drop("bucket", "blocks", "other_block")
    )
    shards = _assign_shards(
        tiles, "tile", bucket_assignments.agg(F.sum("blocks")).first()[0] or 0
    ).groupBy("shard", "width")
    return shards.applyInArrow(
        verify_candidates,
        "first_id long, fingerprint long, low long, high long, links long, root long",
    )


def _assign_shards(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    num_shards = max(
        math.ceil(num_rows / _SHARD_ROWS), shuffle_partitions(df.sparkSession)
    )
    return df.withColumn("shard", F.pmod(key, F.lit(num_shards)))


def _iter_candidate_pairs(
    shard: pa.Table, tiles: np.ndarray, sides: np.ndarray, index: HammingIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs in bounded batches. The shard must be sorted by tile and side.

    In a single-block tile every side is 0. In a two-block tile, rows on side -1 are paired only with side 1.
    """
    codes = np.stack([shard["low"].to_numpy(), shard["high"].to_numpy()], axis=1).view(
        np.uint64
    )
    tables = shard["table"].to_numpy()
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    for start in range(0, len(tiles), _STRIP_ROWS):
        left_rows = slice(start, start + _STRIP_ROWS)
        right_rows = slice(start, tile_ends[left_rows][-1])
        pair_mask = (tiles[left_rows, None] == tiles[right_rows]) & (
            sides[left_rows, None] == -sides[right_rows]
        )
        left, right = np.array(np.nonzero(np.triu(pair_mask, 1))) + start
        if len(
            candidate_indices := index.candidates(
                tables[left], codes[left], codes[right]
            )
        ):
            yield left[candidate_indices], right[candidate_indices]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each row's root, the smallest row index in its component."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return normalize_vectors(pc.list_flatten(embeddings).to_numpy().reshape(-1, dim))
