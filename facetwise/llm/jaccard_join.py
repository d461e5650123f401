"""Exact Jaccard similarity self-join on word shingles, returning connected components or similar pairs.

PartEnum signatures guarantee that every similar pair shares a bucket (see :mod:`facetwise.llm.partenum`). A
bucket is unresolved while its documents span several components. Unresolved buckets with the same lead (most
frequent) component form a neighbourhood, whose texts are compared in tiles of bounded size. When computing
components, each tile emits a spanning forest of its matches, so pairs are never materialised as rows.

While an exhaustive comparison is too expensive, each document is assigned to a single random tile. Two or three
such passes merge even a very large cluster of near-duplicates at linear cost. The final pass is exhaustive: it
compares every document outside a neighbourhood's lead component with the whole neighbourhood. No match is
missed, and only documents that nearly match a large cluster without joining it are compared with all of it.

Pages generated from one template nearly match without forming a cluster, and each is in many neighbourhoods.
If the final pass is over budget, overlapping neighbourhoods are therefore merged and split into larger tiles.
Its cost is still quadratic in the number of pages per template.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from facetwise.llm.batches import (
    SLICE_BYTES,
    to_valid_utf8,
    map_texts,
    with_memory_release,
    iter_text_slices,
)
from facetwise.llm.components import connected_components
from facetwise.llm.overlaps import OverlapIndex
from facetwise.llm.partenum import find_candidate_buckets, repartition_and_group
from facetwise.llm.shingles import ShingleSets, compute_set_digests, build_shingle_sets
from facetwise.operators.joins import (
    broadcast_or_salted_join,
    repartition_for_skew_join,
    union_by_name,
)
from facetwise.sources.workspace import checkpoint

DEFAULT_SHINGLE_SIZE = 5
DEFAULT_SIMILARITY_PERCENT = 75
DEFAULT_BLOCK_SHINGLES = 100_000

# Per-document overhead added to the shingle count, which bounds the number of short texts in a tile.
_ROW_WEIGHT = 50
# The exhaustive pass is within budget if it shuffles at most a quarter of the corpus, or this many blocks.
_MAX_EXHAUSTIVE_BLOCKS = 200
# Block size multiplier for an over-budget pass, since each text is shuffled once per block in its neighbourhood.
_EXPENSIVE_PASS_BLOCKS = 8
# Approximate total number of shingles across the tiles compared by one task.
_SHINGLES_PER_TASK = 1_000_000


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, with exact duplicates collapsed into equivalence classes.

    ``members`` maps each ``doc_id`` to its ``class_id``, the smallest id with the same shingle set. ``pairs``
    has one row per pair of similar classes: ``left_id``, ``right_id`` (the greater id) and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return each member's ``doc_id``, ``class_id`` and ``n_links``, the number of other ids similar to it."""
        class_sizes = self.members.groupBy("class_id").agg(F.count("*").alias("size"))
        edges = self.pairs.select(
            F.col("left_id").alias("class_id"), F.col("right_id").alias("partner")
        )
        edges = edges.union(self.pairs.select("right_id", "left_id"))
        neighbour_sizes = edges.join(
            repartition_for_skew_join(
                class_sizes.withColumnRenamed("class_id", "partner")
            ),
            "partner",
        ).drop("partner")
        match_counts = (
            class_sizes.unionByName(neighbour_sizes)
            .groupBy("class_id")
            .agg((F.sum("size") - 1).alias("n_links"))
        )
        return self.members.join(
            repartition_for_skew_join(match_counts), "class_id"
        ).select("doc_id", "class_id", "n_links")


def find_near_duplicates(
    docs: DataFrame,
    width: int = DEFAULT_SHINGLE_SIZE,
    percent: int = DEFAULT_SIMILARITY_PERCENT,
    block_shingles: int = DEFAULT_BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` (60 to
    100). Shingles are compared by 64-bit hash. A tile holds about twice ``block_shingles`` shingles, or sixteen
    times ``block_shingles`` for templated pages. Shingles and signatures of a long text are computed in chunks;
    only its shingle set is held in memory in full.

    A text with no words never matches. Rows that share an id are treated as one node with the matches of all
    their texts. A row with a null id never matches and has a null component.
    """
    texts = _select_texts(docs)
    bucketed_docs = checkpoint(find_candidate_buckets(texts, width, percent))
    total_shingles, num_duplicate_ids = bucketed_docs.agg(
        F.sum("n_shingles"), F.count("doc_id") - F.count_distinct("doc_id")
    ).first()
    if num_duplicate_ids:
        texts = texts.distinct()

    candidates = _init_candidates(bucketed_docs, block_shingles)
    shuffle_budget = max(
        (total_shingles or 0) // 4, _MAX_EXHAUSTIVE_BLOCKS * block_shingles
    )

    costs, is_final_pass = [], False
    while not is_final_pass:
        members = checkpoint(_build_neighbourhoods(candidates, block_shingles))
        costs.append(members.agg(_exhaustive_pass_cost()).first()[0])
        if costs[-1] is None:
            break
        is_final_pass = costs[-1] <= shuffle_budget or (
            len(costs) > 2 and costs[-1] > costs[-3] / 2
        )
        if is_final_pass and costs[-1] > shuffle_budget:
            members = _merge_overlapping_neighbourhoods(
                members, _EXPENSIVE_PASS_BLOCKS * block_shingles
            )
        if not is_final_pass and len(costs) > 1:
            # Later random passes target large clusters. Defer single-tile neighbourhoods to the final pass.
            members = members.filter(F.col("blocks") > 2)
        tiles = (
            _assign_all_tiles(members)
            if is_final_pass
            else checkpoint(_assign_random_tile(members, seed=len(costs)))
        )
        roots = connected_components(
            _links(texts, tiles, width, percent)
        ).withColumnRenamed("node", "component")
        with_roots = broadcast_or_salted_join(candidates, roots, ["component"], "left")
        candidates = checkpoint(
            with_roots.withColumn("component", F.coalesce("root", "component")).drop(
                "root"
            )
        )

    duplicates = (
        candidates.filter(F.col("component") != F.col("doc_id"))
        .select("doc_id", "component")
        .distinct()
    )
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    return bucketed_docs.join(
        repartition_for_skew_join(duplicates), "doc_id", "left"
    ).select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = DEFAULT_SHINGLE_SIZE,
    percent: int = DEFAULT_SIMILARITY_PERCENT,
) -> DataFrame:
    """Remove near-duplicates from ``docs``, keeping rows whose id is null or the smallest in its component."""
    components = find_near_duplicates(docs, width, percent)
    duplicate_ids = checkpoint(
        components.filter(F.col("component_id") != F.col("doc_id")).select("doc_id")
    )
    keyed_rows = docs.select("doc_id", F.struct("*").alias("row"))
    return broadcast_or_salted_join(
        keyed_rows, duplicate_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    width: int = DEFAULT_SHINGLE_SIZE,
    percent: int = DEFAULT_SIMILARITY_PERCENT,
    block_shingles: int = DEFAULT_BLOCK_SHINGLES,
) -> SimilarPairs:
    """Return the similar pairs underlying :func:`find_near_duplicates`, for reviewing a threshold or a cluster.

    Exact duplicates add one row each. Distinct but mutually similar texts produce a quadratic number of pairs,
    computed in bounded tiles; use :func:`find_near_duplicates` to avoid that cost if only components are needed.

    Rows with a null id are excluded, and a text with no words forms a singleton class. So does an id with several
    distinct shingle sets, which gets the matches of all of them, each with its maximum similarity.
    """
    texts = _select_texts(docs).filter(F.col("doc_id").isNotNull())
    digest = map_texts(
        "text",
        lambda batch: compute_set_digests(build_shingle_sets(batch, width)),
        "binary",
    ).alias("digest")
    unique_digest = F.when(F.min("digest") == F.max("digest"), F.min("digest")).alias(
        "digest"
    )
    doc_digests = checkpoint(
        texts.select("doc_id", digest)
        .groupBy("doc_id")
        .agg(unique_digest, F.count("*").alias("rows"))
    )
    representatives = (
        doc_digests.dropna().groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    )
    class_id = F.coalesce("first_id", "doc_id").alias("class_id")
    members = checkpoint(
        doc_digests.join(
            repartition_for_skew_join(representatives), "digest", "left"
        ).select("doc_id", class_id)
    )

    duplicate_ids = members.filter(F.col("class_id") != F.col("doc_id")).select(
        "doc_id"
    )
    texts = broadcast_or_salted_join(texts, duplicate_ids, ["doc_id"], "left_anti")
    # Checkpoint because signature generation requires each partition to hold the same rows on every read.
    texts = checkpoint(
        texts if doc_digests.filter(F.col("rows") > 1).isEmpty() else texts.distinct()
    )
    candidates = checkpoint(
        _init_candidates(find_candidate_buckets(texts, width, percent), block_shingles)
    )
    tiles = _assign_all_tiles(
        checkpoint(_build_neighbourhoods(candidates, block_shingles))
    )
    return SimilarPairs(members, checkpoint(_pairs(texts, tiles, width, percent)))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )


def _init_candidates(bucketed_docs: DataFrame, block_shingles: int) -> DataFrame:
    """Initialise each document that has a bucket as a singleton component, with a weight for sizing blocks."""
    weight = F.least(
        F.col("n_shingles") + _ROW_WEIGHT, F.lit(max(block_shingles // 4, 1))
    ).alias("weight")
    candidates = bucketed_docs.filter(
        F.col("doc_id").isNotNull() & (F.size("buckets") > 0)
    )
    return candidates.select(
        "doc_id", F.col("doc_id").alias("component"), weight, "buckets"
    )


def _build_neighbourhoods(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Key documents in unresolved buckets by ``lead``, the bucket's most frequent component, and add block counts."""
    entries = candidates.withColumn("bucket", F.explode("buckets"))
    most_frequent = F.min(F.struct(-F.col("count"), "component"))["component"]
    bucket_leads = (
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(most_frequent.alias("lead"), F.count("*").alias("components"))
        .filter(F.col("components") > 1)
    )
    return _add_block_counts(
        entries.join(repartition_for_skew_join(bucket_leads), "bucket"), block_shingles
    )


def _merge_overlapping_neighbourhoods(
    members: DataFrame, block_shingles: int
) -> DataFrame:
    """Merge each pool of overlapping neighbourhoods into one if that reduces the shuffle cost.

    Large neighbourhoods that share documents form a pool, which also includes the small ones it fully contains.
    """
    large_neighbourhoods = members.filter(F.col("blocks") > 2).select("doc_id", "lead")
    doc_pools = checkpoint(
        large_neighbourhoods.groupBy("doc_id").agg(F.min("lead").alias("node"))
    )
    roots = connected_components(
        large_neighbourhoods.join(doc_pools, "doc_id").select("lead", "node")
    )
    doc_pools = broadcast_or_salted_join(doc_pools, roots, ["node"], "left").select(
        "doc_id", F.coalesce("root", "node").alias("home")
    )
    is_in_single_pool = (F.count("home") == F.count("*")) & (
        F.min("home") == F.max("home")
    )
    pool = (
        F.when(is_in_single_pool, F.min("home")).otherwise(F.col("lead")).alias("pool")
    )
    pools = checkpoint(
        members.join(doc_pools, "doc_id", "left").groupBy("lead").agg(pool)
    )

    unmerged = checkpoint(
        broadcast_or_salted_join(
            _add_block_counts(members, block_shingles), pools, ["lead"]
        )
    )
    merged = _add_block_counts(
        unmerged.withColumn("lead", F.col("pool")), block_shingles
    ).withColumn("pool", F.col("lead"))

    strategies = checkpoint(
        union_by_name(
            unmerged.withColumn("way", F.lit("apart")),
            merged.withColumn("way", F.lit("together")),
        )
    )
    costs = strategies.groupBy("pool", "way").agg(_exhaustive_pass_cost().alias("cost"))
    best_strategies = checkpoint(
        costs.groupBy("pool").agg(F.min_by("way", "cost").alias("way"))
    )
    return broadcast_or_salted_join(
        strategies, best_strategies, ["pool", "way"], "left_semi"
    )


def _add_block_counts(members: DataFrame, block_shingles: int) -> DataFrame:
    """Deduplicate members and add block counts: ``outer_blocks`` outside the lead component, ``blocks`` in total."""
    members = members.select("lead", "doc_id", "component", "weight").distinct()

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / block_shingles)

    is_outside_lead = F.col("component") != F.col("lead")
    neighbourhood_sizes = members.groupBy("lead").agg(
        F.count("*").alias("population"),
        count_blocks(is_outside_lead).alias("outer_blocks"),
        (count_blocks(is_outside_lead) + count_blocks(~is_outside_lead)).alias(
            "blocks"
        ),
    )
    return members.join(repartition_for_skew_join(neighbourhood_sizes), "lead")


def _partner_block_count() -> Column:
    """Return the number of other blocks that a member's block is paired with in the exhaustive pass."""
    return F.when(F.col("component") != F.col("lead"), F.col("blocks") - 1).otherwise(
        F.col("outer_blocks")
    )


def _exhaustive_pass_cost() -> Column:
    """Estimate the number of shingles shuffled by the exhaustive pass."""
    return F.sum(F.col("weight").cast("double") * _partner_block_count())


def _assign_all_tiles(members: DataFrame) -> DataFrame:
    """Assign members to one tile per pair of blocks in a neighbourhood, skipping pairs within the lead component."""
    id_hash = F.xxhash64("doc_id")
    outer_blocks = F.col("outer_blocks")
    total_blocks = F.col("blocks")
    inner_block = outer_blocks + F.pmod(id_hash, total_blocks - outer_blocks)
    block = F.when(
        F.col("component") != F.col("lead"), F.pmod(id_hash, outer_blocks)
    ).otherwise(inner_block)
    other_block = F.col("partner") + (F.col("partner") >= block).cast("long")
    tile = (
        F.least(block, other_block) * total_blocks + F.greatest(block, other_block)
    ).alias("tile")
    exploded = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), _partner_block_count() - 1))
    )
    return exploded.select("doc_id", "component", "weight", "lead", tile)


def _assign_random_tile(members: DataFrame, seed: int) -> DataFrame:
    """Assign each document to one random tile in its largest neighbourhood."""
    tile = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("blocks") / 2)).alias(
        "tile"
    )
    largest_neighbourhood = F.max(F.struct("population", "lead", tile, "weight")).alias(
        "home"
    )
    assignments = members.groupBy("doc_id", "component").agg(largest_neighbourhood)
    return assignments.select(
        "doc_id", "component", "home.weight", "home.lead", "home.tile"
    )


def _group_by_tile(texts: DataFrame, tiles: DataFrame, id_col: str) -> GroupedData:
    """Join texts to their tile assignments and group by tile, keeping ``id_col`` to identify them."""
    total_weight = tiles.agg(F.sum("weight")).first()[0] or 0
    tiled_texts = broadcast_or_salted_join(
        texts, tiles.drop("weight"), ["doc_id"]
    ).select("lead", "tile", id_col, "text")
    return repartition_and_group(
        tiled_texts, total_weight / _SHINGLES_PER_TASK, "lead", "tile"
    )


def _build_overlap_index(tile: pa.Table, width: int, percent: int) -> OverlapIndex:
    texts = tile["text"].combine_chunks()
    slices = iter_text_slices(texts) if texts.nbytes > SLICE_BYTES else [slice(None)]
    shingle_batches = [
        build_shingle_sets(texts[row_slice], width) for row_slice in slices
    ]
    return OverlapIndex(
        ShingleSets(*map(np.concatenate, zip(*shingle_batches))), percent
    )


def _links(texts: DataFrame, tiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Return edges between components that form a spanning forest of the matches in each tile."""

    def merge_components(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        merged = _build_overlap_index(tile, width, percent).merged(components)
        return pa.table({"component": components, "merged_into": merged}).filter(
            components != merged
        )

    return _group_by_tile(texts, tiles, "component").applyInArrow(
        with_memory_release(merge_components), "component long, merged_into long"
    )


def _pairs(texts: DataFrame, tiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the pairs of ids that match within a tile, deduplicated across tiles."""

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        first_indices, second_indices, similarity = _build_overlap_index(
            tile, width, percent
        ).pairs()
        left_ids, right_ids = np.sort(
            tile["doc_id"].to_numpy()[np.stack([first_indices, second_indices])], axis=0
        )
        return pa.table(
            {"left_id": left_ids, "right_id": right_ids, "similarity": similarity}
        ).filter(left_ids != right_ids)

    tile_pairs = _group_by_tile(texts, tiles, "doc_id").applyInArrow(
        find_tile_pairs, "left_id long, right_id long, similarity double"
    )
    return tile_pairs.groupBy("left_id", "right_id").agg(
        F.max("similarity").alias("similarity")
    )
