"""Exact phrase counts from a suffix tree built in independent partitions (ERA; Mansour et al., VLDB 2011).

Each language has a word-level suffix tree, truncated at the maximum phrase length and partitioned
vertically. A prefix whose suffix count exceeds the memory budget belongs to the trunk and is split by
extending it with another word. The prefixes directly below the trunk are bin-packed into groups that fit the
budget. Each group receives its suffixes, builds its subtrees in one task, and derives counts from the leaves.

This handles skew: a word or phrase that makes up a third of the corpus is spread over as many groups as
needed, while rare phrases are filtered out in the task that counts them. Only the few trunk nodes need
their counts aggregated across groups.

The partition plan is built from a corpus-wide sample of suffixes. Sampling only affects where a suffix is
counted, so the counts still cover every word.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.llm.batches import (
    to_list_array,
    to_valid_utf8,
    cache_per_worker,
    with_memory_release,
)
from facetwise.llm.suffix_tree import Suffixes, SuffixTree, iter_suffixes
from facetwise.session import shuffle_partitions
from facetwise.sources.workspace import checkpoint

UNKNOWN_LANGUAGE = "und"
# A task needs about 200 bytes per suffix in its group.
DEFAULT_SUFFIXES_PER_GROUP = 500_000
# Maximum number of prefixes of each length listed in a plan; less frequent ones are hash-partitioned.
MAX_PLANNED_PREFIXES = 1 << 21

# The planner samples this many suffixes per full group, and lists prefixes that exceed this fraction of a group.
_SAMPLES_PER_GROUP = 1024
_PLANNED_SHARE = 1 / 32
_GROUPS_PER_TASK = 4


class PartitionPlan(NamedTuple):
    """Assignment of subtrees to groups. Prefixes are identified by their hashes."""

    trunk: np.ndarray
    # Sorted prefixes that were bin-packed by weight, and their group IDs.
    packed: np.ndarray
    packed_groups: np.ndarray
    # All other prefixes are hash-partitioned across this many groups, which take the lowest IDs.
    hashed_groups: int

    @property
    def groups(self) -> int:
        return int(self.packed_groups.max(initial=self.hashed_groups - 1)) + 1

    def in_trunk(self, hashes: np.ndarray) -> np.ndarray:
        return _places(self.trunk, hashes) >= 0

    def groups_of_leaves(self, tree: SuffixTree, salt: int) -> np.ndarray:
        """Return the group ID of each leaf's first prefix below the trunk. ``salt`` spreads trunk leaves across groups."""
        group_ids = np.array([-1])
        for level in tree.levels:
            group_ids = group_ids[level.parent]
            subtree_roots = np.flatnonzero(group_ids < 0)
            subtree_roots = subtree_roots[~self.in_trunk(level.hash[subtree_roots])]
            packed_indices = _places(self.packed, level.hash[subtree_roots])
            group_ids[subtree_roots] = level.hash[subtree_roots] % self.hashed_groups
            group_ids[subtree_roots[packed_indices >= 0]] = self.packed_groups[
                packed_indices[packed_indices >= 0]
            ]
        return np.where(
            group_ids < 0, (tree.levels[-1].hash + salt) % self.groups, group_ids
        )


def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    group_suffixes: int = DEFAULT_SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``words`` (phrase length) and ``count`` for phrases occurring at least ``min_count`` times.

    A-Z is lowercased, words are split on spaces and tabs, and phrases never span punctuation or line breaks.
    Overlapping occurrences and duplicate rows are all counted. Every language with at least one word also gets
    an empty phrase holding its total word count. A null ``lang`` becomes ``und``. ``group_suffixes`` sets the
    memory budget and does not affect the result.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        to_valid_utf8(lang).alias("lang"), to_valid_utf8("text").alias("text")
    )
    plan = plan_partitioning(texts, max_words, group_suffixes)
    get_plan = cache_per_worker(PartitionPlan._make, tuple(plan))

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, tree in _build_chunk_trees(batches, max_words):
            # Salt with the partition ID because, unlike chunk boundaries, it is stable across recomputation.
            leaf_groups = get_plan().groups_of_leaves(
                tree, TaskContext.get().partitionId()
            )
            leaves = tree.leaves(np.argsort(leaf_groups << 32 | tree.levels[-1].parent))
            group_ids, lengths = np.unique(leaf_groups, return_counts=True)
            counts = to_list_array(leaves.counts.astype(np.int32), lengths)
            columns = [
                group_ids,
                pa.repeat(lang, len(group_ids)),
                leaves.packed(lengths),
                counts,
            ]
            yield pa.record_batch(
                columns, names=["group", "lang", "suffixes", "counts"]
            )

    def count_group_phrases(group_table: pa.Table) -> pa.Table:
        lang = group_table["lang"][0].as_py()
        counts = pc.list_flatten(group_table["counts"]).to_numpy()
        tree = SuffixTree(
            lang, Suffixes.unpacked(group_table["suffixes"].combine_chunks(), counts)
        )
        root_total, *level_totals = tree.totals()
        count_tables = [_build_counts_table(lang, pa.array([""]), 0, root_total)]
        for length, (level, counts) in enumerate(zip(tree.levels, level_totals), 1):
            nodes = np.flatnonzero(
                (counts >= min_count) | get_plan().in_trunk(level.hash)
            )
            count_tables.append(
                _build_counts_table(
                    lang, tree.phrases(length, nodes), length, counts[nodes]
                )
            )
        return pa.concat_tables(count_tables).drop_null()

    n_partitions = max(
        shuffle_partitions(docs.sparkSession), plan.groups // _GROUPS_PER_TASK
    )
    return (
        texts.mapInArrow(
            partition_suffixes,
            "group long, lang string, suffixes binary, counts array<int>",
        )
        .repartition(n_partitions, "group", "lang")
        .groupBy("group", "lang")
        .applyInArrow(
            with_memory_release(count_group_phrases),
            "lang string, phrase string, words long, count long",
        )
        .groupBy("lang", "phrase", "words")
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= min_count) | (F.col("words") == 0))
    )


def plan_partitioning(
    texts: DataFrame, depth: int, group_suffixes: int
) -> PartitionPlan:
    """Split the suffix trees of ``lang`` and ``text`` into groups that fit the budget, at least one per shuffle partition."""
    sample_interval = max(group_suffixes // _SAMPLES_PER_GROUP, 1)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tree in _build_chunk_trees(batches, depth, sample_interval):
            parent_hashes = pa.nulls(1, pa.int64())
            for level, weights in zip(tree.levels, tree.totals()[1:]):
                yield pa.record_batch(
                    {
                        "prefix": level.hash,
                        "parent": parent_hashes.take(level.parent),
                        "weight": weights,
                    }
                )
                parent_hashes = pa.array(level.hash)

    sample_df = texts.mapInArrow(
        sample_prefixes, "prefix long, parent long, weight long"
    )
    prefixes_df = checkpoint(
        sample_df.groupBy("prefix", "parent").agg(F.sum("weight").alias("weight"))
    )
    total_weight = (
        prefixes_df.filter(F.col("parent").isNull()).agg(F.sum("weight")).first()[0]
        or 0
    )
    budget = max(
        min(
            group_suffixes / sample_interval,
            total_weight / shuffle_partitions(texts.sparkSession),
        ),
        1,
    )
    weight_threshold = max(budget * _PLANNED_SHARE, total_weight / MAX_PLANNED_PREFIXES)
    planned_prefixes = (
        prefixes_df.filter(F.col("weight") > weight_threshold)
        .toArrow()
        .sort_by("prefix")
    )

    hashes = planned_prefixes["prefix"].to_numpy()
    weights = planned_prefixes["weight"].to_numpy()
    trunk = hashes[weights > budget]
    is_trunk_child = pc.or_(
        pc.is_null(planned_prefixes["parent"]),
        pc.is_in(planned_prefixes["parent"], pa.array(trunk)),
    ).to_numpy()
    is_packed = is_trunk_child & (weights <= budget)
    hashed_groups = max(
        math.ceil((total_weight - weights[is_packed].sum()) / budget), 1
    )
    return PartitionPlan(
        trunk,
        hashes[is_packed],
        hashed_groups + _bin_pack(weights[is_packed], budget),
        hashed_groups,
    )


def _bin_pack(weights: np.ndarray, budget: float) -> np.ndarray:
    """Return a group ID for each weight, starting each group with the heaviest remaining item and filling it with the lightest."""
    order = np.argsort(weights).tolist()
    group_ids = np.empty(len(weights), np.int64)
    cursor, group_id = 0, 0
    while cursor < len(order):
        heaviest = order.pop()
        group_ids[heaviest], capacity = group_id, budget - weights[heaviest]
        while cursor < len(order) and weights[order[cursor]] <= capacity:
            group_ids[order[cursor]], capacity = (
                group_id,
                capacity - weights[order[cursor]],
            )
            cursor += 1
        group_id += 1
    return group_ids


def _build_chunk_trees(
    batches: Iterator[pa.RecordBatch], depth: int, sample_interval: int = 1
) -> Iterator[tuple[str, SuffixTree]]:
    """Yield a small suffix tree for each chunk of one language's texts, with identical suffixes pre-aggregated."""
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        sorted_rows = np.argsort(languages.indices.to_numpy(), kind="stable")
        end_offsets = np.cumsum(np.bincount(languages.indices.to_numpy()))
        for lang, lang_rows in zip(
            languages.dictionary.to_pylist(), np.split(sorted_rows, end_offsets[:-1])
        ):
            for suffixes in iter_suffixes(
                batch["text"].take(lang_rows), depth, sample_interval
            ):
                yield lang, SuffixTree(lang, suffixes)


def _places(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    if len(sorted_values) == 0:
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets) % len(sorted_values)
    return np.where(sorted_values[indices] == targets, indices, -1)


def _build_counts_table(
    lang: str, phrases: pa.Array, n_words: int, counts: np.ndarray
) -> pa.Table:
    n_rows = len(counts)
    return pa.table(
        {
            "lang": pa.repeat(lang, n_rows),
            "phrase": phrases,
            "words": np.full(n_rows, n_words),
            "count": counts,
        }
    )
