"""Skew-aware exact deduplication, using only built-in Spark functions.

Two texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. A
Misra-Gries sketch identifies candidate heavy-hitter digests. Their exact counts and ids to keep are aggregated
and broadcast, so their rows are resolved without a shuffle. Only the remaining digests are shuffled, and none
of them accounts for more than about ``7 / num_counters`` of the rows. The sketch affects only how a row is
processed, never the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName, as_column
from facetwise.operators.joins import broadcast_or_salted_join, union_by_name
from facetwise.sources.workspace import checkpoint

DEFAULT_COUNTERS = 10_000

# A single space is already normalised; not matching it saves a replacement for nearly every word.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# Sketches are merged in two stages, so that no single task receives one from every partition.
_MERGE_GROUPS = 64


def text_digest(text: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 of the whitespace-normalised text. Null is treated as an empty string."""
    return F.sha2(
        F.regexp_replace(
            F.coalesce(as_column(text), F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
        ),
        256,
    )


def find_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    The smallest id in each duplicate group is kept; a null id is kept only if the group has no non-null id.
    ``group_size`` counts rows, and all rows in a group whose id equals ``keep_id`` are marked as kept.
    """
    digests = _compute_digests(docs)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, num_counters))
    digest_window = Window.partitionBy("text_sha256")
    infrequent_rows = digests.join(
        heavy_hitters, "text_sha256", "left_anti"
    ).withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    frequent_rows = digests.join(heavy_hitters, "text_sha256")
    return frequent_rows.unionByName(infrequent_rows).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per text, keeping the smallest id (nulls last).

    Duplicates are identified from digests alone and then removed with an anti join. Ties on id are broken by
    a hash of the row content, so the result is deterministic.
    """
    content_hash = F.xxhash64(
        "row.text", F.to_json(F.col("row").dropFields("text"))
    ).alias("content")
    keyed_rows = docs.select(F.struct("*").alias("row")).withColumn(
        "key", F.struct("row.doc_id", content_hash)
    )
    digests = checkpoint(
        keyed_rows.select(
            "key", "key.doc_id", text_digest("row.text").alias("text_sha256")
        )
    )
    annotated = digests.join(
        F.broadcast(find_heavy_hitters(digests, num_counters)), "text_sha256", "left"
    )
    is_keep_candidate = F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    rank_window = Window.partitionBy("text_sha256").orderBy(
        F.asc_nulls_last("doc_id"), "key.content"
    )
    rank_columns = {
        "place": F.row_number().over(rank_window),
        "equals_winner": F.rank().over(rank_window) == 1,
    }
    ranked_duplicates = (
        annotated.filter(is_keep_candidate)
        .withColumns(rank_columns)
        .filter(F.col("place") > 1)
    )
    duplicates = checkpoint(
        union_by_name(ranked_duplicates, annotated.filter(~is_keep_candidate)).select(
            "key", "equals_winner"
        )
    )

    deduplicated = broadcast_or_salted_join(
        keyed_rows, duplicates.select("key"), ["key"], "left_anti"
    )
    # The anti join also removes a row to keep if it has fully identical copies, so add one copy back.
    keys_to_restore = duplicates.filter("equals_winner").select("key").distinct()
    if not keys_to_restore.isEmpty():
        deduplicated = deduplicated.unionByName(
            broadcast_or_salted_join(
                keyed_rows, keys_to_restore, ["key"], "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def find_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return up to ``num_counters`` frequent ``text_sha256`` values with their exact ``keep_id`` and ``group_size``.

    Spark's ``approx_top_k`` functions implement a mergeable Misra-Gries sketch: each task keeps a fixed number
    of counters and decrements them all when none is free.
    """
    sketch_size = F.lit(num_counters)
    candidates = (
        digests.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("text_sha256"), sketch_size
            ).alias("sketch")
        )
        # Group by a constant so that empty input produces no group, and hence no sketch to combine.
        .groupBy(F.lit(True))
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
                "sketch"
            )
        )
        .select(
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), sketch_size)
            )
        )
        .filter(F.col("count") > 1)
        .select(F.col("item").alias("text_sha256"))
    )
    return checkpoint(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return checkpoint(docs.select("doc_id", text_digest("text").alias("text_sha256")))
