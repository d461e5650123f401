"""Detect and remove benchmark contamination in training text, using only built-in Spark functions.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram (the
``window`` column) is ``ngram_size`` consecutive words of a benchmark item, or the whole of a shorter non-empty
item. The n-gram hashes are broadcast so the corpus is scanned without a shuffle. Only positions with a matching
hash are then verified word for word. A match carries a digest of the items containing its n-gram rather than
the full list, so a preamble shared by thousands of items costs no more than any other passage.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.operators.joins import (
    broadcast_or_salted_join,
    salted_join,
    repartition_for_skew_join,
)
from facetwise.sources.workspace import checkpoint

DEFAULT_NGRAM_SIZE = 10
# Approximate number of hashes per broadcast. Larger benchmarks are sharded, with one corpus scan per shard.
DEFAULT_HASHES_PER_SCAN = 4_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = DEFAULT_NGRAM_SIZE,
    hashes_per_scan: int = DEFAULT_HASHES_PER_SCAN,
) -> DataFrame:
    """Report each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching n-gram),
    ``item_ids`` (distinct, as sorted strings) and ``spans`` (zero-based, end-exclusive ranges of matched
    words). Rows with the same id and text are deduplicated. An item with a null id still matches words but
    is omitted from ``item_ids``.
    """
    item_ngrams = _build_benchmark_ngrams(benchmark, ngram_size)
    ngrams = _deduplicate_ngrams(item_ngrams)
    combination_key = F.sha2(F.array_join("item_sets", ","), 256)
    overlaps = checkpoint(
        _find_overlaps(docs, ngrams, ngram_size, hashes_per_scan).withColumn(
            "combination", combination_key
        )
    )

    # Build the item id list once per distinct combination of item sets, rather than once per document.
    item_set_members = (
        item_ngrams.join(repartition_for_skew_join(ngrams), "window")
        .select("item_set", "item_id")
        .distinct()
    )
    contaminated = overlaps.filter(F.col("n_hit") > 0)
    clean = overlaps.filter(F.col("n_hit") == 0)
    matched_item_sets = contaminated.select(
        "combination", F.explode("item_sets").alias("item_set")
    ).distinct()
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    item_id_lists = (
        salted_join(matched_item_sets, item_set_members, ["item_set"])
        .groupBy("combination")
        .agg(item_ids)
    )
    with_item_ids = contaminated.join(
        repartition_for_skew_join(item_id_lists), "combination"
    )
    report = with_item_ids.unionByName(
        clean.withColumn("item_ids", F.array().cast("array<string>"))
    )
    return report.select("doc_id", "n_words", "n_hit", "item_ids", "spans")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = DEFAULT_NGRAM_SIZE
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark n-gram."""
    contaminated = _find_contaminated_spans(
        docs,
        _deduplicate_ngrams(_build_benchmark_ngrams(benchmark, ngram_size)),
        ngram_size,
    ).select("key")
    return broadcast_or_salted_join(
        _add_join_key(docs), contaminated, ["key"], "left_anti"
    ).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = DEFAULT_NGRAM_SIZE
) -> DataFrame:
    """Return all rows of ``docs``, with each matched word and its trailing separators removed from the text.

    Removing a span can join the surrounding words into a new match, so modified rows are rescanned until all are clean.
    """
    ngrams = _deduplicate_ngrams(_build_benchmark_ngrams(benchmark, ngram_size))
    clean_dfs = []
    while not (
        contaminated := _find_contaminated_spans(docs, ngrams, ngram_size)
    ).isEmpty():
        clean_dfs.append(
            broadcast_or_salted_join(
                _add_join_key(docs), contaminated.select("key"), ["key"], "left_anti"
            ).select("row.*")
        )
        docs = checkpoint(
            _remove_spans(salted_join(_add_join_key(docs), contaminated, ["key"]))
        )
    return reduce(DataFrame.union, [*clean_dfs, docs])


def _remove_spans(df: DataFrame) -> DataFrame:
    # Token 1 holds the leading separators, so the word at zero-based index n is token n + 2.
    tokens = F.regexp_extract_all(
        F.concat(F.lit(" "), "row.text"),
        F.lit(f"^[{_SEPARATORS}]+|[^{_SEPARATORS}]+[{_SEPARATORS}]*"),
        0,
    )
    gap_starts = F.array_prepend("spans.end", -1)
    gap_ends = F.array_append("spans.start", F.size("pieces"))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.slice("pieces", start + 2, end - start),
    )
    cleaned_text = F.substr(F.array_join(F.flatten(gaps), ""), F.lit(2))
    cleaned_df = df.withColumn("pieces", tokens).select(
        F.col("row").withField("text", cleaned_text).alias("row")
    )
    return cleaned_df.select("row.*")


def _words(text_col: str) -> Column:
    text = F.coalesce(text_col, F.lit(""))
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on pure ASCII text, ``lower`` is equivalent and much faster.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        ascii_lowered
    )
    return F.regexp_extract_all(lowered, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _window() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def _explode_ngram_starts(df: DataFrame) -> DataFrame:
    """Emit one row per ``start`` position of a ``length``-word n-gram in ``words``, and at least one per text."""
    last_start = F.greatest(F.size("words") - F.col("length"), F.lit(0))
    return df.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs, with each n-gram's ``hash`` and ``length``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _words("text").alias("words")
    ).filter(F.size("words") > 0)
    positions = _explode_ngram_starts(
        items.withColumn("length", F.least(F.size("words"), F.lit(ngram_size)))
    )
    ngram = F.array_join(_window(), " ").alias("window")
    return positions.select(
        "item_id", ngram, F.xxhash64(_window()).alias("hash"), "length"
    ).distinct()


def _deduplicate_ngrams(item_ngrams: DataFrame) -> DataFrame:
    """Return one row per n-gram, with ``item_set``: a 128-bit digest of the items that contain it."""
    digest_parts = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "item_id"))) for seed in (1, 2)
    )
    return checkpoint(
        item_ngrams.groupBy("hash", "window", "length").agg(
            F.concat_ws(":", *digest_parts).alias("item_set")
        )
    )


def _scan(docs: DataFrame, hashes: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the positions whose hash is in ``hashes``, with their ``window``, plus every document's first position."""
    tokenized = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("words")
    )
    positions = _explode_ngram_starts(
        tokenized.withColumn("length", F.explode(F.lit(lengths)))
    )
    return checkpoint(
        positions.withColumn("hash", F.xxhash64(_window()))
        .join(F.broadcast(hashes.withColumn("suspect", F.lit(True))), "hash", "left")
        .filter(F.col("suspect") | (F.col("start") == 0))
        .withColumns(
            {
                "n_words": F.size("words"),
                "window": F.when(F.col("suspect"), F.array_join(_window(), " ")),
            }
        )
        .select("doc_id", "text_hash", "n_words", "start", "window")
    )


def _find_overlaps(
    docs: DataFrame, ngrams: DataFrame, ngram_size: int, hashes_per_scan: int
) -> DataFrame:
    n_ngrams, lengths = ngrams.agg(F.count("*"), F.collect_set("length")).first()
    n_shards = max(1, math.ceil(n_ngrams / hashes_per_scan))
    hash_shards = [
        ngrams.select("hash").filter(F.pmod("hash", n_shards) == shard)
        for shard in range(n_shards)
    ]
    scanned = reduce(
        DataFrame.union,
        [_scan(docs, hashes, lengths or [ngram_size]) for hashes in hash_shards],
    )

    verified = salted_join(
        scanned.filter(F.col("window").isNotNull()), ngrams, ["window"]
    )
    matched_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    per_document = (
        verified.unionByName(
            scanned.filter(F.col("start") == 0), allowMissingColumns=True
        )
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            _sorted_union(matched_positions).alias("hit"),
            F.sort_array(F.collect_set("item_set")).alias("item_sets"),
        )
    )
    return per_document.select(
        "doc_id",
        "text_hash",
        F.col("n_words").cast("long"),
        F.size("hit").cast("long").alias("n_hit"),
        "item_sets",
        _to_ranges(F.col("hit")).alias("spans"),
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _to_ranges(positions: Column) -> Column:
    """Collapse sorted distinct integers into half-open ranges."""
    firsts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    lasts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        firsts,
        lasts,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def _find_contaminated_spans(
    docs: DataFrame, ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    contaminated = _find_overlaps(
        docs, ngrams, ngram_size, DEFAULT_HASHES_PER_SCAN
    ).filter(F.col("n_hit") > 0)
    return checkpoint(
        contaminated.select(F.struct("doc_id", "text_hash").alias("key"), "spans")
    )


def _add_join_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct and add a null-safe join key that distinguishes texts sharing an id."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.select(key.alias("key"), F.struct("*").alias("row"))
