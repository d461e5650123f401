"""Group spelling variants using neighbourhood generation over a reduced alphabet (Boytsov, JEA 2011).

Letters are hashed to a few symbols of roughly equal frequency. Words at edit distance 1 then have reduced
forms at edit distance 0 or 1. The alphabet is small enough to generate every insertion, deletion and
substitution of a reduced word and join them with the reduced vocabulary. Candidate pairs are then verified
against the original words, so there are no false negatives or false positives.

Each reduced word is keyed by a polynomial hash, from which each neighbour's hash is derived in constant time.
The cost per word is therefore linear in its length. Most neighbours are not in the reduced vocabulary, and a
Bloom filter of bounded size drops nearly all of those before the join.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.llm.batches import (
    to_valid_utf8,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    cache_per_worker,
    iter_text_slices,
    to_python,
)
from facetwise.llm.bloom import build_bloom_filter, might_contain
from facetwise.llm.shingles import mix_hash64
from facetwise.operators.joins import salted_join, union_by_name
from facetwise.sources.workspace import checkpoint

LETTERS = r"A-Za-zÀ-ÿ"
DEFAULT_MIN_LENGTH = 6
DEFAULT_MIN_COUNT = 5
DEFAULT_RATIO = 5
DEFAULT_SYMBOLS = 8

# An odd base has an inverse modulo 2**64, which shifts the suffix hash one position left after a deletion.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))
# Batch size for neighbour generation, in letters.
_LETTERS_PER_BATCH = 1 << 17
_SHORT_WORD_BYTES = 256


def extract_words(docs: DataFrame, min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lower-cased."""
    runs = F.regexp_extract_all(
        to_valid_utf8("text"), F.lit(f"[{LETTERS}]{{{min_length},}}"), 0
    )
    run = F.col("run")
    # Most runs have no upper-case letters, and checking for them is much cheaper than calling translate.
    word = F.when(
        run.rlike("[A-Z]"),
        F.translate(run, string.ascii_uppercase, string.ascii_lowercase),
    ).otherwise(run)
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame,
    min_length: int = DEFAULT_MIN_LENGTH,
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Return each distinct ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame, ratio: int = DEFAULT_RATIO, symbols: int = DEFAULT_SYMBOLS
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    ``n_near`` counts the words that differ by one inserted, deleted or substituted code point. The most frequent
    of them (ties broken by code point order) is the word's ``form`` if it has at least ``ratio`` times the
    word's count; otherwise ``form`` and its count ``form_n`` are null. ``root`` is the last word in the chain
    of forms. ``symbols``, the size of the reduced alphabet, affects performance but never the result.

    Counts of duplicate words are summed. Null and empty words, and those without a positive count, are dropped.
    """
    if ratio < 2 or not 1 <= symbols < 128:
        raise ValueError(
            f"The ratio must be 2 or more and the symbols from 1 to 127, not {ratio} and {symbols}"
        )
    totals = vocabulary.groupBy(to_valid_utf8("word").alias("word")).agg(
        F.sum("n").alias("n")
    )
    words = checkpoint(totals.filter((F.col("word") != "") & (F.col("n") > 0)))

    words_and_pairs = union_by_name(words, find_similar_words(words, symbols))
    top_neighbour = F.min(
        F.when(
            F.col("near").isNotNull(),
            F.struct((-F.col("near_n")).alias("rarity"), "near"),
        )
    )
    neighbour_stats = words_and_pairs.groupBy("word").agg(
        F.max("n").alias("n"),
        F.count("near").alias("n_near"),
        top_neighbour.alias("best"),
    )
    form = F.when(-F.col("best.rarity") >= ratio * F.col("n"), F.col("best"))
    with_forms = checkpoint(
        neighbour_stats.withColumns(
            {"form": form["near"], "form_n": -form["rarity"]}
        ).drop("best")
    )

    roots = _resolve_roots(
        with_forms.filter(F.col("form").isNotNull()).select(
            "word", F.col("form").alias("root")
        )
    )
    root = F.coalesce("root", "word").alias("root")
    return with_forms.join(roots, "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def find_similar_words(words: DataFrame, symbols: int = DEFAULT_SYMBOLS) -> DataFrame:
    """Pair each ``word`` with every word ``near`` at edit distance 1 and that word's count ``near_n``.

    The input must contain distinct, non-empty words with counts ``n``.
    """
    reduced = F.translate("word", *_build_balanced_symbol_map(words, symbols)).alias(
        "reduced"
    )
    key = map_texts(
        "reduced",
        lambda reduced_batch: pa.array(
            _ReducedWordHashes(reduced_batch).keys().view(np.int64)
        ),
        "long",
    )
    keyed_words = checkpoint(words.select("word", "n", reduced).withColumn("key", key))
    get_bloom_filter = cache_per_worker(
        np.asarray, build_bloom_filter(keyed_words, "key")
    )

    def generate_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["reduced"], _LETTERS_PER_BATCH):
                yield from _ReducedWordHashes(batch["reduced"][rows]).neighbours(
                    symbols, get_bloom_filter()
                ).to_batches()

    reduced_words = keyed_words.select("reduced").distinct()
    # Deduplicate, because reduced words whose hashes collide would emit their common neighbours twice.
    key_pairs = (
        reduced_words.mapInArrow(generate_neighbours, "key long, near_key long")
        .repartition("near_key")
        .distinct()
    )
    targets = keyed_words.select(
        F.col("key").alias("near_key"),
        F.col("word").alias("near"),
        F.col("n").alias("near_n"),
    )
    candidates = salted_join(targets, key_pairs, ["near_key"]).drop("near_key")
    is_near = _is_one_edit_apart(F.col("word"), F.col("near"))
    return salted_join(
        keyed_words.select("key", "word"), candidates, ["key"], condition=is_near
    ).drop("key")


def _is_one_edit_apart(first: Column, second: Column) -> Column:
    """Check whether two words are at edit distance 1.

    Spark's ``levenshtein`` takes quadratic time, so long words are compared after their common prefix instead.
    """

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        next_length = prefix_length + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.left(first, next_length) == F.left(second, next_length), next_length
        ).otherwise(prefix_length)

    def has_single_edit_at(prefix_length: Column) -> Column:
        first_deletion, second_deletion = (
            F.overlay(word, F.lit(""), prefix_length + 1, 1) for word in (first, second)
        )
        return (first != second) & (
            (first_deletion == second_deletion)
            | (first_deletion == second)
            | (first == second_deletion)
        )

    exponents = F.sequence(F.log2(F.length(first)).cast("int"), F.lit(0))
    short_word_check = F.when(
        F.octet_length(first) <= _SHORT_WORD_BYTES, F.levenshtein(first, second, 1) == 1
    )
    return short_word_check.otherwise(
        F.aggregate(exponents, F.lit(0), extend_prefix, has_single_edit_at)
    )


class _ReducedWordHashes:
    """Polynomial hashes of a batch of reduced words and their prefixes. Symbols are code points starting at 1."""

    def __init__(self, reduced_words: pa.Array) -> None:
        lengths = pc.binary_length(reduced_words).to_numpy() + 1
        # A zero terminator after each word provides the position for an insertion at its end.
        self._symbols = np.frombuffer(
            "\0".join([*to_python(reduced_words), ""]).encode(), np.uint8
        ).astype(np.uint64)
        self._owners = lengths_to_segment_ids(lengths)
        offsets = lengths_to_offsets(lengths)
        powers = np.multiply.accumulate(np.full(lengths.max(), _HASH_BASE))
        self._weights = powers[np.arange(offsets[-1]) - offsets[self._owners]]
        prefix_sums = np.cumulative_sum(
            self._symbols * self._weights, include_initial=True
        )
        self._prefixes = prefix_sums[:-1] - prefix_sums[offsets[self._owners]]
        self._hashes = np.diff(prefix_sums[offsets])

    def keys(self) -> np.ndarray:
        return mix_hash64(self._hashes)

    def neighbours(self, symbols: int, bloom_filter: np.ndarray) -> pa.Table:
        """Pair each word's ``key`` with itself and every ``near_key`` one edit away that passes ``bloom_filter``."""
        keys = self.keys()
        key_pairs = [np.stack([keys, keys])]
        for is_valid_edit, edited_hashes in self._edits(symbols):
            near_keys = mix_hash64(edited_hashes)
            is_candidate = is_valid_edit & might_contain(bloom_filter, near_keys)
            key_pairs.append(
                np.stack([keys[self._owners[is_candidate]], near_keys[is_candidate]])
            )
        return pa.table(
            list(np.concatenate(key_pairs, axis=1).view(np.int64)),
            names=["key", "near_key"],
        )

    def _edits(self, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each edit type, yield a mask of the positions that produce a new word and the hash at every position.

        Within a run of one symbol, deleting or inserting that symbol produces the same word at every position.
        """
        current = self._symbols
        weights = self._weights
        prefix_hashes = self._prefixes
        previous = np.roll(current, 1)
        suffix_hashes = self._hashes[self._owners] - prefix_hashes
        next_suffix_hashes = suffix_hashes - current * weights
        yield (current != 0) & (
            current != previous
        ), prefix_hashes + next_suffix_hashes * _HASH_BASE_INVERSE
        for symbol in range(1, symbols + 1):
            yield (current != 0) & (
                current != symbol
            ), prefix_hashes + symbol * weights + next_suffix_hashes
            yield previous != symbol, prefix_hashes + symbol * weights + suffix_hashes * _HASH_BASE


def _build_balanced_symbol_map(words: DataFrame, symbols: int) -> tuple[str, str]:
    """Greedily assign each letter to the least loaded symbol and return the letters and their symbols.

    Collecting the distinct letters to the driver is safe because Unicode bounds their number.
    """
    letters = words.select(
        F.explode(F.regexp_extract_all("word", F.lit("(?s)."), 0)).alias("letter")
    )
    loads, symbol_by_letter = [0] * symbols, {}
    for letter, count in sorted(
        letters.groupBy("letter").count().collect(), key=lambda row: (-row[1], row[0])
    ):
        least_loaded = loads.index(min(loads))
        loads[least_loaded] += count
        symbol_by_letter[letter] = chr(least_loaded + 1)
    return "".join(symbol_by_letter), "".join(symbol_by_letter.values())


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``word``'s final ``root`` by pointer jumping. Each iteration doubles the path length covered."""
    while True:
        next_hops = edges.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined = checkpoint(salted_join(edges, next_hops, ["root"], "left"))
        edges = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter(F.col("further").isNotNull()).isEmpty():
            return edges
