"""Collocation extraction: rank phrases by word association strength within each language."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.llm.phrase_counts import DEFAULT_SUFFIXES_PER_GROUP, count_phrases
from facetwise.operators.joins import salted_join
from facetwise.operators.ordered import with_row_number
from facetwise.sources.workspace import checkpoint

DEFAULT_MAX_WORDS = 3
DEFAULT_MIN_COUNT = 10
DEFAULT_ABSORBED_PERCENT = 50
DEFAULT_TOP_K = 2000
# The maximum score, reached when a phrase's parts only occur within that phrase.
SCORE_SCALE = 1_000_000


def find_collocations(
    docs: DataFrame,
    max_words: int = DEFAULT_MAX_WORDS,
    min_count: int = DEFAULT_MIN_COUNT,
    absorbed_percent: int = DEFAULT_ABSORBED_PERCENT,
    top: int = DEFAULT_TOP_K,
    group_suffixes: int = DEFAULT_SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return the ``top`` collocations per ``lang``; see :func:`count_phrases` and :func:`rank_phrases`.

    Ids are ignored. Null and empty texts have no words, duplicate rows are all counted, a null language becomes
    ``und``, and a language in which no phrase occurs at least ``min_count`` times produces no rows.
    """
    if max_words < 2:
        raise ValueError(f"A collocation has at least two words, not {max_words}")
    counts = checkpoint(count_phrases(docs, max_words, min_count, group_suffixes))
    return rank_phrases(counts, max_words, absorbed_percent, top)


def rank_phrases(
    counts: DataFrame, max_words: int, absorbed_percent: int, top: int
) -> DataFrame:
    """Rank counted phrases, returning ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase occurs ``a`` times among ``n`` words. A split into two parts with counts ``l`` and ``r`` scores
    ``a * a / (l * r)`` in integer millionths. The lowest-scoring split is used, the earliest on a tie. A phrase is
    dropped if a single longer phrase containing it has at least ``absorbed_percent`` of its count. Phrases are
    ordered by descending score, then descending count, then byte order.
    """
    parts = counts.filter(F.col("words") > 1).select(
        "lang", "phrase", F.col("count").alias("a"), _explode_phrase_parts(max_words)
    )
    part_counts = salted_join(
        parts,
        counts.select("lang", F.col("phrase").alias("part"), "count"),
        ["lang", "part"],
    )

    # Emit each part's count keyed by its phrase, plus a marker row (side 0) keyed by the part if the phrase absorbs it.
    is_absorbed = (100 * F.col("a") >= absorbed_percent * F.col("count")) & F.col(
        "part"
    ).contains(" ")
    count_row = F.struct("phrase", "a", "side", "count")
    marker_row = F.struct(
        F.col("part").alias("phrase"),
        F.col("count").alias("a"),
        F.lit(0).alias("side"),
        "count",
    )
    exploded = part_counts.select(
        "lang",
        F.inline(F.array_compact(F.array(count_row, F.when(is_absorbed, marker_row)))),
    )

    def side_count(side: int) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("count")))

    min_split = F.array_min(
        F.array(
            *[
                _score_split(pos, side_count(pos), side_count(-pos))
                for pos in range(1, max_words)
            ]
        )
    )
    aggregated = exploded.groupBy("lang", "phrase", "a").agg(
        min_split.alias("cut"), side_count(0).isNull().alias("stays")
    )
    scored = checkpoint(
        aggregated.filter("stays").select(
            "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
        )
    )

    ranked = with_row_number(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], "rank"
    ).filter(F.col("rank") <= top)
    word_totals = counts.filter(F.col("words") == 0).select(
        "lang", F.col("count").alias("n")
    )
    return ranked.join(word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _explode_phrase_parts(max_words: int) -> Column:
    """Emit one row per ``part`` of each split. ``side`` is the word count before the split, negated for the suffix."""
    parts = []
    for split_pos in range(1, max_words):
        prefix = F.substring_index("phrase", " ", split_pos)
        for side, part in (
            (split_pos, prefix),
            (-split_pos, F.substr("phrase", F.length(prefix) + 2)),
        ):
            parts.append(
                F.when(
                    F.col("words") > split_pos,
                    F.struct(F.lit(side).alias("side"), part.alias("part")),
                )
            )
    return F.inline(F.array_compact(F.array(*parts)))


def _score_split(split_pos: int, left: Column, right: Column) -> Column:
    """Return a split as a struct that sorts by score, or null if the phrase is too short. Counts may have up to 16 digits."""
    a, left_decimal, right_decimal = (
        count.cast("decimal(16,0)") for count in (F.col("a"), left, right)
    )
    score = F.call_function("div", a * a * SCORE_SCALE, left_decimal * right_decimal)
    return F.when(
        left.isNotNull(),
        F.struct(
            score.alias("score"), F.lit(split_pos), left.alias("l"), right.alias("r")
        ),
    )
