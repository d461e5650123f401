"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending order of frequency, taken from
lowercased text with words separated by single spaces. The distance between a document and a language is the
out-of-place measure: the sum of the rank differences between the document's n-grams and the language profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName
from facetwise.llm.batches import (
    to_valid_utf8,
    map_texts,
    lengths_to_segment_ids,
    cache_per_worker,
    iter_text_slices,
    to_python,
)
from facetwise.llm.letters import SPACE, CharacterNormalizer
from facetwise.sources.workspace import checkpoint

UNDETERMINED_LANGUAGE = "und"
DEFAULT_PROFILE_SIZE = 1000
DEFAULT_DOCUMENT_PROFILE_SIZE = 300
DEFAULT_EXAMPLES_PER_LANGUAGE = 1000
# Sanity limit: a column with more distinct values than there are languages cannot hold language labels.
MAX_LANGUAGES = 10_000

_WORD_CATEGORIES = "LM"
_CODE_POINT_BITS = 21
_PIECE_CHARS = 1 << 19
_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "margin": pa.float64()}
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-grams per language, each packed into an integer, and the maximum profile size."""

    ranked: dict[str, list[int]]
    size: int

    def identify(
        self, text: ColumnOrName, document_size: int = DEFAULT_DOCUMENT_PROFILE_SIZE
    ) -> Column:
        """Return a struct with the predicted ``lang``, its ``score`` and its ``margin`` over the runner-up.

        Compares the ``document_size`` most frequent n-grams of the full text. The score is 1 for an identical
        ranking and 0 if no n-grams match. Ties go to the language whose name sorts first. Returns ``und``
        with score 0 if the text has no letters or no profiles were trained.
        """
        size = self.size
        get_matcher = cache_per_worker(
            lambda ranked: _ProfileMatcher(ranked, size, min(document_size, size)),
            self.ranked,
        )
        return map_texts(
            text,
            lambda texts: pa.array(
                list(map(get_matcher().nearest, to_python(texts))), _PREDICTION_TYPE
            ),
            "struct<lang: string, score: double, margin: double>",
        )


def train_language_profiles(
    docs: DataFrame,
    size: int = DEFAULT_PROFILE_SIZE,
    examples_per_language: int = DEFAULT_EXAMPLES_PER_LANGUAGE,
) -> LanguageProfiles:
    """Train a profile for each ``lang`` value on the full text of about ``examples_per_language`` documents.

    Documents are sampled by a hash of their ID. Rows with a null ID, a null language or no letters are ignored.
    Raises ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` values, since every task loads all profiles.
    """
    labelled_df = docs.select("doc_id", "lang", "text").dropna(
        subset=["doc_id", "lang"]
    )
    lang_counts_df = checkpoint(labelled_df.groupBy("lang").count())
    if (languages := lang_counts_df.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has {languages} values, which cannot all be languages"
        )
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.col("count")) < examples_per_language
    sample_df = (
        labelled_df.join(F.broadcast(lang_counts_df), "lang")
        .filter(is_sampled)
        .select("lang", to_valid_utf8("text").alias("text"))
    )
    get_normalizer = cache_per_worker(CharacterNormalizer, _WORD_CATEGORIES)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            ngrams, counts = zip(
                *(
                    _count_ngrams(text, get_normalizer())
                    for text in to_python(batch_slice["text"])
                )
            )
            langs = batch_slice["lang"].take(
                lengths_to_segment_ids([len(doc_ngrams) for doc_ngrams in ngrams])
            )
            ngram_counts = pa.table(
                {
                    "lang": langs,
                    "gram": np.concatenate(ngrams),
                    "count": np.concatenate(counts),
                }
            )
            yield from ngram_counts.group_by(
                ["lang", "gram"], use_threads=False
            ).aggregate([("count", "sum")]).to_batches()

    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    profiles_df = (
        sample_df.mapInArrow(count_ngrams, "lang string, gram long, count_sum long")
        .groupBy("lang", "gram")
        .agg(F.sum("count_sum").alias("count"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
    )
    return LanguageProfiles(dict(sorted(profiles_df.collect())), size)


def _count_ngrams(
    text: str, fold: CharacterNormalizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text, sorted by length and then code point, and their counts.

    Long texts are processed in chunks, each prefixed with the last two characters of the previous chunk.
    """
    ngrams = counts = np.empty(0, np.int64)
    overlap = np.array([SPACE])
    for start in range(0, len(text) + 1, _PIECE_CHARS):
        padding = " " if start + _PIECE_CHARS > len(text) else ""
        chars = np.concatenate(
            [overlap, fold(text[start : start + _PIECE_CHARS] + padding)]
        )
        in_word = chars != SPACE
        chars = chars[np.append(True, in_word[1:] | in_word[:-1])]
        new_chars = chars[len(overlap) :]
        bigrams = chars[:-1] << _CODE_POINT_BITS | chars[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | chars[2:]
        ngram_arrays = [
            ngrams,
            new_chars[new_chars != SPACE],
            bigrams[len(overlap) - 1 :],
            trigrams[chars[1:-1] != SPACE],
        ]
        merged_ngrams, merged_counts = np.unique(
            np.concatenate(ngram_arrays), return_counts=True
        )
        merged_counts[np.searchsorted(merged_ngrams, ngrams)] += counts - 1
        ngrams = merged_ngrams
        counts = merged_counts
        overlap = chars[-2:]
    return ngrams, counts


class _ProfileMatcher:
    """Scores texts against a rank matrix with one row per known n-gram and one column per language."""

    def __init__(
        self, ranked_ngrams: dict[str, list[int]], size: int, document_size: int
    ) -> None:
        self._languages = sorted(ranked_ngrams)
        self._penalty = size
        self._document_size = document_size
        self._fold = CharacterNormalizer(_WORD_CATEGORIES)
        # The last row is a sentinel for unknown n-grams. The default rank is high enough to incur the full penalty.
        self._grams = np.unique(
            np.concatenate([*ranked_ngrams.values(), [np.iinfo(np.int64).max]])
        )
        self._ranks = np.full(
            (len(self._grams), len(ranked_ngrams)), 2 * size, np.int32
        )
        for column, language in enumerate(self._languages):
            self._ranks[
                np.searchsorted(self._grams, ranked_ngrams[language]), column
            ] = np.arange(len(ranked_ngrams[language]))

    def nearest(self, text: str) -> tuple[str, float, float]:
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0, 0.0
        ngrams, counts = _count_ngrams(text, self._fold)
        top_indices = np.sort(np.arange(len(ngrams)) - counts * len(ngrams))[
            : self._document_size
        ] % len(ngrams)
        profile = ngrams[top_indices]

        rows = np.searchsorted(self._grams, profile)
        rows[self._grams[rows] != profile] = -1
        rank_distances = np.minimum(
            np.abs(self._ranks[rows] - np.arange(len(rows))[:, None]), self._penalty
        )
        scores = 1 - rank_distances.sum(axis=0) / (len(rows) * self._penalty)
        runner_up_score, best_score = sorted([0.0, *scores.tolist()])[-2:]
        return (
            self._languages[scores.argmax()],
            best_score,
            best_score - runner_up_score,
        )
