"""Test language identification against a pure-Python reference implementation."""

import unicodedata
from collections import Counter

import pytest

from facetwise.llm import language_id
from facetwise.llm.language_id import train_language_profiles
from facetwise.llm.letters import CharacterNormalizer
from tests.comparing import rows
from tests.llm.texts import EDGE_CASE_ROWS

SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, "The weather is there with the other three brothers.", "en"),
    (2, "Nothing that they think of is worth the thought.", "en"),
    (3, "Schöne Grüße schicken sich die Schwestern nicht.", "de"),
    (4, "Это очень хорошая погода для прогулки.", "ru"),
    (5, "zzz zzz", None),
    (6, None, "xx"),
    (7, "123 !!!", "yy"),
]


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
            for char in text
        ).split():
            counts.update(
                f" {word} "[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(word) + 3 - n)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def brute_force(text, size, document_size):
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    doc_profile = build_ngram_profile([text], document_size)
    scores = {}
    for lang in ("de", "en", "ru"):
        lang_profile = build_ngram_profile(
            [text for _, text, label in TRAINING_ROWS if label == lang], size
        )
        distance = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in enumerate(doc_profile)
        )
        scores[lang] = 1 - distance / (len(doc_profile) * size)
    return max(scores.items(), key=lambda entry: entry[1])


def test_predictions_match_brute_force(frame, documents):
    profiles = train_language_profiles(frame(SCHEMA, *TRAINING_ROWS), size=60)
    records = EDGE_CASE_ROWS + [
        (40, "They think the weather"),
        (41, "SCHÖNE Schwestern"),
        (42, "хорошая"),
        (43, "\u0301"),
    ]
    predictions = (
        documents(records)
        .select("text", profiles.identify("text", document_size=25).alias("guess"))
        .collect()
    )
    assert len(predictions) == len(records)
    for text, prediction in predictions:
        lang, score = brute_force(text, 60, 25)
        assert (prediction.lang, prediction.score) == (lang, pytest.approx(score))
    assert {prediction.lang for _, prediction in predictions} == {
        "de",
        "en",
        "ru",
        "und",
    }


def test_language_is_undetermined_without_training_data(frame, odd_docs):
    prediction = train_language_profiles(frame(SCHEMA)).identify("text")
    assert rows(
        odd_docs.select(prediction["lang"], prediction["score"]).distinct()
    ) == [("und", 0.0)]


@pytest.mark.parametrize("piece_chars", [1, 2, 7])
def test_chunked_ngram_counts_match_unchunked(monkeypatch, piece_chars):
    def get_ngram_counts():
        return [
            [part.tolist() for part in language_id._count_ngrams(text, normalizer)]
            for text in texts
        ]

    normalizer = CharacterNormalizer("LM")
    texts = ["", "a", "seven!!", "  Été --  à   l'île, aaa aa a. 東京😀x  "]
    expected = get_ngram_counts()
    monkeypatch.setattr(language_id, "_PIECE_CHARS", piece_chars)
    assert get_ngram_counts() == expected


def test_rejects_language_column_with_too_many_distinct_values(spark):
    docs = spark.range(language_id.MAX_LANGUAGES + 1).selectExpr(
        "id AS doc_id", "string(id) AS lang", "'a' AS text"
    )
    with pytest.raises(ValueError, match="cannot all be languages"):
        train_language_profiles(docs)
