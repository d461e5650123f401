"""Tests for toxicity scoring. The insults are synthetic nonsense words."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from facetwise.llm.segments import find_maximal_segments
from facetwise.llm.toxicity import ExtremeValueLaw, train_toxicity_model
from facetwise.sources.tables import read_tables
from tests.comparing import rows
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, random_words

INSULTS = ["grumpfhead", "grumpfface", "zwyxer", "quaffwit"]
VOCABULARY = random_words(random.Random(5), 400)


def brute_force_segments(scores, offset=0):
    """Find the shortest maximum-sum segment, then recurse on the scores to its left and right."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[start:stop])) <= 0:
        return []
    left = brute_force_segments(scores[:start], offset)
    right = brute_force_segments(scores[stop:], offset + stop)
    return [*left, (offset + start, offset + stop, total), *right]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores
    )


def made_up(rng, toxic):
    words = rng.choices(VOCABULARY, k=rng.randint(20, 150))
    for insult in rng.choices(INSULTS, k=3 * toxic):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(frame, documents):
    rng = random.Random(6)
    labels = [(n, int(n % 8 == 0)) for n in range(100, 700)]
    docs_df = documents(
        [(n, made_up(rng, toxic)) for n, toxic in labels] + EDGE_CASE_ROWS
    )
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (4, None),
        (5, 7),
        (6, 0),
        (6, 1),
        (8, 0),
        (8, 0),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity_model(
        docs_df, frame("doc_id long, label int", *labels, *edge_case_labels)
    )


def test_classifies_unseen_documents(model, documents):
    rng = random.Random(7)
    scores = rows(
        model.score(documents([(n, made_up(rng, n % 2)) for n in range(200)])),
        "doc_id",
        "score",
    )
    assert sum((score >= 0.5) == (n % 2 == 1) for n, score in scores) >= 196


def test_finds_all_passages_in_long_text_with_correct_offsets(model, documents):
    text = f"İ😀 ZWYXER, quaffwit! {LONG_TEXT} (grumpfheads... Zwyxer)"
    result = (
        model.score(documents([(1, "calm"), (2, text), (3, "calm")]).coalesce(1))
        .filter("doc_id = 2")
        .first()
    )
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        "ZWYXER, quaffwit",
        "grumpfheads... Zwyxer",
    ]
    assert result.score > 0.5 and all(
        passage.p_value <= 0.05 for passage in result.passages
    )


def test_short_word_scores_lower_than_equally_frequent_long_word(frame, documents):
    rng = random.Random(8)
    labels = [(n, int(n % 8 == 0)) for n in range(200)]
    docs_df = documents(
        [(n, made_up(rng, 0) + " zyx quaffwitted" * toxic) for n, toxic in labels]
    )
    trained_model = train_toxicity_model(
        docs_df, frame("doc_id long, label int", *labels)
    )
    scored_df = trained_model.score(
        documents([(1, "zyx"), (2, "quaffwitted")]), significance=1
    )
    short_log_odds, long_log_odds = (
        row.passages[0].log_odds for row in sorted(scored_df.collect())
    )
    assert 0 < short_log_odds < long_log_odds


def test_passages_and_scores_match_reference_implementation(frame, documents):
    rng = random.Random(9)
    examples = [(made_up(rng, n % 4 == 0), int(n % 4 == 0)) for n in range(60)]
    labels_df = frame(
        "doc_id long, label int", *((n, label) for n, (_, label) in enumerate(examples))
    )
    trained_model = train_toxicity_model(
        documents([(n, text) for n, (text, _) in enumerate(examples)]), labels_df
    )

    def extract_terms(word):
        return [(length, word[:length]) for length in (3, 5, 7, None)]

    labels_by_term = defaultdict(list)
    for text, label in examples:
        for term in {term for word in text.split() for term in extract_terms(word)}:
            labels_by_term[term].append(label)
    frequent_terms = {
        term: labels for term, labels in labels_by_term.items() if len(labels) > 1
    }
    word_labels = [
        label
        for (length, _), labels in frequent_terms.items()
        if length is None
        for label in labels
    ]
    prior = (sum(word_labels) + 1) / (len(word_labels) + 2)

    def score_token(word):
        prob = prior
        for labels in (
            frequent_terms.get(term, [])
            for term in extract_terms(word)
            if len(word) > (term[0] or 0)
        ):
            prob = (sum(labels) + 20 * prob) / (len(labels) + 20)
        return max(math.log(prob / (1 - prob) * (1 - prior) / prior) - 1, -0.02)

    texts = [
        " ".join(made_up(rng, n % 2).split()[-40:]) + " grumpfish" for n in range(8)
    ]
    for row in trained_model.score(
        documents(list(enumerate(texts))), significance=1
    ).collect():
        words, (log_rate, decay) = texts[row.doc_id].split(), trained_model.law
        segment_scores = np.array(
            [
                total
                for _, _, total in brute_force_segments(list(map(score_token, words)))
            ]
        )
        p_values = 1 - np.exp(-len(words) * np.exp(log_rate - decay * segment_scores))
        assert [passage.log_odds for passage in row.passages] == pytest.approx(
            segment_scores
        )
        assert [passage.p_value for passage in row.passages] == pytest.approx(p_values)
        features = np.log1p([[segment_scores[p_values <= 0.05].sum()]])
        assert row.score == pytest.approx(
            trained_model.calibration.probabilities(features)[0]
        )


def test_fit_recovers_known_gumbel_parameters():
    maxima = np.random.default_rng(0).gumbel(
        math.log(0.02 * 500) / 1.5, 1 / 1.5, 50_000
    )
    distribution = ExtremeValueLaw.fit(maxima, 500 * len(maxima))
    assert distribution.decay == pytest.approx(
        1.5, rel=0.05
    ) and distribution.log_rate == pytest.approx(math.log(0.02), abs=0.3)


def test_clean_padding_keeps_recall_high_and_false_positives_low(
    spark, data_root, documents
):
    docs_df, labels_df = read_tables(
        spark, str(data_root / "sf0.1"), "documents", "labels"
    )
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trained_model = train_toxicity_model(
        docs_df, labels_df.filter(~is_holdout).selectExpr("doc_id", "toxic AS label")
    )
    holdout_rows = rows(
        docs_df.join(labels_df.filter(is_holdout), "doc_id"), "toxic", "text"
    )
    clean, toxic = (
        [text for label, text in holdout_rows if label == target_label]
        for target_label in (0, 1)
    )

    rng = random.Random(0)
    cases = [(10, toxic), (100, toxic), (-10, clean[:100]), (-100, clean[:100])]
    padded_rows = [
        (n, "\n".join([text, *rng.sample(clean, abs(n))]))
        for n, texts in cases
        for text in texts
    ]
    rate_exprs = (
        F.avg(flag.cast("int"))
        for flag in (F.col("score") >= 0.5, F.size("passages") > 0)
    )
    for n, flagged_rate, passage_rate in (
        trained_model.score(documents(padded_rows))
        .groupBy("doc_id")
        .agg(*rate_exprs)
        .collect()
    ):
        assert (
            flagged_rate >= {10: 0.9, 100: 0.85}[n]
            if n > 0
            else passage_rate <= 0.1 and flagged_rate <= 0.05
        )


def test_vocabulary_over_broadcast_limit_raises_instead_of_truncating(
    frame, documents, monkeypatch
):
    monkeypatch.setattr("facetwise.llm.toxicity.MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="max_examples"):
        train_toxicity_model(
            documents([(1, "one two"), (2, "two")]),
            frame("doc_id long, label int", (1, 0), (2, 1)),
        )


def test_handles_edge_case_rows_and_empty_input(model, odd_docs, documents):
    scored_rows = model.score(odd_docs).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )
    assert model.score(documents([])).count() == 0


def test_model_trained_without_labels_flags_nothing(frame, odd_docs):
    scored_df = train_toxicity_model(odd_docs, frame("doc_id long, label int")).score(
        odd_docs
    )
    assert rows(scored_df.select("score").distinct()) == [(pytest.approx(0.1),)]
