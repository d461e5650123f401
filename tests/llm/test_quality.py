"""Test the compression-based quality classifier on synthetic high- and low-quality text."""

import random
from itertools import pairwise

import numpy as np
import pytest
import zstandard

from facetwise.llm.quality import train_quality_model
from facetwise.llm.training import Logistic, sample_labelled_examples, sigmoid
from tests.comparing import rows
from tests.llm.texts import EDGE_CASE_ROWS, random_words

VOCABULARY = random_words(random.Random(11), 300)
LABEL_SCHEMA = "doc_id long, label int"


def made_up(rng, is_good, length=None):
    words = rng.choices(VOCABULARY, k=length or rng.randint(30, 400))
    return " ".join(
        words
        if is_good
        else [word + rng.choice(["###", " |", "$$$"]) for word in words]
    )


@pytest.fixture(scope="module")
def model(frame, documents):
    rng = random.Random(12)
    labels = [(n, int(n % 5 > 0)) for n in range(100, 600)]
    docs = documents(
        [(n, made_up(rng, is_good)) for n, is_good in labels] + EDGE_CASE_ROWS
    )
    return train_quality_model(
        docs, frame(LABEL_SCHEMA, *labels, (1, 0), (2, 0), (4, None), (None, 1))
    )


def test_classifies_unseen_documents_of_any_length(model, documents):
    rng = random.Random(13)
    records = [(n, made_up(rng, n % 2, 50_000 if n < 2 else None)) for n in range(200)]
    scores = rows(documents(records).select("doc_id", model.score("text")))
    assert [score >= 0.7 for _, score in scores] == [n % 2 == 1 for n in range(200)]


def test_edge_case_scores_are_probabilities_and_blank_texts_score_zero(
    model, odd_docs, documents
):
    scores = rows(odd_docs.select("doc_id", model.score("text")))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [0, 0, 0]
    assert documents([]).select(model.score("text")).collect() == []


@pytest.mark.parametrize("labels", [[], [(4, 1), (8, 1), (9, 1)]])
def test_only_blank_texts_are_rejected_without_negative_examples(
    frame, odd_docs, labels
):
    score = train_quality_model(odd_docs, frame(LABEL_SCHEMA, *labels)).score("text")
    assert rows(odd_docs.filter(score < 0.7), "doc_id") == [(1,), (2,), (3,)]


def test_sampled_examples_are_bounded_unambiguous_and_deduplicated(frame, odd_docs):
    labels = frame(
        LABEL_SCHEMA,
        (1, 0),
        (2, 0),
        (4, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (8, 1),
        (8, 1),
        (9, 2),
        (77, 1),
        (None, 1),
    )
    assert rows(sample_labelled_examples(odd_docs, labels, 100), "doc_id", "label") == [
        (1, 0),
        (4, 1),
        (8, 1),
    ]
    assert sample_labelled_examples(odd_docs, labels, 2).count() <= 2


def test_sampling_keeps_texts_with_shared_footer_but_drops_near_duplicates(
    frame, documents
):
    rng = random.Random(14)
    footer = random_words(rng, 100)
    duplicated_words = random_words(rng, 2000)
    records = [(n, " ".join(random_words(rng, 100) + footer)) for n in range(1000)]
    records += [
        (n, " ".join(duplicated_words + ["last"] * (n % 2))) for n in range(1000, 1300)
    ]
    examples = sample_labelled_examples(
        documents(records), frame(LABEL_SCHEMA, *((n, 1) for n, _ in records)), 2000
    )
    assert rows(examples, "doc_id") == [(n,) for n in range(1001)]


def test_compression_dictionaries_cover_entire_long_text(frame, documents):
    rng = random.Random(15)
    text = made_up(rng, True, 3000)
    trained_model = train_quality_model(
        documents([(1, text)]), frame(LABEL_SCHEMA, (1, 1))
    )
    assert (
        b"".join(pair.good for pair in trained_model.pairs).replace(b"\n", b"")
        == text.encode()
    )


def test_score_matches_reference_implementation(model, documents):
    def reference_score(text):
        num_chunks = -(-len(text) // 2048)
        boundaries = [len(text) * i // num_chunks for i in range(num_chunks + 1)]

        def compressed_size(dictionary):
            zstd_dict = (
                zstandard.ZstdCompressionDict(dictionary) if dictionary else None
            )
            compressor = zstandard.ZstdCompressor(
                level=3, dict_data=zstd_dict, write_dict_id=False
            )
            return sum(
                len(compressor.compress(text[start:stop]))
                for start, stop in pairwise(boundaries)
            )

        difference = np.mean(
            [compressed_size(bad) - compressed_size(good) for bad, good in model.pairs]
        ) / compressed_size(None)
        features = [
            difference,
            np.log(compressed_size(None) / (len(text) + 20)),
            np.log(min(len(text) + 20, 2048)),
        ]
        return 1 / (
            1
            + np.exp(
                -model.calibration.intercept - model.calibration.weights @ features
            )
        )

    rng = random.Random(16)
    texts = [
        f"{made_up(rng, True, length)} é {made_up(rng, False, 1 + length // 3)}"
        for length in (1, 9, 80, 1500)
    ]
    scores = rows(
        documents(list(enumerate(texts))).select("doc_id", model.score("text"))
    )
    assert [score for _, score in scores] == pytest.approx(
        [reference_score(text.encode()) for text in texts]
    )


def test_calibration_recovers_known_coefficients():
    rng = np.random.default_rng(1)
    features = rng.normal(5, 2, (20_000, 1))
    fitted = Logistic.fit(
        features, rng.random(20_000) < sigmoid(1.5 * features[:, 0] - 8), prior=0.5
    )
    assert (fitted.intercept, fitted.weights[0]) == pytest.approx((-8, 1.5), rel=0.05)
