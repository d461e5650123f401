"""Tests for SentencePiece encoding and decoding against the reference library."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from facetwise.llm.jobs import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from facetwise.llm.piece_lattice import WORD_BOUNDARY_MARKER, PieceLattice
from facetwise.llm.sentence_pieces import SentencePieceCodec
from tests.llm.texts import EDGE_CASE_ROWS

NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


def build_unigram_model(pieces):
    """Serialize a unigram model protobuf from (text, score, type) tuples."""

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    entries = [("<unk>", 0.0, UNKNOWN), *pieces]
    return b"".join(
        encode_field(
            0x0A,
            encode_field(0x0A, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in entries
    )


def assert_codec_equals_library(docs_df, model_file):
    reference = SentencePieceProcessor(model_file=str(model_file))
    codec = SentencePieceCodec(model_file)
    encoded_df = docs_df.select(
        "text", codec.encode("text").alias("ids"), codec.encode_and_verify("text")
    )
    results = encoded_df.select("*", codec.decode("ids")).collect()
    assert len(results) == docs_df.count()
    for text, ids, verified, decoded in results:
        assert ids == reference.encode(text or "")
        assert decoded == reference.decode(ids)
        assert tuple(verified) == (ids, decoded == (text or ""))


def test_bpe_encode_and_decode_match_reference(documents):
    rng = random.Random(8)
    reference = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    pieces = [
        reference.id_to_piece(n).replace(WORD_BOUNDARY_MARKER, " ")
        for n in range(reference.get_piece_size())
    ]
    texts = ["".join(rng.choices(pieces, k=60)) for _ in range(300)]
    texts += [
        "".join(
            rng.choice("  ==--**..\n\r\tab") * rng.randint(1, 20) for _ in range(12)
        )
        for _ in range(300)
    ]
    assert_codec_equals_library(
        documents(EDGE_CASE_ROWS + list(enumerate(texts))),
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    )
    assert_codec_equals_library(
        documents([]), get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def test_unigram_ids_match_reference(documents, tmp_path):
    rng = random.Random(9)
    # No piece repeats a letter, which avoids score ties between lattice paths made of the same pieces.
    random_pieces = {
        rng.choice(["", WORD_BOUNDARY_MARKER])
        + "".join(rng.sample("abcdefg", rng.randint(1, 4)))
        for _ in range(300)
    }
    pieces = [
        (piece, -rng.uniform(2, 12), NORMAL)
        for piece in sorted(random_pieces | {WORD_BOUNDARY_MARKER, *"abcdefg"})
    ]
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(pieces))
    texts = [
        " ".join("".join(rng.sample("abcdefgXY", rng.randint(1, 9))) for _ in range(8))
        for _ in range(300)
    ]
    assert_codec_equals_library(
        documents(list(enumerate(texts))), tmp_path / "unigram.model"
    )


def test_decode_handles_null_special_and_invalid_ids(frame):
    ids_df = frame(
        "ids array<int>",
        (None,),
        ([],),
        ([1, 264, 2],),
        ([264, None, 99_999],),
        ([264, 3 + 0xE2],),
    )
    decoded = ids_df.select(
        SentencePieceCodec(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).decode("ids")
    ).collect()
    assert [text for text, in decoded] == ["", "", "a", "a ⁇  ⁇ ", "a\ufffd"]


@pytest.mark.parametrize(
    "piece", [(f"a{WORD_BOUNDARY_MARKER}b", -1.0, NORMAL), ("<sep>", 0.0, USER_DEFINED)]
)
def test_rejects_models_incompatible_with_per_word_encoding(piece):
    with pytest.raises(ValueError, match="The model has"):
        PieceLattice(
            SentencePieceProcessor(
                model_proto=build_unigram_model([("a", -1.0, NORMAL), piece])
            )
        )
