"""SentencePiece encoding and decoding of text columns.

Each text is normalised with the model's rules and split into words at boundary markers. Words missing from
the worker's cache are encoded by the shared-prefix Viterbi search in :mod:`facetwise.llm.piece_lattice`.
Token IDs match those of the ``sentencepiece`` library. No shuffle is required.
"""

from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from facetwise.functions import ColumnOrName, as_column
from facetwise.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    segment_sums,
    iter_slices_by_size,
    to_python,
)
from facetwise.llm.piece_lattice import WORD_BOUNDARY_MARKER, PieceLattice
from facetwise.llm.word_memo import WordCache


class SentencePieceCodec:
    """Builds column expressions that encode and decode text with the SentencePiece model in ``model_file``."""

    def __init__(self, model_file: str | Path) -> None:
        self._coder = cache_per_worker(
            _SentencePieceCoder, Path(model_file).read_bytes()
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token IDs, without BOS/EOS tokens. Null or empty text yields an empty array."""
        get_coder = self._coder
        return map_texts(text, lambda texts: get_coder().encode(texts), "array<int>")

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode an array of token IDs to text. A null array yields an empty string.

        Control tokens are dropped, null and out-of-range IDs decode as unknown, and invalid UTF-8 becomes U+FFFD.
        """
        get_coder = self._coder

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            slices = iter_slices_by_size(4 * id_lists.value_lengths().to_numpy())
            return pa.concat_arrays(
                [get_coder().decode(id_lists[row_slice]) for row_slice in slices]
            )

        ids_or_empty = F.coalesce(
            as_column(token_ids).try_cast("array<int>"), F.array()
        )
        return F.arrow_udf(decode_batch, "string")(ids_or_empty)

    def encode_and_verify(self, text: ColumnOrName) -> Column:
        """Return a struct of ``token_ids`` and ``round_trip``, which is true if decoding reproduces the input.

        The round trip fails if normalisation changes the text or the text contains the word boundary marker.
        """
        get_coder = self._coder

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = get_coder().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(get_coder().decode(ids), texts)],
                ["token_ids", "round_trip"],
            )

        return map_texts(
            text,
            encode_and_verify_batch,
            "struct<token_ids: array<int>, round_trip: boolean>",
        )


class _SentencePieceCoder:
    def __init__(self, serialised_model: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=serialised_model)
        self._memo = WordCache(partial(_encode_words, PieceLattice(model)))

        token_ids = range(model.get_piece_size())
        self._surfaces = pa.array(map(self._surface, token_ids), pa.binary())
        self._is_visible = np.array(
            [not model.is_control(token_id) for token_id in token_ids]
        )
        adds_dummy_prefix = model.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        self._added_spaces = np.array(
            [
                adds_dummy_prefix
                and model.id_to_piece(i).startswith(WORD_BOUNDARY_MARKER)
                for i in token_ids
            ],
            int,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised_texts = [
            self._model.normalize(text).encode() for text in to_python(texts)
        ]
        return self._memo.concatenated(*_split_normalised_words(normalised_texts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        is_visible = self._is_visible[ids]
        ids = ids[is_visible]
        lengths = segment_sums(is_visible, id_lists.value_lengths().to_numpy())
        raw_texts = pc.binary_join(
            to_list_array(self._surfaces.take(ids), lengths), b""
        )
        prefix_lengths = self._added_spaces[
            np.append(ids, 0)[lengths_to_offsets(lengths)[:-1]]
        ]
        texts = [
            raw[prefix_length:].decode(errors="replace")
            for raw, prefix_length in zip(to_python(raw_texts), prefix_lengths.tolist())
        ]
        return pa.array(texts, pa.string())

    def _surface(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return (
            self._model.decode([token_id])
            if self._model.is_unknown(token_id)
            else piece.replace(WORD_BOUNDARY_MARKER, " ")
        ).encode()


def _encode_words(lattice: PieceLattice, words: pa.Array) -> pa.ListArray:
    encoded = lattice.encode(to_python(words))
    return to_list_array(
        np.fromiter(chain.from_iterable(encoded), np.int32),
        np.fromiter(map(len, encoded), np.int32),
    )


def _split_normalised_words(
    normalised_texts: list[bytes],
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no piece can cross: before each run of boundary markers and around each newline.

    Returns a flat array of all words and the word count of each text.
    """
    marker = WORD_BOUNDARY_MARKER.encode()
    text_starts = lengths_to_offsets(np.fromiter(map(len, normalised_texts), np.int64))
    data = np.frombuffer(b"".join([*normalised_texts, bytes(len(marker))]), np.uint8)
    num_positions = text_starts[-1] + 1

    is_marker = np.logical_and.reduce(
        [
            data[shift : shift + num_positions] == byte
            for shift, byte in enumerate(marker)
        ]
    )
    is_newline = data[:num_positions] == ord("\n")
    is_boundary = is_marker.copy()
    is_boundary[len(marker) :] &= ~is_marker[: -len(marker)]
    is_boundary |= is_newline | np.roll(is_newline, 1)
    is_boundary[text_starts] = True

    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.diff(np.searchsorted(word_offsets, text_starts))
