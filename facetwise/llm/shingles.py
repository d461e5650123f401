"""Convert texts to sets of hashed word shingles."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from facetwise.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_words,
    to_python,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_WORD_END = re.compile(rb"[\x20\x09-\x0D]|\Z")


class ShingleSets(NamedTuple):
    """Concatenated sets of sorted, distinct 64-bit shingle hashes, one per text, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def build_shingle_sets(
    texts: pa.Array, width: int, chunk_bytes: int = SLICE_BYTES
) -> ShingleSets:
    """Build each text's set of ``width``-word shingles, lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none. A batch
    with a single text is processed in chunks of about ``chunk_bytes``, which affects only memory usage.
    """
    if len(texts) == 1 and texts.nbytes > chunk_bytes:
        return _build_chunked_shingle_set(texts[0].as_buffer(), width, chunk_bytes)
    word_hashes, word_counts = _hash_words(texts)

    # Zero-pad each text to complete a short text's shingle and keep shingles from crossing into the next text.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = mix_hash64(
        _rolling_hashes(padded_hashes, width)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
    )

    shingle_offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(shingle_offsets[:-1].tolist(), shingle_offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[shingle_offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(
        hashes[is_first_occurrence], segment_sums(is_first_occurrence, shingle_counts)
    )


def compute_set_digests(sets: ShingleSets) -> pa.Array:
    """Return a 128-bit digest of each set's sorted hashes, or null for an empty set."""
    offsets = lengths_to_offsets(sets.sizes).tolist()
    digests = [
        xxhash.xxh3_128_digest(sets.hashes[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.array(digests, pa.binary(), mask=sets.sizes == 0)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each text."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    encoded_words = words.cast(pa.binary()).dictionary_encode()
    distinct_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python(encoded_words.dictionary)), np.uint64
    )
    return distinct_hashes[encoded_words.indices.to_numpy()], word_counts


def _rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``width`` words."""
    window_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * _GOLDEN + word_hashes[shift : shift + len(window_hashes)]
        )
    return window_hashes


def _split_into_chunks(text: pa.Buffer, chunk_bytes: int) -> Iterator[pa.Array]:
    """Split a text at word boundaries into chunks of about ``chunk_bytes``."""
    start, view = 0, memoryview(text)
    while start < len(view):
        stop = _WORD_END.search(view, start + chunk_bytes).end()
        yield pa.array([bytes(view[start:stop])], pa.string())
        start = stop


def _build_chunked_shingle_set(
    text: pa.Buffer, width: int, chunk_bytes: int
) -> ShingleSets:
    """Build one text's shingle set in chunks. Trailing words that do not yet start a shingle carry over to the next chunk."""
    chunk_hashes = [np.empty(0, np.uint64)]
    carryover = np.empty(0, np.uint64)
    for chunk in _split_into_chunks(text, chunk_bytes):
        word_hashes = np.concatenate([carryover, _hash_words(chunk)[0]])
        chunk_hashes.append(mix_hash64(_rolling_hashes(word_hashes, width)))
        carryover = word_hashes[len(chunk_hashes[-1]) :]
    hashes = np.concatenate(chunk_hashes)
    chunk_hashes.clear()
    if len(carryover) and not len(hashes):
        hashes = mix_hash64(
            _rolling_hashes(np.pad(carryover, (0, width - len(carryover))), width)
        )
    hashes.sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    return ShingleSets(
        hashes[is_first_occurrence], np.array([is_first_occurrence.sum()])
    )
