"""Executor-side steps of phrase counting: extract suffixes from texts and build a truncated suffix tree."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from facetwise.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    iter_text_slices,
    to_python,
)
from facetwise.llm.shingles import mix_hash64

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
# Sentinel that replaces every delimiter and pads short suffixes. It cannot collide with a word.
END = b"."

_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + END * len(PHRASE_DELIMITERS),
)


class Suffixes(NamedTuple):
    """Suffixes truncated to a fixed length, each stored as a row of ``vocabulary`` indices with a count."""

    vocabulary: pa.Array
    paths: np.ndarray
    counts: np.ndarray

    def packed(self, lengths: np.ndarray) -> pa.Array:
        """Serialise each group of consecutive suffixes as one string, which is far cheaper to shuffle than rows."""
        return pc.binary_join(
            to_list_array(
                self.vocabulary.take(self.paths.ravel()), lengths * self.paths.shape[1]
            ),
            b" ",
        )

    @classmethod
    def unpacked(cls, texts: pa.Array, counts: np.ndarray) -> "Suffixes":
        words = pc.split_pattern(texts, b" ").flatten().dictionary_encode()
        return cls(
            words.dictionary, words.indices.to_numpy().reshape(len(counts), -1), counts
        )


def iter_suffixes(
    texts: pa.Array, depth: int, sample_interval: int = 1
) -> Iterator[Suffixes]:
    """Yield the ``depth``-word suffix at every word position, or at a random 1 in ``sample_interval`` of them.

    Texts may be of any length: they are processed in bounded chunks whose trailing words carry over to the next.
    """
    carryover = pa.array([], pa.binary())
    for chunk in _iter_text_chunks(texts, depth):
        spaced_chunk = chunk.replace(END, b" " + END + b" ")
        tokens = pc.split_pattern(pa.array([spaced_chunk], pa.binary()), b" ").flatten()
        words = pa.concat_arrays([carryover, tokens.filter(pc.not_equal(tokens, b""))])
        n_complete = max(len(words) - depth + 1, 0)
        carryover = words[n_complete:]
        is_end = pc.equal(words, END).to_numpy(zero_copy_only=False)

        starts = np.flatnonzero(~is_end[:n_complete])
        if sample_interval > 1:
            starts = starts[
                np.random.default_rng(xxhash.xxh3_64_intdigest(chunk)).random(
                    len(starts)
                )
                * sample_interval
                < 1
            ]
        positions = [starts]
        for _ in range(depth - 1):
            positions.append(positions[-1] + ~is_end[positions[-1]])
        if len(starts):
            encoded = words.dictionary_encode()
            paths = encoded.indices.to_numpy()[np.stack(positions, axis=1)]
            yield Suffixes(encoded.dictionary, paths, np.ones(len(starts), np.int64))


def _iter_text_chunks(texts: pa.Array, depth: int) -> Iterator[bytes]:
    """Yield the lower-cased texts in chunks split at word boundaries, padded with ``END`` to complete every suffix."""
    for rows in iter_text_slices(texts):
        stream = (
            END.join(to_python(texts[rows].cast(pa.binary()))) + END * depth
        ).translate(_NORMALISATION_TABLE)
        start = 0
        while len(stream) - start > 2 * SLICE_BYTES:
            next_delimiter = stream.index(END, start + SLICE_BYTES)
            next_space = stream.find(b" ", start + SLICE_BYTES, next_delimiter)
            stop = next_delimiter if next_space < 0 else next_space
            yield stream[start:stop]
            start = stop
        yield stream[start:]


class TreeLevel(NamedTuple):
    """The nodes at one depth, each with the index of its ``parent`` and of a ``suffix`` that passes through it."""

    parent: np.ndarray
    suffix: np.ndarray
    # Depends only on the root and the prefix, so it is stable across trees.
    hash: np.ndarray


class SuffixTree:
    """A trie of truncated suffixes. Each node is a phrase whose count is the sum of its leaves' counts."""

    def __init__(self, root: str, suffixes: Suffixes) -> None:
        self._suffixes, self.levels = suffixes, []
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python(suffixes.vocabulary)), np.uint64
        )
        nodes = np.zeros(len(suffixes.paths), np.int64)
        hashes = np.array([xxhash.xxh3_64_intdigest(root)], np.uint64)
        for word_ids in suffixes.paths.T:
            encoded = pa.array(nodes << 32 | word_ids).dictionary_encode()
            nodes = encoded.indices.to_numpy().astype(np.int64)
            edges = encoded.dictionary.to_numpy()
            suffix_by_node = np.empty(len(edges), np.int64)
            suffix_by_node[nodes] = np.arange(len(nodes))
            hashes = mix_hash64(
                hashes[edges >> 32] + word_hashes[word_ids[suffix_by_node]]
            )
            self.levels.append(
                TreeLevel(edges >> 32, suffix_by_node, hashes.view(np.int64))
            )
        self._leaf_counts = _sum_by_group(nodes, suffixes.counts)

    def leaves(self, order: np.ndarray) -> Suffixes:
        """Return the distinct suffixes, ordered by the leaf indices in ``order``."""
        paths = self._suffixes.paths[self.levels[-1].suffix[order]]
        return Suffixes(self._suffixes.vocabulary, paths, self._leaf_counts[order])

    def totals(self) -> list[np.ndarray]:
        """Return the node counts for each level, from the root down to the leaves."""
        totals = [self._leaf_counts]
        for level in reversed(self.levels):
            totals.insert(0, _sum_by_group(level.parent, totals[0]))
        return totals

    def phrases(self, length: int, nodes: np.ndarray) -> pa.Array:
        """Return the space-joined phrases of ``nodes`` at depth ``length``; null where a delimiter cuts one short."""
        paths = self._suffixes.paths[self.levels[length - 1].suffix[nodes], :length]
        words = [self._suffixes.vocabulary.take(column) for column in paths.T]
        return pc.if_else(
            pc.equal(words[-1], END), None, pc.binary_join_element_wise(*words, b" ")
        ).cast(pa.string())


def _sum_by_group(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.zeros(group_ids.max() + 1, np.int64)
    np.add.at(sums, group_ids, counts.astype(np.int64))
    return sums
