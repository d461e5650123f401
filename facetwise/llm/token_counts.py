"""Count greedy WordPiece tokens with a linear-time longest-match automaton (Song et al., EMNLP 2021).

Greedy matching normally backtracks and rescans the text after each piece. Here the vocabulary is a trie in
which every node has a failure link: the node to resume from when the next character does not match, and the
number of pieces completed by then. Each character is read once, and pieces are never materialised.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from facetwise.functions import ColumnOrName
from facetwise.llm.batches import (
    map_texts,
    cache_per_worker,
    segment_sums,
    split_words,
    to_python,
)
from facetwise.llm.piece_lattice import WORD_BOUNDARY_MARKER, get_text_piece_ids
from facetwise.llm.word_memo import WordCache

CONTINUATION_PREFIX = "##"

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
_COUNT_FIELDS = ["n_words", "n_tokens", "n_unknown"]
# By WordPiece convention, all ASCII symbols count as punctuation, and each punctuation mark is a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[{_PUNCTUATION}]|[^{_PUNCTUATION}\p{{White_Space}}]+")


class LongestMatchAutomaton:
    """Counts the WordPiece tokens in a word. Continuation pieces in ``vocabulary`` start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure, self._popped = [_NOWHERE] * len(self._children), [0] * len(
            self._children
        )

        bfs_queue = deque([_WORD_START, _INSIDE_WORD])
        while bfs_queue:
            parent = bfs_queue.popleft()
            for char, node in self._children[parent].items():
                bfs_queue.append(node)
                failure_link = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._fail_over(parent, char)
                )
                self._failure[node], self._popped[node] = failure_link

    def count(self, word: str) -> int | None:
        """Return the number of pieces that greedy matching splits ``word`` into, or None if matching fails."""
        node, n_pieces = _WORD_START, 0
        for char in word:
            next_node = self._children[node].get(char)
            if next_node is None:
                next_node, n_popped = self._fail_over(node, char)
                if next_node == _NOWHERE:
                    return None
                n_pieces += n_popped
            node = next_node
        while node not in (_INSIDE_WORD, _NOWHERE):
            node, n_pieces = self._failure[node], n_pieces + self._popped[node]
        return n_pieces if node == _INSIDE_WORD else None

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for char in piece[len(CONTINUATION_PREFIX) :] if is_continuation else piece:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fail_over(self, node: int, char: str) -> tuple[int, int]:
        """Follow failure links until ``char`` matches, and return the next node and the number of pieces popped."""
        n_popped = 0
        while True:
            node, n_popped = self._failure[node], n_popped + self._popped[node]
            if node == _NOWHERE:
                return _NOWHERE, 0
            if char in self._children[node]:
                return self._children[node][char], n_popped


def count_tokens(text: ColumnOrName, vocabulary: Iterable[str]) -> Column:
    """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown``; all are 0 for a null or empty text.

    A word that cannot be tokenized counts as one unknown token, whatever its length. Matching is case-sensitive.
    """
    get_cache = cache_per_worker(_build_token_count_cache, list(vocabulary))

    def count_batch(texts: pa.Array) -> pa.Array:
        raw_words, words_per_text = split_words(texts)
        counts = get_cache().look_up(raw_words).flatten()
        return pa.StructArray.from_arrays(
            [segment_sums(field.to_numpy(), words_per_text) for field in counts],
            _COUNT_FIELDS,
        )

    return map_texts(
        text, count_batch, "struct<n_words: long, n_tokens: long, n_unknown: long>"
    )


def read_vocabulary(path: str | Path) -> list[str]:
    """Read a WordPiece vocabulary from a text file with one piece per line, or from a SentencePiece ``.model``.

    SentencePiece marks word-initial pieces. Its single-character pieces are also allowed to start a word.
    """
    if Path(path).suffix != ".model":
        return Path(path).read_text(encoding="utf-8").split()
    pieces = get_text_piece_ids(SentencePieceProcessor(model_file=str(path)))
    initial_pieces = {
        piece.removeprefix(WORD_BOUNDARY_MARKER)
        for piece in pieces
        if piece.startswith(WORD_BOUNDARY_MARKER) or len(piece) == 1
    }
    continuation_pieces = {CONTINUATION_PREFIX + piece for piece in pieces}
    return sorted(
        piece
        for piece in initial_pieces | continuation_pieces
        if piece and WORD_BOUNDARY_MARKER not in piece
    )


def _build_token_count_cache(vocabulary: list[str]) -> WordCache:
    automaton = LongestMatchAutomaton(vocabulary)

    def count_word(raw_word: str) -> tuple[int, int, int]:
        piece_counts = list(
            map(
                automaton.count,
                (raw_word,) if raw_word.isalnum() else _WORD.findall(raw_word),
            )
        )
        n_unknown = piece_counts.count(None)
        return len(piece_counts), sum(filter(None, piece_counts)) + n_unknown, n_unknown

    def count_batch(raw_words: pa.Array) -> pa.Array:
        counts = np.fromiter(
            map(count_word, to_python(raw_words)),
            np.dtype((np.int32, len(_COUNT_FIELDS))),
        )
        return pa.StructArray.from_arrays(list(counts.T), _COUNT_FIELDS)

    return WordCache(count_batch)
