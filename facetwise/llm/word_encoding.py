"""Batch text encoding with the ``tokenizers`` library, whose cost is mostly per-call and per-word overhead."""

import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from facetwise.llm.batches import to_list_array, split_words, to_python
from facetwise.llm.word_memo import WordCache

Encoder = Callable[[pa.Array], pa.ListArray]

_ENCODE_BATCH_SIZE = 256
_TRAILING_PUNCTUATION = ".,;:!?"
# Only split off punctuation after these letters. Others may normalise to a trailing accent that merges with it.
_PLAIN_LETTERS = "A-Za-zß-öø-ÿ"


def build_encoder(definition: str) -> Encoder:
    """Build a function that encodes texts to token ids, without special tokens, from a JSON tokenizer ``definition``.

    Probe strings determine which optimisations are safe. If the tokenizer discards whitespace, each distinct
    word is encoded once and cached. If it also has an end-of-word suffix and splits off trailing punctuation,
    bare words are concatenated and encoded in batches.
    """
    # Each task has one core, so the library's own threads would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    base_encoder = partial(_encode_individually, tokenizer)

    def has_same_encoding(text: str, parts: list[str]) -> bool:
        return (
            base_encoder(pa.array([text])).flatten()
            == base_encoder(pa.array(parts)).flatten()
        )

    whitespace_probe = " It's 2  words,\tor\r\n\v\fmore. "
    if not has_same_encoding(whitespace_probe, whitespace_probe.split()):
        return base_encoder
    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    splits_punctuation = all(
        has_same_encoding(word + mark, [word, mark])
        for word in ("word", "café")
        for mark in _TRAILING_PUNCTUATION
    )
    cache = WordCache(
        _make_bare_word_encoder(tokenizer)
        if end_of_word_suffix and splits_punctuation
        else base_encoder
    )
    return lambda texts: cache.concatenated(*split_words(texts))


def _encode_individually(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids, lengths = [], []
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = to_python(texts[start : start + _ENCODE_BATCH_SIZE])
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids += encoding.ids
            lengths.append(len(encoding))
    return to_list_array(np.array(ids, np.int32), np.array(lengths))


def _make_bare_word_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that splits off trailing punctuation, so that "end" and "end." share a cache entry."""
    suffix = tokenizer.model.end_of_word_suffix
    word_end_ids = [
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token.endswith(suffix)
    ]

    def encode_concatenated(words: pa.Array) -> pa.ListArray:
        batch_offsets = pa.array(
            [*range(0, len(words), _ENCODE_BATCH_SIZE), len(words)], pa.int32()
        )
        ids = _encode_individually(
            tokenizer,
            pc.binary_join(pa.ListArray.from_arrays(batch_offsets, words), " "),
        ).flatten()
        end_offsets = np.flatnonzero(np.isin(ids.to_numpy(), word_end_ids)) + 1
        # Every word has at least one end-of-word token. These only mark word boundaries if each word has exactly one.
        return (
            to_list_array(ids, np.diff(end_offsets, prepend=0))
            if len(end_offsets) == len(words)
            else _encode_individually(tokenizer, words)
        )

    def encode_parts(parts: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)
        encoded = pa.concat_arrays(
            [
                _encode_individually(tokenizer, parts.filter(~is_alpha)),
                encode_concatenated(parts.filter(is_alpha)),
            ]
        )
        return encoded.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    cache = WordCache(encode_parts)

    def encode_words(words: pa.Array) -> pa.ListArray:
        spaced_words = pc.replace_substring_regex(
            words, f"([{_PLAIN_LETTERS}])([{_TRAILING_PUNCTUATION}])$", r"\1 \2"
        )
        return cache.concatenated(*split_words(spaced_words))

    return encode_words
