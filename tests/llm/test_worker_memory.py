"""Tests for memory leaks. Python workers are reused across jobs, so each job's caches must be freed when it ends."""

import gc

import pyarrow as pa

from facetwise.llm.jobs import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from facetwise.llm.piece_lattice import PieceLattice
from facetwise.llm.sentence_pieces import _SentencePieceCoder
from facetwise.llm.word_memo import WordCache


def count_live_caches():
    return sum(type(obj) in (PieceLattice, WordCache) for obj in gc.get_objects())


def test_deleting_coder_frees_caches_without_garbage_collection():
    gc.disable()
    try:
        initial_count = count_live_caches()
        coder = _SentencePieceCoder(
            get_tokenizer_path(SENTENCEPIECE_MODEL_FILE).read_bytes()
        )
        texts = pa.array(["Some words to remember"])
        assert coder.decode(coder.encode(texts)) == texts
        assert count_live_caches() == initial_count + 2
        del coder
        assert count_live_caches() == initial_count
    finally:
        gc.enable()
