"""Tests for WordPiece token counts against greedy longest-match tokenization."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from facetwise.llm.jobs import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from facetwise.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm.texts import EDGE_CASE_ROWS

PIECES = st.tuples(
    st.sampled_from(["", "##", "##"]), st.text("abc", min_size=1, max_size=4)
).map("".join)


def greedy_token_count(word, vocabulary, prefix=""):
    for end in range(len(word), 0, -1):
        if prefix + word[:end] in vocabulary:
            suffix_count = (
                greedy_token_count(word[end:], vocabulary, "##") if word[end:] else 0
            )
            return None if suffix_count is None else suffix_count + 1
    return None


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(PIECES, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=5),
    st.booleans(),
)
def test_automaton_counts_match_greedy_tokenization(vocabulary, words, include_letters):
    vocabulary = vocabulary | ({"a", "b", "##a", "##b"} if include_letters else set())
    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count(word) for word in words] == [
        greedy_token_count(word, vocabulary) for word in words
    ]


def test_counts_match_wordpiece_tokenizer(documents):
    vocabulary = read_vocabulary(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(
            piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10_000
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    results = (
        documents(EDGE_CASE_ROWS)
        .select("text", count_tokens("text", vocabulary))
        .collect()
    )
    assert len(results) == len(EDGE_CASE_ROWS)
    for text, counts in results:
        encoding = tokenizer.encode(text or "")
        assert tuple(counts) == (
            len(set(encoding.word_ids)),
            len(encoding.ids),
            encoding.ids.count(0),
        )
    assert documents([]).select(count_tokens("text", vocabulary)).collect() == []


def test_reads_vocabulary_file_with_one_piece_per_line(documents, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n##ne\n!\n")
    counts_col = count_tokens("text", read_vocabulary(tmp_path / "vocab.txt"))
    assert tuple(documents([(1, "undone! undue")]).select(counts_col).first()[0]) == (
        3,
        5,
        1,
    )
