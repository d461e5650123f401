"""Tests for the token store: exact token ids, global stream ordering and ORC predicate pushdown."""

import random

import pyarrow as pa
import pyarrow.orc as orc
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from facetwise.llm.jobs import WORD_TOKENIZER_FILE, get_tokenizer_path
from facetwise.llm.token_store import read_token_store, write_token_store
from facetwise.llm.word_encoding import build_encoder
from facetwise.session import configured
from tests.comparing import sort_values, get_physical_plan, rows
from tests.llm.texts import EDGE_CASE_ROWS


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_ids_match_reference_tokenizer_and_form_ordered_stream(
    spark, odd_docs, tmp_path, name
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(odd_docs, str(tmp_path), get_tokenizer_path(name), end_id=1)
    stored_rows = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_values(
        (row.doc_id, row.token_ids) for row in stored_rows
    ) == sort_values(expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None
    ) + [None, None]

    files = sorted((tmp_path / "documents").glob("*.orc"))
    stream = [
        token_id
        for file in files
        for ids in orc.read_table(file)["token_ids"].to_pylist()
        for token_id in ids
    ]
    assert len(files) > 1 and len(stream) == sum(row.n_tokens for row in stored_rows)
    assert all(
        stream[row.start : row.start + row.n_tokens] == row.token_ids
        for row in stored_rows
    )


def test_encoder_fast_paths_match_reference_on_edge_case_text():
    rng = random.Random(14)
    path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    fragments = [
        *"    .,;:!?'\n\xa0\x85\x1c7aJİΣ\u030c\u0301",
        "'s",
        "word",
        "<|endoftext|>",
        "</w>",
        "\u1100\u1161",
    ]
    non_ascii_chars = [
        chr(code_point)
        for code_point in range(0x80, 0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(
            rng.choice(fragments if rng.random() < 0.9 else non_ascii_chars)
            for _ in range(30)
        )
        for _ in range(4000)
    ]
    encode = build_encoder(path.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    actual = [
        ids
        for start in range(0, 4000, 20)
        for ids in encode(pa.array(texts[start : start + 20])).to_pylist()
    ]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_orc_stripes_indexes_and_bloom_filters_enable_pruning(spark, tmp_path):
    docs_df = spark.range(12_000).selectExpr(
        "id * 2 AS doc_id", "concat('text ', id) AS text"
    )
    write_token_store(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        1,
        {"orc.stripe.row.count": "4000"},
    )
    files = [orc.ORCFile(path) for path in (tmp_path / "documents").glob("*.orc")]
    assert sum(file.nstripes for file in files) >= 3
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1000, "0.12")
    }

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "documents")).filter(
            f"doc_id = {doc_id}"
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The odd id is absent but within a row group's min/max range, so only the Bloom filter can prune it.
    assert (count_scanned_rows(5000), count_scanned_rows(5001)) == (1000, 0)
    filtered_df = read_token_store(spark, str(tmp_path)).filter("doc_id = 5000")
    assert rows(filtered_df, "doc_id") == [
        (5000,)
    ] and "EqualTo(doc_id,5000)" in get_physical_plan(filtered_df)


def test_empty_store_is_readable_and_overwrite_is_rejected(spark, documents, tmp_path):
    write_token_store(
        documents([]), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER_FILE), 1
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            documents([]), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER_FILE), 1
        )
