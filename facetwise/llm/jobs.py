"""Jobs that run the corpus operators with production parameters on a directory of tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``benchmark`` (``item_id``, ``text``),
``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``).
Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.llm.batches import lengths_to_offsets
from facetwise.llm.collocations import find_collocations
from facetwise.llm.decontamination import find_contamination
from facetwise.llm.embedding_dedup import find_near_duplicate_vectors
from facetwise.llm.exact_dedup import find_exact_duplicates
from facetwise.llm.jaccard_join import find_near_duplicates
from facetwise.llm.language_id import train_language_profiles
from facetwise.llm.pii import train_pii_model
from facetwise.llm.pii_examples import generate_synthetic_examples
from facetwise.llm.quality import train_quality_model
from facetwise.llm.sentence_pieces import SentencePieceCodec
from facetwise.llm.spelling import count_words, group_spellings, extract_words
from facetwise.llm.token_counts import count_tokens, read_vocabulary
from facetwise.llm.token_store import read_token_store, write_token_store
from facetwise.llm.toxicity import train_toxicity_model
from facetwise.sources.tables import read_table, read_tables
from facetwise.sources.workspace import new_scratch_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
# The fold held out from each model's training data for evaluation, as (fold, number of folds).
LANGUAGE_HOLD_OUT = TOXICITY_HOLD_OUT = (0, 5)
QUALITY_HOLD_OUT = (2, 4)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the local path of a tokenizer file on the machine that submits the job."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items, based on 10-gram overlap."""
    return find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as ORC, then read them back and return each document's offset, length and checksum."""
    path = output or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_store(
        docs, path, get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    checksum = F.arrow_udf(_compute_checksums, "long")("token_ids").alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(*LANGUAGE_HOLD_OUT)
    prediction = train_language_profiles(docs.filter(~is_held_out)).identify("text")
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.margin",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and count its significant toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(*TOXICITY_HOLD_OUT)
    model = train_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", is_held_out)
    )
    n_passages = F.size("passages").cast("long").alias("n_passages")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
        n_passages,
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, greedily matched word pieces and out-of-vocabulary words."""
    counts = count_tokens(
        "text",
        read_vocabulary(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)),
    )
    doc_counts = read_table(spark, data_dir, "documents").select(
        "doc_id", counts.alias("counts")
    )
    return doc_counts.select("doc_id", "counts.*")


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether the token ids decode to the original text."""
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of those flagged ``certain``."""
    docs = read_table(spark, data_dir, "documents")
    model = train_pii_model(generate_synthetic_examples(docs))
    certain_spans = F.filter("found", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select("doc_id", model.find("text").alias("found")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by how well it compresses against high- and low-quality reference text."""
    is_held_out = _is_held_out(*QUALITY_HOLD_OUT).alias("held_out")
    score = quality_score(spark, data_dir).alias("score")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out, score)
        .select("*", _predicted_label(QUALITY_THRESHOLD))
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word of at least six letters to a much more frequent spelling at edit distance 1."""
    return group_spellings(
        count_words(extract_words(read_table(spark, data_dir, "documents")))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def leading_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 bigram and trigram collocations per language."""
    return find_collocations(read_table(spark, data_dir, "documents"))


JOBS = (
    exact_duplicates,
    benchmark_contamination,
    stored_token_ids,
    near_duplicates,
    document_languages,
    toxicity_scores,
    word_piece_counts,
    sentence_piece_ids,
    personal_data_spans,
    quality_scores,
    spelling_variants,
    near_duplicate_embeddings,
    leading_collocations,
)


def quality_score(spark: SparkSession, data_dir: str) -> Column:
    """Fit a quality model on the training split in ``data_dir`` and return an expression that scores any ``text`` column."""
    labels = _read_training_labels(
        spark, data_dir, "quality", _is_held_out(*QUALITY_HOLD_OUT)
    )
    return train_quality_model(read_table(spark, data_dir, "documents"), labels).score(
        "text"
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each row with SentencePiece, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``."""
    encoded = SentencePieceCodec(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    ).encode_and_verify("text")
    n_tokens = F.size("coded.token_ids").cast("long").alias("n_tokens")
    return docs.select("doc_id", encoded.alias("coded")).select(
        "doc_id", n_tokens, "coded.*"
    )


def _is_held_out(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of a document's id assigns it to ``fold``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def _compute_checksums(token_ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of token ids, encoded as little-endian unsigned 32-bit integers."""
    flat_ids = token_ids.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(flat_ids[start:stop]) for start, stop in zip(offsets, offsets[1:])],
        pa.int64(),
    )
