"""Store token ids as ORC files that a training job can read in parallel or by document id.

A store has two tables. ``documents`` holds one row of token ids per document, sorted by ``doc_id`` within and
across its files (shards). ORC packs the ids with integer run-length encoding into independently readable
stripes, and keeps a row index and a Bloom filter on ``doc_id``, so a filter on that column skips most
stripes and row groups. ``shards`` holds each file's starting offset in the global token stream. It is written
last, so its presence marks the store as complete.
"""

from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetwise.llm.batches import (
    to_list_array,
    to_valid_utf8,
    lengths_to_offsets,
    cache_per_worker,
    iter_text_slices,
)
from facetwise.llm.word_encoding import build_encoder
from facetwise.operators.joins import broadcast_or_salted_join
from facetwise.session import configured
from facetwise.sources.files import escaped

ORC_OPTIONS = {
    "compression": "zstd",
    # Version 0.12 uses integer run-length encoding v2, which adds bit packing.
    "orc.write.format": "0.12",
    "orc.stripe.size": str(32 << 20),
    "orc.rows.between.memory.checks": "128",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, base long"
# Use large slices: each one costs a pass over the word cache, and encoding needs little other memory.
_SLICE_BYTES = 4 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    options: Mapping[str, str] | None = None,
) -> None:
    """Encode each text without special tokens, append ``end_id`` and write a store to the new directory ``path``.

    A null or empty text is encoded as just ``end_id``. Null document ids sort last, and rows with duplicate
    ids are all written, ordered by a hash of their text. ``options`` override ``ORC_OPTIONS``.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        build_encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
                encoded = get_encoder()(batch["text"][rows])
                lengths = encoded.value_lengths().to_numpy().astype(np.int64)
                token_ids = np.insert(
                    encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "shard": np.full(len(lengths), shard_id, np.int32),
                        "offset": tokens_written + lengths_to_offsets(lengths + 1)[:-1],
                        "n_tokens": lengths + 1,
                        "token_ids": to_list_array(token_ids, lengths + 1),
                    }
                )
                tokens_written += len(token_ids)

    # The input partition id is the last sort key, so heavily duplicated rows can span shards and avoid skew.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    encoded_docs = (
        docs.select(F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .orderBy(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(encode_shard, _DOCUMENTS_SCHEMA)
    )
    # Each row is a whole document, so use a smaller writer batch size than the default.
    with configured(spark, {"spark.sql.orc.columnarWriterBatchSize": "128"}):
        encoded_docs.write.options(**{**ORC_OPTIONS, **(options or {})}).orc(
            f"{path}/documents"
        )

    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_totals = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
    )
    shard_totals.select(
        "shard",
        F.coalesce(F.sum("total").over(preceding_shards), F.lit(0)).alias("base"),
    ).write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``token_ids`` is only decoded if selected.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{escaped(path)}/shards")
    start = (F.col("base") + F.col("offset")).alias("start")
    return broadcast_or_salted_join(
        _read_documents(spark, path), shards, ["shard"]
    ).select("doc_id", start, "n_tokens", "token_ids")


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{escaped(path)}/documents")
