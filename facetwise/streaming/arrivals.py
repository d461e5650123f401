"""Shared streaming helpers for reading file sources, deduplicating rows and starting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from facetwise.functions.dates import as_instant
from facetwise.session import configured

RECORD_SCHEMA = (
    "record_id bigint, user_id bigint, content_id string, content_kind string, created_at timestamp_ntz, "
    "seconds_taken int, points_earned int, is_completed boolean, mission_id string"
)
CHANGE_SCHEMA = (
    "change_id bigint, project_id bigint, change_type string, doc_kind string, item_id string, "
    "question string, payload string, is_default string, changed_at timestamp_ntz"
)

# Every micro-batch opens and commits every state partition, and Spark never coalesces small ones, so the
# default is one per core. The partition count is fixed when a stream first starts.
STATE_PARTITIONS_SETTING = "spark.facetwise.statePartitions"

# RocksDB keeps state on disk instead of on the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def deduplicate_stream(
    stream: DataFrame, id_col: str, time_col: str, lateness: str | None = None
) -> DataFrame:
    """Drop duplicate deliveries of the same row.

    By default every ID is kept in state, so arbitrarily late rows are accepted. A ``lateness`` such as
    ``"30 days"`` bounds the state with a watermark on ``time_col``: IDs and rows behind it are dropped.
    """
    if lateness is None:
        return stream.dropDuplicates([id_col])
    watermarked = stream.withColumn("_event_time", as_instant(time_col)).withWatermark(
        "_event_time", lateness
    )
    return watermarked.dropDuplicates([id_col, "_event_time"]).drop("_event_time")


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing under ``output_dir``."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    with configured(
        spark, {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": num_partitions}
    ):
        return triggered_writer.option(
            "checkpointLocation", f"{output_dir}/_checkpoint"
        ).start()
