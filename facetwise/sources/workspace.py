"""Shared storage for intermediate results, so that completed work survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from facetwise.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# A read batch never spans row groups, so small row groups bound memory usage for long texts.
_PARQUET_CHECKPOINT_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "1024",
}


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="facetwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet, which compresses long, repetitive texts and allows column pruning.

    The files remain in the shared directory. Spark estimates the result's size from the compressed files,
    so avoid broadcasting its text columns.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**_PARQUET_CHECKPOINT_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escaped(path))
