"""File utilities for any file system supported by Spark's Hadoop client."""

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escaped(path: str) -> str:
    """Escape glob metacharacters in a path. Spark treats paths as globs on read but as literals on write."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the files and directories that match a glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


def last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last glob match in sort order, without fetching the others from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[-1].getPath().getName() if statuses else None


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob."""
    return last_matching_name(spark, pattern) is not None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, text: str, temp_path: str, path: str
) -> None:
    """Write a small file to ``temp_path`` and rename it to ``path``, so readers never see a partial write."""
    file_system, temp_hadoop_path = _resolve_hadoop_path(spark, temp_path)
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(temp_hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_hadoop_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")
