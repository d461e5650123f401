"""Helpers for reading and writing plain Parquet tables."""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.sources import files

_SUFFIX = ".parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a directory that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{data_dir}/{name}{_SUFFIX}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from one directory, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and read it back. Fails if the directory already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few parameter or log rows, without using a Python worker."""
    parsed_rows = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    df = spark.range(1, numPartitions=1).select(F.inline(parsed_rows))
    return df if rows else df.limit(0)


class TableFolder(Mapping[str, DataFrame]):
    """A mapping of table name to DataFrame over a directory of Parquet tables, each loaded on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def _names(self) -> list[str]:
        file_names = files.list_matching_names(
            self._spark, f"{self._data_dir}/*{_SUFFIX}"
        )
        if not file_names:
            raise FileNotFoundError(
                f"There is no NAME{_SUFFIX} table in {self._data_dir}"
            )
        return [name.removesuffix(_SUFFIX) for name in file_names]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._data_dir, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
