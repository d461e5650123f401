"""Load a dataset's files into catalog tables that models can reference."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from facetwise.functions import quote
from facetwise.sources.csv import read_csv

FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class FileSource:
    """Source files for one table. The format is inferred from the file extension unless ``format`` is set."""

    table: str
    path: str
    schema: StructType | str | None = None
    format: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        file_format = (
            self.format or PurePosixPath(self.path).suffix.lstrip(".")
        ).lower()
        if file_format not in FORMATS:
            raise ValueError(
                f"Table {self.table!r} has format {file_format!r}; only CSV and Parquet load"
            )
        if file_format == "csv":
            return read_csv(spark, self.path, self.schema)
        return (spark.read.schema(self.schema) if self.schema else spark.read).parquet(
            self.path
        )


def table_name(
    table: str, schema: str | None = None, catalog: str | None = None
) -> str:
    """Return the quoted table name, qualified with the schema and catalog if given."""
    return ".".join(quote(part) for part in (catalog, schema, table) if part)


def find_table(
    spark: SparkSession,
    table: str,
    schema: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Return a catalog table, defaulting to the session's current catalog and schema."""
    return spark.table(table_name(table, schema, catalog))


def load_dataset(
    spark: SparkSession, sources: Sequence[FileSource], schema: str, location: str
) -> None:
    """Create or replace one table per source in the catalog schema ``schema``.

    All sources are opened before any table is modified. Each is written to a new Parquet directory under
    ``location`` before its catalog entry is replaced, so a failed write leaves the existing table intact.
    """
    source_dfs = [(source.table, source.read(spark)) for source in sources]
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote(schema)} LOCATION {{path}}", path=location
    )
    for table, df in source_dfs:
        table_path = f"{location}/{uuid.uuid4().hex}"
        df.write.parquet(table_path)
        spark.sql(f"DROP TABLE IF EXISTS {table_name(table, schema)}")
        spark.catalog.createTable(
            table_name(table, schema), table_path, "parquet", df.schema
        )
