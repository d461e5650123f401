"""Named Parquet tables with atomic, versioned commits.

Plain Parquet supports neither upserts nor safe overwrites. A :class:`Store` therefore writes
every update to a new directory and then commits a small numbered JSON file that lists each table's
current directories. A job that fails before the commit has no visible effect, and no file is ever deleted.
A store supports one writer at a time; a concurrent writer fails when it tries to commit.

A table with a :class:`TableLayout` is partitioned, with a separate directory per partition. Reading,
patching or overwriting a subset of partitions does not open files in any other partition.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from facetwise.operators.joins import (
    among,
    null_safe_join,
    repartition_for_skew_join,
    union_by_name,
)
from facetwise.sources import files

# Number of patches at which they are compacted into one, without rewriting the base files.
MAX_PATCHES = 100
# Base files are rewritten only when the patches exceed both this row count and this fraction of the base rows.
_PATCH_ROWS = 1_000_000
_MAX_PATCH_RATIO = 0.25

# Number of appended directories at which they are compacted into one, to keep a long-lived table's file list short.
MAX_APPENDS = 100

# Small Parquet pages let a filter on the sort columns skip most of a partition.
_PAGE_ROWS = 1024

# The partition values to select, or None for the whole table.
PartitionFilter = Collection[str] | None


class TableLayout(NamedTuple):
    """A table's partitioning and sort order.

    ``part`` is a SQL expression for the partition value, which must be a number or a simple string.
    Rows within a partition are sorted by ``order``.
    """

    part: str
    order: Sequence[str] = ()


class Store:
    """A collection of versioned tables stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, str(path)

    def latest(self) -> "Version":
        """Return the latest committed version."""
        latest_file = files.last_matching_name(
            self.spark, f"{files.escaped(self.path)}/version-*.json"
        )
        number = (
            int(latest_file.removeprefix("version-").removesuffix(".json"))
            if latest_file
            else 0
        )
        metadata = (
            json.loads(files.read_text(self.spark, self._record_path(number)))
            if number
            else {}
        )
        return Version(
            self, number, metadata.get("tables", {}), metadata.get("notes", {})
        )

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        with self.update() as version:
            return version.replace(name, df)

    @contextmanager
    def update(self) -> Iterator["Version"]:
        """Open a transaction. Changes to all tables are committed atomically if the block exits without error."""
        version = self.latest()
        yield version
        metadata_json = json.dumps({"tables": version.tables, "notes": version.notes})
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        files.write_text_atomically(
            self.spark, metadata_json, temp_path, self._record_path(version.number + 1)
        )

    def _record_path(self, number: int) -> str:
        return f"{self.path}/version-{number:09d}.json"


class Version:
    """A snapshot of a store. ``notes`` holds small metadata values that are committed with the tables."""

    def __init__(
        self, store: Store, number: int, tables: dict[str, dict], notes: dict[str, Any]
    ) -> None:
        self.store = store
        self.number = number
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self) -> set[str]:
        """Return this version's data directories, relative to the store. Cleanup may remove their siblings."""
        return {
            folder
            for table in self.tables.values()
            for folder in (*table["folders"], *table["patches"])
        }

    def read(self, name: str, partitions: PartitionFilter = None) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(
                f"No table {name!r} has been stored in {self.store.path}"
            )
        base_df = self._unpatched(name, partitions)
        if not _filter_partition_dirs(self.tables[name]["patches"], partitions):
            return base_df
        patches = self._patches(name, partitions)
        return self._unsuperseded(
            name, union_by_name(base_df, patches.filter("_has_row")), patches
        ).select(*base_df.columns)

    def look_up(self, name: str, key: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose integer ``key`` occurs in ``keys_df``, scanning only the matching partitions.

        The key must determine the partition.
        """
        return among(self.read(name, self.parts_of(name, keys_df)), key, keys_df)

    def parts_of(self, name: str, df: DataFrame) -> PartitionFilter:
        """Return the table partitions that the rows of ``df`` map to."""
        layout = self._layout(name)
        return layout and {
            value
            for (value,) in df.selectExpr(f"string({layout.part})").distinct().collect()
        }

    def patched_parts(self, name: str) -> set[str]:
        """Return the table partitions that have patches."""
        return (
            set(map(_partition_value, self.tables[name]["patches"]))
            if name in self
            else set()
        )

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "layout": layout,
            "packed": 0,
            "patches": [],
        }
        self.tables[name]["folders"] = self._write(name, df)
        return self.read(name)

    def replace_parts(
        self, name: str, df: DataFrame, partitions: PartitionFilter
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Any of them with no rows in ``df`` becomes empty."""
        new_dirs = self._write(name, df)
        self._swap(name, "folders", partitions, new_dirs)
        self._swap(name, "patches", partitions, [])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to an unpartitioned, never-patched table and return them as read back from storage."""
        if name not in self:
            return self.replace(name, df)
        table = self.tables[name]
        new_dirs = self._write(name, df)
        table["folders"] += new_dirs
        if len(uncompacted_dirs := table["folders"][table["packed"] :]) >= MAX_APPENDS:
            table["folders"][table["packed"] :] = self._write(
                name, self._scan(uncompacted_dirs, df.schema)
            )
            table["packed"] += 1
        return self._scan(new_dirs, df.schema)

    def patch(
        self,
        name: str,
        key: Sequence[str],
        upserts_df: DataFrame,
        removed: DataFrame | None = None,
        layout: TableLayout | None = None,
    ) -> None:
        """Upsert ``upserts_df``, replacing all stored rows with the same ``key``, and delete the keys in ``removed``.

        Only the delta is written, and ``upserts_df`` is evaluated once. Key matching is null-safe. A new table
        is created with ``layout``, in which the key must determine the partition.
        """
        if name not in self:
            self.replace(name, upserts_df, layout)
            return
        table = self.tables[name]
        if table.setdefault("key", list(key)) != list(key):
            raise ValueError(
                f"Table {name!r} is patched by {table['key']}, not by {list(key)}"
            )
        patch_df = upserts_df.withColumn("_has_row", F.lit(True))
        if removed is not None:
            patch_df = union_by_name(patch_df, removed.select(*key))
        table["last_patch"] = table.get("last_patch", len(table["patches"])) + 1
        new_dirs = self._write(
            name, patch_df.withColumn("_patch", F.lit(table["last_patch"]))
        )
        table["patches"] += new_dirs
        self._compact(name, {_partition_value(folder) for folder in new_dirs})

    def _compact(self, name: str, partitions: set[str]) -> None:
        """Rewrite ``partitions`` if their patches are large; otherwise merge patches where there are too many."""
        patch_rows = self._patches(name, partitions).count()
        patch_counts = Counter(map(_partition_value, self.tables[name]["patches"]))
        if (
            patch_rows > _PATCH_ROWS
            and patch_rows
            > _MAX_PATCH_RATIO * self._unpatched(name, partitions).count()
        ):
            self.replace_parts(name, self.read(name, partitions), partitions)
        elif to_compact := {
            partition
            for partition in partitions
            if patch_counts[partition] >= MAX_PATCHES
        }:
            patches = self._patches(name, to_compact)
            self._swap(
                name,
                "patches",
                to_compact,
                self._write(name, self._unsuperseded(name, patches, patches)),
            )

    def _unsuperseded(self, name: str, df: DataFrame, patches: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key does not appear in a later patch."""
        key = self.tables[name]["key"]
        latest_patches = patches.groupBy(*key).agg(F.max("_patch").alias("_last_patch"))
        candidates = null_safe_join(
            df, repartition_for_skew_join(latest_patches), key, "left"
        )
        return candidates.filter(F.col("_patch").eqNullSafe(F.col("_last_patch"))).drop(
            "_last_patch"
        )

    def _swap(
        self, name: str, kind: str, partitions: PartitionFilter, new_dirs: Sequence[str]
    ) -> None:
        old_dirs = set(_filter_partition_dirs(self.tables[name][kind], partitions))
        self.tables[name][kind] = [
            *(folder for folder in self.tables[name][kind] if folder not in old_dirs),
            *new_dirs,
        ]

    def _layout(self, name: str) -> TableLayout | None:
        layout = self.tables[name].get("layout")
        return layout and TableLayout(*layout)

    def _unpatched(self, name: str, partitions: PartitionFilter) -> DataFrame:
        table = self.tables[name]
        return self._scan(
            _filter_partition_dirs(table["folders"], partitions),
            StructType.fromJson(table["schema"]),
        )

    def _patches(self, name: str, partitions: PartitionFilter) -> DataFrame:
        schema = (
            StructType.fromJson(self.tables[name]["schema"])
            .add("_has_row", "boolean")
            .add("_patch", "integer")
        )
        return self._scan(
            _filter_partition_dirs(self.tables[name]["patches"], partitions), schema
        )

    def _write(self, name: str, df: DataFrame) -> list[str]:
        folder = f"{name}/{uuid.uuid4().hex}"
        layout = self._layout(name)
        path = f"{self.store.path}/{folder}"
        if layout is None:
            df.write.parquet(path)
            return [folder]
        # Rebalancing writes a small partition as one file and spreads a large one across many tasks.
        rebalanced_df = df.withColumn("_part", F.expr(layout.part)).hint(
            "rebalance", "_part"
        )
        writer = rebalanced_df.sortWithinPartitions(
            "_part", *layout.order
        ).write.partitionBy("_part")
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)
        return [
            f"{folder}/{subdir}"
            for subdir in files.list_matching_names(
                self.store.spark, f"{files.escaped(path)}/_part=*"
            )
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [files.escaped(f"{self.store.path}/{folder}") for folder in folders]
        return self.store.spark.read.schema(schema).parquet(*paths)


def _partition_value(folder: str) -> str:
    return folder.partition("/_part=")[2]


def _filter_partition_dirs(
    folders: Sequence[str], partitions: PartitionFilter
) -> list[str]:
    return [
        folder
        for folder in folders
        if partitions is None or _partition_value(folder) in partitions
    ]
