"""Search index storage: Parquet hash-partitioned by project, with optional binary quantisation codes per vector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.indexing import ITEM_KEY, KNOWLEDGE_KINDS
from facetwise.indexing.documents import knowledge_documents
from facetwise.indexing.embedding import Embedder, embed
from facetwise.operators.joins import among, repartition_for_skew_join, union_by_name
from facetwise.operators.nearest import get_embedding_dimensions
from facetwise.operators.quantisation import with_codes
from facetwise.operators.ranking import latest_per_key
from facetwise.sources.store import TableLayout, Store, Version
from facetwise.sources.tables import create_literal_df
from facetwise.sources.workspace import checkpoint

# Number of hash buckets that projects are partitioned into. It is fixed when an index is first written.
BUCKETS_CONFIG_KEY = "spark.facetwise.indexBuckets"
DEFAULT_BUCKETS = 16

CHANGE_ORDER = ["changed_at", "change_id"]
DOCUMENT_SCHEMA = (
    "doc_id bigint, project_id bigint, doc_kind string, item_id string, doc_text string, payload string, "
    "is_default boolean, embedding array<float>, change_id bigint"
)


def is_item_change() -> Column:
    """Return a predicate for change feed rows that upsert or delete a single example pair or instruction."""
    return (
        F.col("change_type").isin("upsert", "delete")
        & F.col("doc_kind").isin(*KNOWLEDGE_KINDS)
        & (F.col("item_id") != "")
    )


def hash_bucket_layout(
    spark: SparkSession, key: str, *sort_columns: str
) -> TableLayout:
    """Return a layout that hash-partitions on the integer column ``key``, colocating rows with the same value."""
    num_buckets = int(spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS)))
    return TableLayout(
        f"pmod(xxhash64(bigint({key})), {num_buckets})", [key, *sort_columns]
    )


def project_layout(spark: SparkSession, *sort_columns: str) -> TableLayout:
    """Return a layout that keeps each project's rows in a single partition."""
    return hash_bucket_layout(spark, "project_id", *sort_columns)


def read_projects(
    version: Version, table: str, projects: DataFrame | None
) -> DataFrame:
    """Read the rows for each ``project_id`` in ``projects`` using partition pruning, or all rows if it is None."""
    return (
        version.read(table)
        if projects is None
        else version.look_up(table, "project_id", projects)
    )


class SearchIndex:
    """The search index for all projects, stored under ``path``.

    Updates write only the changed items and commit atomically, so an interrupted job leaves the previous
    version intact. Reads are served from ``initial`` until the first update copies it into the store.

    Once an index is built with ``quantised``, every update also writes quantisation codes for the documents it adds.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        self.store = Store(spark, path)
        self._empty = create_literal_df(spark, [], DOCUMENT_SCHEMA)
        self._initial = self._empty if initial is None else self._conform(initial)

    def documents(self, projects: DataFrame | None = None) -> DataFrame:
        """Return the latest committed documents, optionally filtered to the ``project_id`` values in ``projects``."""
        version = self.store.latest()
        if "documents" in version:
            return read_projects(version, "documents", projects).select(
                *self._empty.columns
            )
        return (
            self._initial
            if projects is None
            else among(self._initial, "project_id", projects)
        )

    def coded_documents(self, projects: DataFrame | None = None) -> DataFrame:
        """Like :meth:`documents`, but include the stored quantisation codes."""
        version = self.store.latest()
        if not version.notes.get("quantised"):
            raise ValueError(
                f"The index in {self.store.path} has no codes; build it as a quantised one first"
            )
        return read_projects(version, "documents", projects)

    def build(self, documents: DataFrame, quantised: bool = True) -> None:
        """Overwrite the entire index with the embedded ``documents``."""
        with self.store.update() as version:
            version.notes["quantised"] = quantised
            self._replace_all(version, self._conform(documents))

    def patch(
        self, added: DataFrame | None = None, removed: DataFrame | None = None
    ) -> None:
        """Upsert the embedded documents in ``added`` by item key, then delete the items in ``removed``."""
        added = self._empty if added is None else self._conform(added)
        removed = (
            (self._empty if removed is None else removed)
            .to(self._empty.select(*ITEM_KEY).schema)
            .distinct()
        )
        with self.store.update() as version:
            upserts_df = added.join(
                repartition_for_skew_join(removed), ITEM_KEY, "left_anti"
            )
            self.replace_items(
                version,
                removed if "documents" in version else union_by_name(removed, added),
                upserts_df,
            )

    def compact(self) -> None:
        """Merge incremental updates into their partitions and requantise them. No other partition is read or written.

        Each update's documents are quantised separately. Many small updates therefore leave a project with many tiny
        cells, each with a full vector as its centroid, making search as expensive as exact search until compaction.
        """
        with self.store.update() as version:
            if partitions := version.patched_parts("documents"):
                documents = version.read("documents", partitions).select(
                    *self._empty.columns
                )
                version.replace_parts(
                    "documents", _to_storage_format(version, documents), partitions
                )

    def apply_changes(self, changes: DataFrame, embedder: Embedder) -> None:
        """Apply a change feed of upserts and deletes. The latest change to an item replaces all its documents.

        Only new documents are embedded, so replaying the same feed makes no embedder calls.
        """
        with self.store.update() as version:
            latest_changes_df = latest_per_key(
                changes.filter(is_item_change()), ITEM_KEY, CHANGE_ORDER
            )
            unapplied_df = latest_changes_df.join(
                self.documents(changes), [*ITEM_KEY, "change_id"], "left_anti"
            )
            new_documents = knowledge_documents(
                unapplied_df.filter(F.col("change_type") == "upsert")
            )
            self.replace_items(
                version, unapplied_df, self.finish(new_documents, embedder)
            )

    def purge(self, projects: DataFrame) -> None:
        """Delete all documents for the ``project_id`` values in ``projects``."""
        with self.store.update() as version:
            self.replace_items(version, self.items_of(projects), self._empty)

    def items_of(self, projects: DataFrame) -> DataFrame:
        """Return the distinct item keys for the ``project_id`` values in ``projects``."""
        return self.documents(projects).select(*ITEM_KEY).distinct()

    def replace_items(
        self, version: Version, items: DataFrame, documents: DataFrame
    ) -> None:
        """Delete all documents for ``items`` and insert ``documents`` as part of an open store update."""
        items = items.select(*ITEM_KEY)
        if "documents" in version:
            version.patch(
                "documents",
                ITEM_KEY,
                _to_storage_format(version, documents),
                removed=items,
            )
        else:
            unchanged_df = self._initial.join(
                repartition_for_skew_join(items), ITEM_KEY, "left_anti"
            )
            self._replace_all(version, union_by_name(documents, unchanged_df))

    def finish(self, new_documents: DataFrame, embedder: Embedder) -> DataFrame:
        """Add embeddings and IDs to new documents. ``position`` must be unique within each item.

        IDs are derived from the item key and position, so they are stable across reruns.
        """
        doc_id = F.shiftrightunsigned(F.xxhash64(*ITEM_KEY), 2) + F.col("position")
        dimensions = get_embedding_dimensions(new_documents)
        return self._conform(
            embed(
                new_documents.withColumn("doc_id", doc_id),
                "doc_text",
                embedder,
                width=dimensions,
            )
        )

    def _conform(self, documents: DataFrame) -> DataFrame:
        return documents.to(self._empty.schema)

    def _replace_all(self, version: Version, documents: DataFrame) -> None:
        layout = project_layout(
            self.store.spark, "cell" if version.notes.get("quantised") else "doc_kind"
        )
        version.replace("documents", _to_storage_format(version, documents), layout)


def _to_storage_format(version: Version, documents: DataFrame) -> DataFrame:
    # Quantisation scans the documents several times, so checkpoint them to avoid recomputing the embeddings.
    return (
        with_codes(checkpoint(documents), ["project_id"])
        if version.notes.get("quantised")
        else documents
    )
