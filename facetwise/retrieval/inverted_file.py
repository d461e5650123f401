"""A persistent inverted file (IVF) index for cross-project search, updated without full reclustering.

Documents are assigned to cells of similar vectors. Centroids are stored as integer sums, so a patch can add
inserted documents and subtract deleted ones exactly, without reading the rest. Oversized cells are reclustered
individually, so new topics get their own cells.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.indexing.index import hash_bucket_layout
from facetwise.operators.clustering import (
    cell_totals,
    cluster,
    in_nearest_cells,
    mean_vectors,
)
from facetwise.operators.joins import broadcast_or_salted_join, union_by_name
from facetwise.operators.nearest import filter_valid_embeddings
from facetwise.retrieval.approximate import (
    GLOBAL_SCOPE_KEY,
    DEFAULT_PROBE_FACTOR,
    with_global_scope,
    search_cells,
)
from facetwise.retrieval.matching import TOP_K
from facetwise.sources.store import Store, Version
from facetwise.sources.tables import create_literal_df
from facetwise.sources.workspace import checkpoint

# A cell is split once it exceeds this multiple of both the target size and its initial size.
CELL_SPLIT_FACTOR = 2

_VECTOR_COLUMNS = ["doc_id", "embedding"]
_ASSIGNMENT_COLUMNS = ["cell", "doc_id"]


class InvertedFile:
    """An IVF index of the ``doc_id`` and ``embedding`` of documents from all projects, stored under ``path``.

    Documents with no ID or no valid vector are skipped. Duplicate IDs are resolved by keeping the greatest vector.
    Updates are atomic, so an interrupted update leaves the previous index intact.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)
        self._empty = create_literal_df(
            spark, [], "doc_id bigint, embedding array<float>"
        )

    def build(self, documents: DataFrame) -> None:
        """Overwrite the index with the n ``documents``, clustered into about sqrt(n) cells."""
        with self.store.update() as version:
            _build_cells(version, checkpoint(self._vectors(documents)))

    def patch(
        self, added: DataFrame | None = None, removed: DataFrame | None = None
    ) -> None:
        """Upsert the ``added`` documents by ID, then delete the IDs in ``removed``.

        A document whose vector is unchanged stays in its cell, so patching is idempotent.
        """
        added = checkpoint(
            self._empty
            if added is None
            else added.select(*_VECTOR_COLUMNS).to(self._empty.schema)
        )
        removed = (self._empty if removed is None else removed).select(
            F.col("doc_id").cast("bigint")
        )
        upserts = checkpoint(self._vectors(added).join(removed, "doc_id", "left_anti"))
        with self.store.update() as version:
            if "totals" not in version or version.read("totals").isEmpty():
                _build_cells(version, upserts)
                return
            affected_ids = checkpoint(removed.union(added.select("doc_id")))
            assignments = checkpoint(version.look_up("places", "doc_id", affected_ids))
            existing_docs = checkpoint(
                broadcast_or_salted_join(
                    version.look_up("filed", "cell", assignments),
                    assignments,
                    _ASSIGNMENT_COLUMNS,
                    "left_semi",
                )
            )
            new_vectors = with_global_scope(
                upserts.join(existing_docs, _VECTOR_COLUMNS, "left_anti")
            )
            inserts = checkpoint(
                in_nearest_cells(
                    new_vectors, _compute_centroids(version), GLOBAL_SCOPE_KEY
                )
            )
            _update_cells(
                version,
                checkpoint(existing_docs.join(upserts, _VECTOR_COLUMNS, "left_anti")),
                inserts,
            )
            _split_oversized_cells(version)

    def search(
        self,
        questions: DataFrame,
        key: str,
        k: int = TOP_K,
        probe_factor: float = DEFAULT_PROBE_FACTOR,
    ) -> DataFrame:
        """Run :func:`search_cells` on the latest version of the index, reading only the probed cells."""
        version = self.store.latest()

        def load_cells(cells: DataFrame) -> DataFrame:
            return version.look_up("filed", "cell", cells)

        return search_cells(
            questions, _compute_centroids(version), load_cells, key, k, probe_factor
        )

    def documents(self) -> DataFrame:
        """Return the ``cell``, ``doc_id`` and ``embedding`` of every document."""
        return self.store.read("filed")

    def centres(self) -> DataFrame:
        """Return each ``cell`` with its centroid (the mean of its unit vectors) as ``embedding``."""
        return mean_vectors(self.store.read("totals"), [])

    def _vectors(self, documents: DataFrame) -> DataFrame:
        valid_docs = filter_valid_embeddings(
            documents.select(*_VECTOR_COLUMNS)
            .to(self._empty.schema)
            .dropna(subset="doc_id")
        )
        return valid_docs.groupBy("doc_id").agg(F.max("embedding").alias("embedding"))


def _build_cells(version: Version, vectors: DataFrame) -> None:
    spark = version.store.spark
    clustered = cluster(
        with_global_scope(vectors),
        GLOBAL_SCOPE_KEY,
        F.lit(_target_cell_size(vectors.count())),
    )
    version.replace(
        "filed",
        clustered.select(*_ASSIGNMENT_COLUMNS, "embedding"),
        hash_bucket_layout(spark, "cell"),
    )
    version.replace(
        "places",
        clustered.select(*_ASSIGNMENT_COLUMNS),
        hash_bucket_layout(spark, "doc_id"),
    )
    version.replace(
        "totals", cell_totals(clustered, []).withColumn("first_size", F.col("size"))
    )


def _update_cells(
    version: Version,
    deletes: DataFrame,
    inserts: DataFrame,
    into_new_cells: bool = False,
) -> None:
    """Apply ``deletes`` and ``inserts`` to their assigned cells and update the cell totals."""
    version.patch(
        "filed",
        _ASSIGNMENT_COLUMNS,
        inserts.select(*_ASSIGNMENT_COLUMNS, "embedding"),
        removed=deletes,
    )
    version.patch(
        "places", ["doc_id"], inserts.select(*_ASSIGNMENT_COLUMNS), removed=deletes
    )
    insert_deltas = cell_totals(inserts, []).withColumn(
        "first_size", F.when(F.lit(into_new_cells), F.col("size"))
    )
    delete_deltas = cell_totals(deletes, []).withColumns(
        {name: -F.col(name) for name in ("ticks", "size")}
    )
    sums = [F.sum(name).alias(name) for name in ("ticks", "size", "first_size")]
    totals = (
        union_by_name(version.read("totals"), insert_deltas, delete_deltas)
        .groupBy("cell", "axis")
        .agg(*sums)
    )
    version.replace("totals", totals.filter(F.col("size") > 0))


def _split_oversized_cells(version: Version) -> None:
    """Recluster each oversized cell. A cell of identical vectors stays intact and is not retried until it grows."""
    cell_sizes = version.read("totals").filter(F.col("axis") == 0)
    target_size = _target_cell_size(cell_sizes.agg(F.sum("size")).first()[0] or 0)
    oversized_cells = cell_sizes.filter(
        F.col("size") > CELL_SPLIT_FACTOR * F.greatest("first_size", F.lit(target_size))
    )
    if oversized_cells.isEmpty():
        return
    split_counts = oversized_cells.select(
        "cell", F.ceil(F.col("size") / target_size).alias("pieces")
    )
    docs_to_recluster = checkpoint(
        broadcast_or_salted_join(
            version.look_up("filed", "cell", split_counts), split_counts, ["cell"]
        )
    )
    reclustered = cluster(
        docs_to_recluster.withColumnRenamed("cell", "parent"),
        ["parent"],
        F.col("pieces"),
    )
    _update_cells(
        version,
        docs_to_recluster,
        reclustered.withColumn("cell", F.xxhash64("parent", "cell")),
        into_new_cells=True,
    )


def _target_cell_size(num_documents: int) -> int:
    """Return the target cell size. It is also the target cell count, so choosing a cell costs as much as scanning one."""
    return max(math.isqrt(num_documents), 1)


def _compute_centroids(version: Version) -> DataFrame:
    return checkpoint(with_global_scope(mean_vectors(version.read("totals"), [])))
