"""Incremental search index updates from an out-of-order feed of knowledge changes.

Deletes and purges are kept as tombstones, so a late, older change cannot restore an item, and a duplicate change
causes no update or re-embedding. A stream keeps each item's latest change in Spark's keyed state, so a batch's
cost depends on its own changes rather than on the length of the history; only a purge scans its project's items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from facetwise.indexing import ITEM_KEY
from facetwise.indexing.documents import knowledge_documents
from facetwise.indexing.embedding import Embedder
from facetwise.indexing.index import (
    CHANGE_ORDER,
    SearchIndex,
    project_layout,
    is_item_change,
    read_projects,
)
from facetwise.operators.joins import (
    broadcast_or_salted_join,
    null_safe_join,
    union_by_name,
)
from facetwise.operators.ranking import top_n_per_group
from facetwise.sources.store import Version
from facetwise.sources.workspace import checkpoint
from facetwise.streaming.arrivals import start

# Tables holding the latest change per item and the latest purge per project.
LEDGER, PURGES = "last_changes", "last_purges"


def start_index_stream(
    changes: DataFrame,
    index: SearchIndex,
    embedder: Embedder,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that merges each micro-batch of changes into the index."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate replayed batches too, because evaluation is what commits the streaming state.
        new_changes = checkpoint(batch_df)
        if batch_id > index.store.latest().notes.get("last_batch", -1):
            with index.store.update() as version:
                _apply_changes(
                    version,
                    (
                        _drop_stale_changes(version, new_changes)
                        if version.notes.get("merged")
                        else new_changes
                    ),
                    index,
                    embedder,
                )
                version.notes["last_batch"] = batch_id

    writer = (
        _stream_latest_changes(_normalize_changes(changes))
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    return start(index.store.spark, writer, index.store.path, interval)


def merge_changes(changes: DataFrame, index: SearchIndex, embedder: Embedder) -> None:
    """Merge a static table of changes, applying only those newer than any the index has seen for the item.

    These changes bypass the streaming state, so from then on a stream into the same index also compares
    each batch with the latest stored changes for its projects.
    """
    with index.store.update() as version:
        _apply_changes(
            version,
            _drop_stale_changes(version, _normalize_changes(changes)),
            index,
            embedder,
        )
        version.notes["merged"] = True


def get_live_items(index: SearchIndex) -> DataFrame:
    """Return the source upsert of each item currently in the index."""
    version = index.store.latest()
    upserts = version.read(LEDGER).filter(F.col("change_type") == "upsert")
    return _drop_purged_changes(upserts, version.read(PURGES)).drop("change_type")


def _is_purge() -> Column:
    return F.col("change_type") == "purge"


def _normalize_changes(changes: DataFrame) -> DataFrame:
    """Keep item changes and purges, nulling the item columns of purges so they are keyed by project alone."""
    item_columns = {
        name: F.when(~_is_purge(), F.col(name)) for name in ("doc_kind", "item_id")
    }
    return changes.filter(is_item_change() | _is_purge()).withColumns(item_columns)


def _stream_latest_changes(changes: DataFrame) -> DataFrame:
    """Emit the latest change so far for each item, only in the micro-batch where it first arrives."""
    # current_timestamp() is constant within a micro-batch and keeps its value when the batch is replayed.
    timestamped_df = changes.withColumn("_seen", F.unix_micros(F.current_timestamp()))
    value_columns = [
        name for name in changes.columns if name not in (*ITEM_KEY, *CHANGE_ORDER)
    ]
    latest_change = F.max(
        F.struct(*CHANGE_ORDER, (-F.col("_seen")).alias("_seniority"), *value_columns)
    )
    state = timestamped_df.groupBy(*ITEM_KEY).agg(
        latest_change.alias("last"), F.max("_seen").alias("_seen")
    )
    return (
        state.filter(F.col("_seen") == -F.col("last._seniority"))
        .select(*ITEM_KEY, "last.*")
        .select(*changes.columns)
    )


def _drop_stale_changes(version: Version, incoming_df: DataFrame) -> DataFrame:
    """Return the latest incoming change for each item, if it is newer than the stored one."""
    stored_dfs = [
        read_projects(version, table, incoming_df)
        for table in (LEDGER, PURGES)
        if table in version
    ]
    existing_df = null_safe_join(
        union_by_name(incoming_df.limit(0), *stored_dfs),
        incoming_df.select(*ITEM_KEY).distinct(),
        ITEM_KEY,
        "left_semi",
    )
    candidates = union_by_name(
        existing_df.withColumn("is_new", F.lit(False)),
        incoming_df.withColumn("is_new", F.lit(True)),
    )
    # Break ties in favor of the stored change, so that redelivered duplicates are dropped.
    latest_df = top_n_per_group(
        candidates, ITEM_KEY, [*map(F.desc, CHANGE_ORDER), "is_new"], 1
    )
    return checkpoint(latest_df.filter("is_new").select(*incoming_df.columns))


def _apply_changes(
    version: Version, new_changes: DataFrame, index: SearchIndex, embedder: Embedder
) -> None:
    """Apply changes to the index. Each must be its item's latest change or its project's latest purge."""
    purges = new_changes.filter(_is_purge())
    changes = new_changes.filter(~_is_purge())
    has_purges = not purges.isEmpty()
    if has_purges or PURGES not in version:
        version.patch(PURGES, ["project_id"], purges)
    stale_items = changes = checkpoint(
        _drop_purged_changes(changes, version.read(PURGES))
    )
    version.patch(LEDGER, ITEM_KEY, changes, layout=project_layout(index.store.spark))
    if has_purges:
        retained_items = _drop_purged_changes(
            read_projects(version, LEDGER, purges), purges
        )
        stale_items = union_by_name(
            changes, index.items_of(purges).join(retained_items, ITEM_KEY, "left_anti")
        )
    documents = knowledge_documents(changes.filter(F.col("change_type") == "upsert"))
    index.replace_items(version, stale_items, index.finish(documents, embedder))


def _drop_purged_changes(changes: DataFrame, latest_purges: DataFrame) -> DataFrame:
    """Drop changes that precede their project's purge. ``latest_purges`` must have at most one row per project."""
    order_key = F.struct(*CHANGE_ORDER)
    joined_df = broadcast_or_salted_join(
        changes,
        latest_purges.select("project_id", order_key.alias("_purged_at")),
        ["project_id"],
        "left",
    )
    return joined_df.filter(
        F.col("_purged_at").isNull() | (order_key >= F.col("_purged_at"))
    ).select(*changes.columns)
