"""Refresh a manifest's cached models and metrics after their source tables change."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from facetwise.plans.layer import SemanticLayer
from facetwise.plans.lineage import (
    sort_topologically,
    get_source_tables,
    get_base_column_source_tables,
)
from facetwise.plans.manifest import ManifestError, Metric, Model
from facetwise.service.requests import summarize_error
from facetwise.sources.tables import create_literal_df
from facetwise.sources.workspace import checkpoint

OUTCOME_SCHEMA = "item string, outcome string, periods int, error string"


def refresh_cache(
    layer: SemanticLayer, changes: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Refresh cached models and metrics in dependency order and return the ``outcome`` of each.

    The layer's tables must already reflect the changes. ``changes`` maps each source table to its inserted and
    deleted rows, plus the before and after images of updated rows. ``None`` means any row may have changed.

    - ``unchanged``: the item does not depend on any changed table.
    - ``periods``: a metric with a stored grain was refreshed incrementally, and ``periods`` is the number recomputed.
      Each model must derive from the changed table row by row, including through a SQL statement or a base.
    - ``whole``: the item was fully recomputed. Models are never refreshed incrementally.
    - ``expired``: a metric without a stored grain was invalidated, so each grain is recomputed on its next read.
    - ``failed`` (see ``error``), or ``skipped`` because an upstream item failed. The item keeps its previous result
      and unrelated items still refresh. Rerun with the same changes once the cause is fixed.
    """
    manifest = layer.manifest
    if layer.cache is None:
        raise ManifestError("The layer has no cache to refresh")
    known_tables = set().union(
        *(get_source_tables(manifest, item) for item in manifest.objects)
    )
    if unknown_tables := [
        name for name in changes if _unqualified_name(name) not in known_tables
    ]:
        raise ManifestError(
            f"Nothing in the manifest reads the table {unknown_tables[0]!r}"
        )

    changes = {
        name: None if df is None else checkpoint(df) for name, df in changes.items()
    }
    outcomes, failed_items = [], set()
    for item in sort_topologically(manifest, manifest.objects):
        if not getattr(item, "cached", False):
            continue
        has_failed_upstream = any(
            dependency.name in failed_items
            for dependency in sort_topologically(manifest, [item])
        )
        try:
            outcome = (
                {"outcome": "skipped"}
                if has_failed_upstream
                else _refresh_item(layer, item, changes)
            )
        except Exception as error:
            outcome = {"outcome": "failed", "error": summarize_error(error)}
            failed_items.add(item.name)
        outcomes.append({"item": item.name, **outcome})
    return create_literal_df(layer.spark, outcomes, OUTCOME_SCHEMA)


def _refresh_item(
    layer: SemanticLayer, item: Model | Metric, changes: Mapping[str, DataFrame | None]
) -> dict:
    if not _filter_changes_by_table(get_source_tables(layer.manifest, item), changes):
        return {"outcome": "unchanged"}
    if isinstance(item, Model):
        layer.table(item.name, refresh=True)
        return {"outcome": "whole"}
    if not item.stored_grain:
        layer.cache.expire(item.name)
        return {"outcome": "expired"}

    stored_metric = layer.stored_metric(item.name)
    changes_by_model = {}
    for model in stored_metric.models():
        if source_changes := _filter_changes_by_table(
            get_base_column_source_tables(layer.manifest, model), changes
        ):
            changes_by_model[model.name] = (
                layer.rows_from(model.name, source_changes)
                if _all_changes_known(source_changes)
                else None
            )
    if not changes_by_model:
        return {"outcome": "unchanged"}
    period_count = (
        stored_metric.refresh(changes_by_model)
        if _all_changes_known(changes_by_model)
        else stored_metric.rebuild()
    )
    return {
        "outcome": "whole" if period_count is None else "periods",
        "periods": period_count,
    }


def _filter_changes_by_table(
    tables: set[str], changes: Mapping[str, DataFrame | None]
) -> dict[str, DataFrame | None]:
    return {
        name: df for name, df in changes.items() if _unqualified_name(name) in tables
    }


def _all_changes_known(changes: Mapping[str, DataFrame | None]) -> bool:
    return all(df is not None for df in changes.values())


def _unqualified_name(table: str) -> str:
    return table.rpartition(".")[2].lower()
