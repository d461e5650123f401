"""Schema drift detection, impact analysis and cleanup of deleted tables and columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions.numbers import fingerprint
from facetwise.modeling import COLUMN_KEY, TABLE_KEY
from facetwise.modeling.lineage import parse_calculated_fields
from facetwise.operators.joins import repartition_for_skew_join, union_by_name
from facetwise.sources.store import Store, Version
from facetwise.sources.tables import create_literal_df
from facetwise.sources.workspace import checkpoint

DELETION_KINDS = ("deleted_table", "deleted_column")

# One row per project: the number and fingerprint of its latest change set, and the unresolved change kinds.
_STATUS_SCHEMA = (
    "project_id bigint, set_no int, fingerprint bigint, unresolved array<string>"
)


class ModelTables(NamedTuple):
    columns: DataFrame
    relations: DataFrame


def detect_drift(columns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per model column whose source table or column was deleted, or whose type has changed."""
    source_tables = repartition_for_skew_join(
        catalog.groupBy(*TABLE_KEY).agg(F.lit(True).alias("has_table"))
    )
    source_columns = catalog.select(
        *COLUMN_KEY,
        F.col("data_type").alias("new_type"),
        F.lit(True).alias("has_column"),
    ).distinct()
    drifted_columns = (
        columns.filter(~F.col("is_calculated"))
        .join(source_columns, COLUMN_KEY, "left")
        .filter(
            F.col("has_column").isNull()
            | ~F.col("data_type").eqNullSafe(F.col("new_type"))
        )
    )
    change = (
        F.when(F.col("has_table").isNull(), "deleted_table")
        .when(F.col("has_column").isNull(), "deleted_column")
        .otherwise("modified_column")
    )
    return drifted_columns.join(source_tables, TABLE_KEY, "left").select(
        "column_id",
        *COLUMN_KEY,
        change.alias("change"),
        F.col("data_type").alias("old_type"),
        "new_type",
        "model_name",
    )


def record_drift(drift: DataFrame, store: Store) -> DataFrame:
    """Store the drift of all projects and return it.

    A project's changes are appended to ``drift_changes`` as a new numbered change set unless they match its
    latest one. ``drift_status`` tracks which change kinds in each project's latest set are ``unresolved``;
    the list is cleared once a project has no drift. Detecting the same set again does not reopen resolved kinds.
    """
    drift = checkpoint(drift)
    drift_summary = drift.groupBy("project_id").agg(
        fingerprint(*drift.columns).alias("found"),
        F.sort_array(F.collect_set("change")).alias("kinds"),
    )
    with store.update() as version:
        is_new = F.col("found").isNotNull() & ~F.col("found").eqNullSafe(
            F.col("fingerprint")
        )
        unresolved = F.when(is_new, F.col("kinds")).when(
            F.col("found").isNotNull(), F.col("unresolved")
        )
        status = (
            _read_drift_status(version)
            .join(drift_summary, "project_id", "full")
            .select(
                "project_id",
                (F.coalesce("set_no", F.lit(0)) + is_new.cast("int")).alias("set_no"),
                F.coalesce("found", "fingerprint").alias("fingerprint"),
                F.coalesce(unresolved, F.array()).alias("unresolved"),
                is_new.alias("is_new"),
            )
        )
        new_change_sets = (
            version.replace("drift_status", status)
            .filter("is_new")
            .select("project_id", "set_no")
        )
        if not new_change_sets.isEmpty():
            version.append("drift_changes", drift.join(new_change_sets, "project_id"))
    return drift


def analyse_drift_impact(
    drift: DataFrame, columns: DataFrame, relations: DataFrame
) -> DataFrame:
    """Return the relationships and calculated fields affected by each model's drifted columns.

    A calculated field is affected if it reads a drifted column or traverses a relationship defined on one.
    """
    change_key = ["project_id", "model_name", "change"]
    affected = _find_direct_dependants(columns, relations).join(
        drift.select("column_id", *change_key), "column_id"
    )
    return affected.select(*change_key, "resource_kind", "resource_id").distinct()


def remove_deleted_objects(
    model: ModelTables, catalog: DataFrame, kinds: Sequence[str] = DELETION_KINDS
) -> ModelTables:
    """Return the model tables with deleted source tables and columns, and their direct dependants, removed."""
    unsupported_kinds = sorted(set(kinds) - set(DELETION_KINDS))
    if unsupported_kinds:
        raise ValueError(
            f"Only deletions can be resolved automatically, not {', '.join(unsupported_kinds)}"
        )
    columns, relations = model
    deleted_ids = checkpoint(
        detect_drift(columns, catalog)
        .filter(F.col("change").isin(*kinds))
        .select("column_id")
    )
    field_deps = _find_direct_dependants(columns, relations).filter(
        F.col("resource_kind") == "calculated_field"
    )
    removal_dfs = [
        deleted_ids,
        field_deps.join(deleted_ids, "column_id", "left_semi").select(
            F.col("resource_id").alias("column_id")
        ),
    ]
    if "deleted_table" in kinds:
        source_tables = repartition_for_skew_join(catalog.select(*TABLE_KEY).distinct())
        removal_dfs.append(
            columns.filter("is_calculated")
            .join(source_tables, TABLE_KEY, "left_anti")
            .select("column_id")
        )
    ids_to_remove = checkpoint(union_by_name(*removal_dfs))

    for endpoint_col in ("from_column_id", "to_column_id"):
        relations = relations.join(
            ids_to_remove.toDF(endpoint_col), endpoint_col, "left_anti"
        )
    retained_columns = columns.join(ids_to_remove, "column_id", "left_anti")
    return ModelTables(
        retained_columns.select(*columns.columns),
        relations.select(*model.relations.columns),
    )


def resolve_drift(
    model: ModelTables,
    catalog: DataFrame,
    store: Store,
    kinds: Sequence[str] = DELETION_KINDS,
) -> ModelTables:
    """Atomically publish the cleaned ``model_columns`` and ``model_relations`` and mark ``kinds`` as resolved."""
    cleaned = remove_deleted_objects(model, catalog, kinds)
    with store.update() as version:
        if "drift_status" in version:
            unresolved = F.array_except("unresolved", F.lit(list(kinds)))
            version.replace(
                "drift_status",
                version.read("drift_status").withColumn("unresolved", unresolved),
            )
        return ModelTables(
            version.replace("model_columns", cleaned.columns),
            version.replace("model_relations", cleaned.relations),
        )


def _read_drift_status(version: Version) -> DataFrame:
    if "drift_status" in version:
        return version.read("drift_status")
    return create_literal_df(version.store.spark, [], _STATUS_SCHEMA)


def _find_direct_dependants(columns: DataFrame, relations: DataFrame) -> DataFrame:
    """Pair each ``column_id`` with the relationships and calculated fields that directly depend on it."""
    endpoints = relations.select(
        "relation_id",
        F.explode(F.array("from_column_id", "to_column_id")).alias("end_id"),
    )
    fields = parse_calculated_fields(columns)
    traversals = fields.select(
        "column_id", F.explode("crosses").alias("relation_id")
    ).join(endpoints, "relation_id")
    dependency_dfs = [
        endpoints.select("end_id", F.lit("relationship"), "relation_id"),
        fields.select("reads", F.lit("calculated_field"), "column_id"),
        traversals.select("end_id", F.lit("calculated_field"), "column_id"),
    ]
    return union_by_name(
        *[df.toDF("column_id", "resource_kind", "resource_id") for df in dependency_dfs]
    )
