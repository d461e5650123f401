"""Modelling jobs that read a directory of tables. ``output`` is the path a job writes its tables to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from facetwise.modeling import drift
from facetwise.modeling.column_sync import sync_columns
from facetwise.modeling.dictionary import export_dictionary
from facetwise.modeling.lineage import resolve_evaluation_order, build_field_expressions
from facetwise.modeling.manifests import assemble_manifests, extract_manifest_columns
from facetwise.modeling.onboarding import (
    onboard_tables,
    infer_relations_from_foreign_keys,
)
from facetwise.operators.joins import union_by_name
from facetwise.sources.store import Store
from facetwise.sources.tables import read_table, read_tables
from facetwise.sources.workspace import new_scratch_path


def onboard_source_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a model for every unmodelled source table, and return the columns of those tables."""
    store = Store(spark, output or new_scratch_path(spark, "models"))
    return onboard_tables(
        *read_tables(spark, data_dir, "source_catalog", "model_columns"), store
    )


def suggest_relations_from_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relationships implied by source foreign keys that are missing from the models."""
    return infer_relations_from_foreign_keys(
        *read_tables(
            spark, data_dir, "source_catalog", "model_columns", "model_relations"
        )
    )


def schema_drift_detect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect and record the deleted tables, deleted columns and type changes of every project."""
    drift_df = drift.detect_drift(
        *read_tables(spark, data_dir, "model_columns", "source_catalog")
    )
    return drift.record_drift(
        drift_df, Store(spark, output or new_scratch_path(spark, "models"))
    ).drop("model_name")


def schema_drift_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relationships and calculated fields affected by each model's schema drift."""
    columns, relations, catalog = read_tables(
        spark, data_dir, "model_columns", "model_relations", "source_catalog"
    )
    return drift.analyse_drift_impact(
        drift.detect_drift(columns, catalog), columns, relations
    )


def schema_drift_resolve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove objects that no longer exist in the sources from all models, and return the remaining objects."""
    model_tables = drift.ModelTables(
        *read_tables(spark, data_dir, "model_columns", "model_relations")
    )
    store = Store(spark, output or new_scratch_path(spark, "models"))
    columns, relations = drift.resolve_drift(
        model_tables, read_table(spark, data_dir, "source_catalog"), store
    )
    column_kind = F.when(F.col("is_calculated"), "calculated_field").otherwise("column")
    remaining_dfs = [
        columns.select(column_kind, "column_id", "project_id"),
        relations.select(F.lit("relationship"), "relation_id", "project_id"),
    ]
    return union_by_name(
        *[df.toDF("resource_kind", "resource_id", "project_id") for df in remaining_dfs]
    )


def model_column_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync every model's columns with its source table, excluding technical columns prefixed with ``_``."""
    columns, catalog = read_tables(spark, data_dir, "model_columns", "source_catalog")
    store = Store(spark, output or new_scratch_path(spark, "models"))
    return sync_columns(
        columns, catalog, ~F.col("source_column").startswith("_"), store
    )


def calculated_field_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calculated field's dependency depth and source column, or flag it as broken or cyclic."""
    return resolve_evaluation_order(read_table(spark, data_dir, "model_columns"))


def calculated_field_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each calculated field's stored id path to a manifest expression, or report why that failed."""
    return build_field_expressions(
        *read_tables(spark, data_dir, "model_columns", "model_relations")
    )


def build_manifests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deployable manifest for every project, and return the columns those manifests declare."""
    store = Store(spark, output or new_scratch_path(spark, "models"))
    columns, relations = read_tables(
        spark, data_dir, "model_columns", "model_relations"
    )
    return extract_manifest_columns(assemble_manifests(columns, relations, store))
