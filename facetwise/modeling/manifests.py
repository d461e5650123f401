"""Assemble each project's models, relationships and calculated fields into a deployable manifest."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwise.functions.arrays import array_or_empty, collect_ordered_list
from facetwise.functions.text import empty_to_null
from facetwise.modeling import DEFAULT_TYPE
from facetwise.modeling.lineage import (
    MODEL,
    build_field_expressions,
    build_relation_handles,
    get_valid_relations,
)
from facetwise.operators.joins import union_by_name
from facetwise.sources.store import Store
from facetwise.sources.workspace import checkpoint

_RELATION_PROPERTIES_SCHEMA = "properties: struct<relationId: bigint>"
_MANIFEST_SCHEMA = f"""
    models array<struct<name: string, columns: array<struct<
        name: string, type: string, isCalculated: boolean, expression: string, relationship: string, {_RELATION_PROPERTIES_SCHEMA}>>>>,
    relationships array<struct<condition: string, {_RELATION_PROPERTIES_SCHEMA}>>
"""


def assemble_manifests(
    columns: DataFrame,
    relations: DataFrame,
    store: Store,
    catalog: str = "main",
    schema: str = "public",
) -> DataFrame:
    """Write and return the ``manifests`` table: one JSON ``manifest`` per project, the input to :func:`deploy`.

    Each model lists its source columns, then one column per relationship endpoint, then its calculated
    fields. Relations with an endpoint outside their project and fields with unresolvable lineage are
    written to the ``set_aside`` table with a ``reason``.
    """
    valid_relations = checkpoint(
        _ensure_unique_relation_names(get_valid_relations(columns, relations))
    )
    handles = checkpoint(build_relation_handles(columns, valid_relations))
    fields = checkpoint(build_field_expressions(columns, relations, handles))

    calculated_columns = columns.join(
        fields.filter("problem IS NULL").select("column_id", "expression"), "column_id"
    )
    rename_expr = F.when(
        F.col("source_column") != F.col("column_name"),
        F.format_string('"%s"', "source_column"),
    )
    all_columns = union_by_name(
        columns.filter(~F.col("is_calculated")).withColumns(
            {"part": F.lit(0), "expression": rename_expr.otherwise("")}
        ),
        handles.join(
            valid_relations.select("relation_id", "relation_name"), "relation_id"
        ).withColumns(
            {
                "part": F.lit(1),
                "data_type": F.col("other_model"),
                "is_calculated": F.lit(False),
            }
        ),
        calculated_columns.withColumn("part", F.lit(2)),
    )
    column_lists = all_columns.groupBy(*MODEL).agg(
        collect_ordered_list(_column(), "part", "column_id", "place").alias("columns")
    )
    models = (
        _build_model_headers(columns)
        .join(column_lists, MODEL, "left")
        .withColumns(
            {"name": F.col("model_name"), "columns": array_or_empty("columns")}
        )
        .groupBy("project_id")
        .agg(
            collect_ordered_list(
                F.struct("name", "tableReference", "primaryKey", "columns"), "first_id"
            ).alias("models")
        )
    )
    relationships = valid_relations.groupBy("project_id").agg(
        collect_ordered_list(_relationship_struct(), "relation_id").alias(
            "relationships"
        )
    )
    manifest = F.struct(
        F.lit(catalog).alias("catalog"),
        F.lit(schema).alias("schema"),
        "models",
        array_or_empty("relationships").alias("relationships"),
    )

    invalid_relations = relations.join(valid_relations, "relation_id", "left_anti")
    rejected_dfs = [
        invalid_relations.select(
            "project_id", F.lit("relationship"), "relation_id", F.lit("unknown_end")
        ),
        fields.filter("problem IS NOT NULL").select(
            "project_id", F.lit("calculated_field"), "column_id", "problem"
        ),
    ]
    with store.update() as version:
        column_names = ("project_id", "resource_kind", "resource_id", "reason")
        version.replace(
            "set_aside", union_by_name(*[df.toDF(*column_names) for df in rejected_dfs])
        )
        manifests = models.join(relationships, "project_id", "left").select(
            "project_id", F.lit(version.number + 1).cast("bigint"), F.to_json(manifest)
        )
        return version.replace(
            "manifests", manifests.toDF("project_id", "deploy_id", "manifest")
        )


def extract_manifest_columns(manifests: DataFrame) -> DataFrame:
    """Flatten manifests to one row per column. Relationship columns include their join ``condition``."""
    parsed = manifests.select(
        "project_id", F.inline(F.array(F.from_json("manifest", _MANIFEST_SCHEMA)))
    )
    conditions = parsed.select(F.inline("relationships")).select(
        "properties.relationId", "condition"
    )
    kind = (
        F.when(F.col("relationship").isNotNull(), "relationship")
        .when(F.col("isCalculated"), "calculated")
        .otherwise("source")
    )
    exploded = (
        parsed.select("project_id", F.inline("models").alias("model_name", "columns"))
        .select(*MODEL, F.posexplode("columns").alias("place", "column"))
        .select(
            *MODEL,
            (F.col("place") + 1).alias("position"),
            "column.*",
            "column.properties.relationId",
        )
    )
    is_handle = F.col("relationId").isNotNull()
    return union_by_name(
        exploded.filter(~is_handle),
        exploded.filter(is_handle).join(conditions, "relationId"),
    ).select(
        *MODEL,
        "position",
        kind.alias("kind"),
        F.col("name").alias("column_name"),
        F.col("type").alias("data_type"),
        "expression",
        "condition",
    )


def _ensure_unique_relation_names(relations: DataFrame) -> DataFrame:
    """Make missing or duplicate names unique using the relation id, since columns reference relationships by name."""
    name = F.coalesce(
        empty_to_null("relation_name"), F.format_string("relation_%d", "relation_id")
    )
    is_first = F.col("relation_id") == F.min("relation_id").over(
        Window.partitionBy("project_id", F.lower(name))
    )
    return relations.withColumn(
        "relation_name", F.concat_ws("_", name, F.when(~is_first, F.col("relation_id")))
    )


def _build_model_headers(columns: DataFrame) -> DataFrame:
    table = F.min_by("source_table", "column_id")
    table_reference = F.struct(
        empty_to_null(F.regexp_extract(table, r"^([^.]*)\.", 1)).alias("schema"),
        F.regexp_replace(table, r"^[^.]*\.", "").alias("table"),
    )
    primary_key = F.min_by(
        "column_name",
        F.when(F.col("is_pk") & ~F.col("is_calculated"), F.col("column_id")),
    )
    return columns.groupBy(*MODEL).agg(
        table_reference.alias("tableReference"),
        primary_key.alias("primaryKey"),
        F.min("column_id").alias("first_id"),
    )


def _column() -> Column:
    return F.struct(
        F.col("column_name").alias("name"),
        F.coalesce("data_type", F.lit(DEFAULT_TYPE)).alias("type"),
        F.col("not_null").eqNullSafe(True).alias("notNull"),
        F.col("is_calculated").alias("isCalculated"),
        "expression",
        F.col("relation_name").alias("relationship"),
        F.struct("description", F.col("relation_id").alias("relationId")).alias(
            "properties"
        ),
    )


def _relationship_struct() -> Column:
    endpoint_cols = [
        f"{side}.{name}"
        for side in ("from", "to")
        for name in ("model_name", "column_name")
    ]
    return F.struct(
        F.col("relation_name").alias("name"),
        F.array("from.model_name", "to.model_name").alias("models"),
        F.col("join_type").alias("joinType"),
        F.format_string('"%s".%s = "%s".%s', *endpoint_cols).alias("condition"),
        F.struct(F.col("relation_id").alias("relationId")).alias("properties"),
    )
