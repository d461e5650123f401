"""Export manifests as an editable CSV data dictionary and merge the edits back."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.functions import json, quote
from facetwise.functions.arrays import collect_ordered_list
from facetwise.functions.text import empty_to_null, null_to_empty
from facetwise.indexing.deployments import live_submissions
from facetwise.sources.csv import read_csv, read_header, write_csv
from facetwise.sources.store import Store
from facetwise.sources.workspace import checkpoint

# Schema of a dictionary row. Each row identifies its model by either table_name or source_table.
EDIT_COLUMNS = {
    "project_id": "bigint",
    "table_name": "string",
    "source_table": "string",
    "table_alias": "string",
    "table_description": "string",
    "column_name": "string",
    "column_alias": "string",
    "column_description": "string",
    "ordinal_position": "int",
}


class MergeResult(NamedTuple):
    """Each project's updated JSON (``manifests``) and the final descriptions of matched columns (``described``)."""

    manifests: DataFrame
    described: DataFrame


def build_dictionary_rows(manifests: DataFrame) -> DataFrame:
    """Flatten parsed manifests into one row per model column."""
    models = manifests.select("project_id", F.explode("models").alias("model"))
    columns = models.select(
        "project_id",
        *_metadata_columns("model", "table"),
        F.explode("model.columns").alias("column"),
    )
    return columns.select("*", *_metadata_columns("column", "column")).drop("column")


def export_dictionary(
    manifests: DataFrame, path: str, partition_by_project: bool = False
) -> DataFrame:
    """Write the dictionary as CSV and return the data read back from ``path``.

    ``project_id`` is the first CSV column, or the partition column if ``partition_by_project`` is set.
    """
    dictionary_df = build_dictionary_rows(manifests)
    write_csv(dictionary_df, path, ["project_id"] if partition_by_project else [])
    return read_csv(dictionary_df.sparkSession, path, dictionary_df.schema).select(
        *dictionary_df.columns
    )


def read_edits(spark: SparkSession, path: str) -> DataFrame:
    """Read an edited dictionary containing a subset of ``EDIT_COLUMNS``, in any order."""
    header = read_header(spark, path)
    if not {"project_id", "column_name"} <= set(header) or not {
        "table_name",
        "source_table",
    } & set(header):
        raise ValueError(
            f"{path} needs project_id, column_name and one of table_name and source_table"
        )
    edits = read_csv(
        spark,
        path,
        ", ".join(
            f"{quote(name)} {EDIT_COLUMNS.get(name, 'string')}" for name in header
        ),
    )
    missing_columns = EDIT_COLUMNS.keys() - {*header, "table_name", "source_table"}
    return edits.withColumns(
        {name: F.lit(None).cast(EDIT_COLUMNS[name]) for name in sorted(missing_columns)}
    )


def merge_dictionary(deployments: DataFrame, edits: DataFrame) -> MergeResult:
    """Apply the non-empty aliases and descriptions in ``edits`` to each project's ``manifest`` JSON string.

    A table's alias and description come from its first row. Rows for unknown tables or columns are
    ignored, and all other manifest fields are preserved.
    """
    parsed = checkpoint(
        deployments.select(
            "project_id", json.parse_object("manifest").alias("document")
        )
    )
    documents = parsed.filter(F.col("document").isNotNull())
    models = documents.select(
        "project_id",
        F.posexplode(json.get_array("document", "$.models")).alias("place", "model"),
    )
    edited_models = checkpoint(_apply_model_edits(models, edits))
    return MergeResult(
        _rebuild_manifests(documents, edited_models),
        _extract_column_descriptions(edited_models),
    )


def apply_dictionary(deployment_log: DataFrame, path: str, store: Store) -> DataFrame:
    """Merge the CSV dictionary at ``path`` into the live manifests of a deployment log, without modifying the log.

    Publishes the result as ``merged_manifests`` and returns the descriptions of the columns matched by an edit.
    """
    merged = merge_dictionary(
        live_submissions(deployment_log), read_edits(deployment_log.sparkSession, path)
    )
    store.save("merged_manifests", merged.manifests)
    return merged.described


def _apply_model_edits(models: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits to each ``model`` and list the columns matched by an edit in ``lined``."""
    table_ref = json.get_member(
        "model", "$.tableReference", "struct<schema:string,table:string>"
    )
    key_exprs = {
        "table_name": json.get_member("model", "$.name", "string"),
        "source_table": F.concat(table_ref["schema"], F.lit("."), table_ref["table"]),
    }
    join_key = "table_name" if "table_name" in edits.columns else "source_table"

    def get_edit(column: Column) -> Column:
        return F.try_element_at("lines", json.get_member(column, "$.name", "string"))

    edited_columns = F.transform(
        json.get_array("model", "$.columns"),
        lambda column: _merge_properties(column, get_edit(column)),
    )
    updated_model = json.with_member("model", "columns", F.to_variant_object("columns"))
    return (
        models.withColumn(join_key, key_exprs[join_key])
        .join(_group_edits_by_table(edits, join_key), ["project_id", join_key], "left")
        .withColumn("columns", F.when(F.col("lines").isNotNull(), edited_columns))
        .withColumn(
            "model",
            F.when(F.col("columns").isNotNull(), updated_model).otherwise(
                F.col("model")
            ),
        )
        .select(
            "project_id",
            "place",
            _merge_properties(F.col("model"), F.col("table")).alias("model"),
            F.filter("columns", lambda column: get_edit(column).isNotNull()).alias(
                "lined"
            ),
        )
    )


def _rebuild_manifests(documents: DataFrame, models: DataFrame) -> DataFrame:
    """Serialize each document to ``manifest`` JSON, rebuilding its models array from ``models``."""
    models_json = F.format_string(
        "[%s]",
        F.array_join(collect_ordered_list(F.to_json("model"), "place"), ",", "null"),
    )
    updated_document = json.replace_member(
        "document", ["models"], F.parse_json("models")
    )
    manifest = F.to_json(
        F.when(F.col("models").isNotNull(), updated_document).otherwise(
            F.col("document")
        )
    )
    models_by_project = models.groupBy("project_id").agg(models_json.alias("models"))
    return documents.join(models_by_project, "project_id", "left").select(
        "project_id", manifest.alias("manifest")
    )


def _extract_column_descriptions(models: DataFrame) -> DataFrame:
    def get_string(json_col: str, path: str) -> Column:
        return null_to_empty(json.get_member(json_col, f"$.{path}", "string"))

    columns = models.select(
        "project_id",
        get_string("model", "name").alias("model_name"),
        get_string("model", "properties.description").alias("table_description"),
        F.explode("lined").alias("column"),
    )
    return columns.select(
        "project_id",
        "model_name",
        get_string("column", "name").alias("column_name"),
        "table_description",
        get_string("column", "properties.description").alias("column_description"),
    )


def _metadata_columns(struct_col: str, prefix: str) -> list[Column]:
    field_paths = {
        "name": "name",
        "alias": "properties.displayName",
        "description": "properties.description",
    }
    return [
        null_to_empty(f"{struct_col}.{path}").alias(f"{prefix}_{name}")
        for name, path in field_paths.items()
    ]


def _group_edits_by_table(edits: DataFrame, table_key: str) -> DataFrame:
    """Group edits by ``table_key`` into new table properties and a map of column name to new properties."""

    def to_properties_json(property_cols: Mapping[str, str]) -> Column:
        return F.to_json(
            F.struct(
                *[
                    empty_to_null(col_name).alias(name)
                    for name, col_name in property_cols.items()
                ]
            )
        )

    table_properties = to_properties_json(
        {"displayName": "table_alias", "description": "table_description"}
    )
    column_properties = to_properties_json(
        {"displayName": "column_alias", "description": "column_description"}
    )
    edit = F.struct(
        "ordinal_position",
        "column_name",
        table_properties.alias("table"),
        column_properties.alias("own"),
    )
    return (
        edits.dropna(subset=[table_key, "column_name"])
        .groupBy("project_id", table_key, "column_name")
        .agg(F.min(edit).alias("line"))
        .groupBy("project_id", table_key)
        .agg(
            F.min("line")["table"].alias("table"),
            F.map_from_entries(
                F.collect_list(F.struct("column_name", "line.own"))
            ).alias("lines"),
        )
    )


def _merge_properties(target: Column, properties_json: Column) -> Column:
    """Merge the JSON string ``properties_json`` into the existing properties of a model or column."""
    merged = json.merge_objects(
        json.get_member(target, "$.properties"), F.parse_json(properties_json)
    )
    return F.when(
        properties_json != "{}", json.with_member(target, "properties", merged)
    ).otherwise(target)
