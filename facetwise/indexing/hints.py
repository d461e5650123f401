"""Infer the fields of nested and JSON columns so that generated SQL can reference them.

Fields are stored in a column's manifest properties under ``json_fields`` or, for a struct, array or map, under
``nested_fields``, as an object with each field's ``path`` and ``type``. ``json_type`` marks a string column as
containing objects (``JSON``) or arrays (``JSON_ARRAY``). Deploying the manifest adds these hints to the DDL.
"""

import copy
import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from facetwise.functions import quote
from facetwise.operators.joins import union_by_name
from facetwise.plans.layer import SemanticLayer
from facetwise.plans.manifest import Manifest, Model
from facetwise.sources.tables import create_literal_df
from facetwise.sources.workspace import checkpoint

# The manifest is a single document. Exceeding this limit indicates that a column uses data values as keys.
MAX_FIELDS = 100_000

_ROOT_PATH = "$"
_JSON_TYPE_NAMES = {
    list: "array",
    bool: "boolean",
    float: "number",
    dict: "object",
    str: "string",
}
_COLUMN_KEY = ["model_name", "column_name", "is_json"]
_TEXTS_SCHEMA = "model_name string, column_name string, is_json boolean, text string"
_COUNTS_SCHEMA = "model_name string, column_name string, is_json boolean, path string, kind string, count bigint"


class HintedManifest(NamedTuple):
    """A manifest with field hints, plus the inferred ``fields`` with their ``value_count`` and ``kinds``."""

    manifest: dict[str, Any]
    fields: DataFrame


def add_field_hints(
    spark: SparkSession,
    manifest: Mapping[str, Any],
    tables: Mapping[str, DataFrame] | None = None,
) -> HintedManifest:
    """Scan all rows of the models' nested and ``JSON`` columns and add the inferred fields to the manifest.

    Paths consist of ``.name`` and ``[*]`` segments. A path's type is the most frequent type among its non-null
    values, with ties broken alphabetically. Strings that are not a JSON object or array are skipped. Hints
    already declared in the manifest are preserved.
    """
    layer = SemanticLayer(spark, Manifest.from_json(manifest), tables)
    json_dfs = [
        df
        for model in layer.manifest.models
        if (df := _extract_json_texts(layer, model)) is not None
    ]
    type_counts_df = (
        union_by_name(create_literal_df(spark, [], _TEXTS_SCHEMA), *json_dfs)
        .dropna()
        .mapInArrow(_count_value_types, _COUNTS_SCHEMA)
    )
    fields_df = checkpoint(
        type_counts_df.groupBy(*_COLUMN_KEY, "path", "kind")
        .agg(F.sum("count").alias("count"))
        .groupBy(*_COLUMN_KEY, "path")
        .agg(
            F.sum("count").alias("value_count"),
            F.sort_array(F.collect_list("kind")).alias("kinds"),
            F.min_by("kind", F.struct(-F.col("count"), "kind")).alias("field_type"),
        )
    )
    if fields_df.count() > MAX_FIELDS:
        widest = (
            fields_df.groupBy(*_COLUMN_KEY).count().orderBy(F.desc("count")).first()
        )
        raise ValueError(
            f"{widest.model_name}.{widest.column_name} has {widest['count']} fields; hide that column"
        )

    fields_by_column = defaultdict(list)
    for field in fields_df.orderBy("path").collect():
        fields_by_column[field.model_name, field.column_name].append(field)
    hinted_manifest = copy.deepcopy(dict(manifest))
    for model in hinted_manifest.get("models") or []:
        for column in model.get("columns") or []:
            if column_fields := fields_by_column.get((model["name"], column["name"])):
                column["properties"] = _merge_hints(
                    column.get("properties") or {}, *column_fields
                )
    return HintedManifest(
        hinted_manifest, fields_df.filter(F.col("path") != _ROOT_PATH).drop("is_json")
    )


def _extract_json_texts(layer: SemanticLayer, model: Model) -> DataFrame | None:
    """Unpivot the model's visible nested and JSON columns into JSON strings in one scan; None if there are none."""
    df = layer.stored_values(model.name)

    def build_struct(name: str, is_json: bool, text: Column) -> Column:
        return F.struct(
            F.lit(model.name), F.lit(name), F.lit(is_json), text.alias("text")
        )

    structs = []
    for field in (field for field in model.stored_columns if not field.hidden):
        data_type = df.schema[field.name].dataType
        value = F.col(quote(field.name))
        if isinstance(data_type, (StructType, ArrayType, MapType, VariantType)):
            structs.append(
                build_struct(
                    field.name, isinstance(data_type, VariantType), F.to_json(value)
                )
            )
        elif isinstance(data_type, StringType) and (
            field.type or ""
        ).upper().startswith("JSON"):
            structs.append(build_struct(field.name, True, value))
    return (
        df.select(F.inline(F.array(*structs))).toDF(*_COLUMN_KEY, "text")
        if structs
        else None
    )


def _count_value_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the values in each batch by path and JSON type. Duplicate strings are parsed only once."""
    # ``int`` rejects the constants NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(parse_int=float, parse_constant=int)
    for batch in batches:
        counts = Counter()
        distinct_texts = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        for *column_key, text, occurrences in zip(*distinct_texts.to_pydict().values()):
            try:
                document = decoder.decode(text)
            except (ValueError, RecursionError):
                continue
            if isinstance(document, (dict, list)):
                for path, json_type in _iter_path_types(document):
                    counts[*column_key, path, json_type] += occurrences
        if counts:
            column_names = [*_COLUMN_KEY, "path", "kind", "count"]
            yield pa.record_batch(
                [*map(pa.array, zip(*counts)), pa.array(counts.values())],
                names=column_names,
            )


def _iter_path_types(document: dict | list) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every non-null value."""
    stack = [(_ROOT_PATH, document)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{path}.{name.encode(errors='replace').decode()}", member)
                for name, member in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[*]", element) for element in value]
        if value is not None:
            yield path, _JSON_TYPE_NAMES[type(value)]


def _merge_hints(properties: dict[str, Any], root: Row, *fields: Row) -> dict[str, Any]:
    hints_key = "json_fields" if root.is_json else "nested_fields"
    declared_hints = properties.get(hints_key) or {}
    declared_hints = (
        json.loads(declared_hints)
        if isinstance(declared_hints, str)
        else declared_hints
    )
    declared_paths = {hint.get("path", name) for name, hint in declared_hints.items()}
    inferred_hints = {
        field.path: {"path": field.path, "type": field.field_type}
        for field in fields
        if field.path not in declared_paths
    }
    json_type_hint = (
        {"json_type": "JSON_ARRAY" if root.field_type == "array" else "JSON"}
        if root.is_json
        else {}
    )
    return json_type_hint | properties | {hints_key: declared_hints | inferred_hints}
