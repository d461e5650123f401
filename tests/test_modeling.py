"""Tests for onboarding, column sync, schema drift, lineage and the data dictionary, using synthetic projects."""

import json
from collections import defaultdict
from contextlib import suppress

import pytest
from pyspark.sql import functions as F

from facetwise import Manifest, SemanticLayer
from facetwise.modeling import drift, queries
from facetwise.modeling.column_sync import sync_columns
from facetwise.modeling.lineage import resolve_evaluation_order, build_field_expressions
from facetwise.modeling.manifests import assemble_manifests
from facetwise.modeling.onboarding import onboard_tables
from tests.comparing import sort_values, rows, read_table_rows

CATALOG_SCHEMA = "project_id bigint, source_table string, source_column string, data_type string, is_nullable string, is_pk boolean"
COLUMN_SCHEMA = (
    "column_id bigint, project_id bigint, model_name string, column_name string, source_table string, "
    "source_column string, data_type string, is_calculated boolean, lineage string, aggregation string"
)
RELATION_SCHEMA = (
    "relation_id bigint, project_id bigint, from_column_id bigint, to_column_id bigint"
)


def column(column_id, table, name, data_type="INT", project=1):
    return column_id, project, table, name, table, name, data_type, False, None, None


def field(column_id, table, lineage, project=1):
    return (
        column_id,
        project,
        table,
        f"f{column_id}",
        table,
        f"f{column_id}",
        "INT",
        True,
        lineage,
        "SUM",
    )


def test_onboarding_quarantines_tables_with_name_collisions_and_continues_id_sequence(
    frame, store
):
    sources = [
        ("old", "id"),
        ("s.new", "2nd id"),
        ("s.new", "2nd id"),
        ("bad", "a b"),
        ("bad", "a-b"),
        ("bad", "c"),
    ]
    catalog = frame(
        CATALOG_SCHEMA, *[(1, table, name, "", "no", None) for table, name in sources]
    )
    onboard_tables(catalog, frame(COLUMN_SCHEMA, column(41, "old", "id")), store)
    new_columns = rows(
        store.read("new_columns"),
        "column_id",
        "model_name",
        "column_name",
        "data_type",
        "not_null",
    )
    assert new_columns == [(42, "s_new", "col_2nd_id", "string", True)]
    assert rows(store.read("new_models"), "model_name") == [("s_new",)]
    assert rows(store.read("set_aside"), "source_table", "source_column") == [
        ("bad", "a b"),
        ("bad", "a-b"),
    ]


def test_sync_preserves_ids_of_remaining_columns(frame, store):
    columns = frame(
        COLUMN_SCHEMA,
        *[
            column(column_id, "t", name)
            for column_id, name in enumerate(["same", "retyped", "dropped"], start=1)
        ],
        field(4, "t", "[1]"),
        column(5, "gone", "id"),
    )
    catalog = frame(
        CATALOG_SCHEMA,
        (1, "t", "same", "INT"),
        (1, "t", "retyped", "TEXT"),
        (1, "t", "new one", None),
    )
    sync_columns(columns, catalog, F.lit(True), store)
    assert rows(
        store.read("model_columns"), "column_id", "column_name", "data_type"
    ) == [
        (1, "same", "INT"),
        (2, "retyped", "TEXT"),
        (4, "f4", "INT"),
        (5, "id", "INT"),
        (6, "new_one", "string"),
    ]


def test_drift_is_recorded_once_per_change_set_and_resolved_when_no_longer_detected(
    frame, store
):
    columns = frame(COLUMN_SCHEMA, column(1, "t", "a"), column(2, "t", "b"))

    def run_drift_check(*source_columns):
        drift.record_drift(
            drift.detect_drift(
                columns,
                frame(CATALOG_SCHEMA, *[(1, "t", *row) for row in source_columns]),
            ),
            store,
        )
        return (
            rows(store.read("drift_status"), "set_no", "unresolved"),
            store.read("drift_changes").count(),
        )

    assert run_drift_check(("a", "INT")) == ([(1, ["deleted_column"])], 1)
    assert run_drift_check(("a", "INT"), ("added", "INT")) == (
        [(1, ["deleted_column"])],
        1,
    )
    assert run_drift_check(("a", "TEXT")) == (
        [(2, ["deleted_column", "modified_column"])],
        3,
    )
    drift.resolve_drift(
        drift.ModelTables(columns, frame(RELATION_SCHEMA)),
        frame(CATALOG_SCHEMA, (1, "t", "a", "TEXT")),
        store,
    )
    assert run_drift_check(("a", "TEXT")) == ([(2, ["modified_column"])], 3)
    assert run_drift_check(("a", "INT"), ("b", "INT")) == ([(2, [])], 3)


def test_resolve_drift_removes_direct_dependents_and_leaves_type_changes_unresolved(
    frame, store
):
    columns = frame(
        COLUMN_SCHEMA,
        column(1, "t", "id"),
        column(2, "u", "t_id"),
        column(3, "u", "amount"),
        field(4, "t", "[7, 3]"),
        field(5, "t", "[4]"),
    )
    model = drift.ModelTables(columns, frame(RELATION_SCHEMA, (7, 1, 1, 2)))
    catalog = frame(CATALOG_SCHEMA, (1, "t", "id", "TEXT"), (1, "u", "amount", "INT"))
    drift.record_drift(drift.detect_drift(columns, catalog), store)

    resolved = drift.resolve_drift(model, catalog, store)
    assert (
        rows(resolved.columns, "column_id") == [(1,), (3,), (5,)]
        and resolved.relations.isEmpty()
    )
    assert rows(store.read("drift_status"), "unresolved") == [(["modified_column"],)]
    assert rows(drift.remove_deleted_objects(resolved, catalog).columns) == rows(
        resolved.columns
    )
    with pytest.raises(ValueError, match="modified_column"):
        drift.resolve_drift(model, catalog, store, ["modified_column"])


def test_evaluation_order_handles_long_chains_cycles_and_broken_references(frame):
    chain = [field(column_id, "t", f"[{column_id - 1}]") for column_id in range(1, 40)]
    cyclic = [
        field(100, "t", "[101]"),
        field(101, "t", "[9, 100]"),
        field(102, "t", "[101]"),
        field(103, "t", "[103]"),
    ]
    broken = [
        field(200, "t", "[]"),
        field(201, "t", "[200]"),
        field(202, "t", "[0]", project=2),
    ]
    order = resolve_evaluation_order(
        frame(COLUMN_SCHEMA, column(0, "t", "id"), *chain, *cyclic, *broken)
    )
    assert rows(order, "column_id", "status", "depth", "root_column_id") == [
        *[(column_id, "ok", column_id, 0) for column_id in range(1, 40)],
        *[(column_id, "cyclic", None, None) for column_id in range(100, 104)],
        *[(column_id, "broken", None, None) for column_id in range(200, 203)],
    ]


def test_builds_path_expressions_from_lineage(frame):
    lineages = ["[1]", "[8, 9, 3]", "[9, 3]", "[8, 3]", "[77, 3]", "[8, 77]", "x"]
    fields = [field(10 + i, "a", lineage) for i, lineage in enumerate(lineages)]
    columns = frame(
        COLUMN_SCHEMA,
        column(1, "a", "id"),
        column(2, "b", "id"),
        column(3, "c", "net price"),
        *fields,
    )
    expressions = build_field_expressions(
        columns, frame(RELATION_SCHEMA, (8, 1, 1, 2), (9, 1, 3, 2))
    )
    assert [
        row.expression or row.problem
        for row in expressions.orderBy("column_id").collect()
    ] == [
        'SUM("id")',
        'SUM(b.c."net price")',
        "disconnected",
        "disconnected",
        "unknown_relationship",
        "unknown_column",
        "unreadable",
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_manifest_columns_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = {
        (row["project_id"], row["column_id"]): row
        for row in read_table_rows(data_dir, "model_columns")
    }
    models = defaultdict(list)
    relationship_columns = {}

    def add_column(row, kind, expression):
        data_type = "string" if row["data_type"] is None else row["data_type"]
        models[row["project_id"], row["model_name"]].append(
            (kind, row["column_name"], data_type, expression, None)
        )

    for _, row in sorted(columns.items()):
        if not row["is_calculated"]:
            add_column(
                row,
                "source",
                (
                    ""
                    if row["source_column"] == row["column_name"]
                    else f'"{row["source_column"]}"'
                ),
            )
    for relation in sorted(
        read_table_rows(data_dir, "model_relations"),
        key=lambda relation: relation["relation_id"],
    ):
        endpoints = [
            columns.get((relation["project_id"], relation[f"{side}_column_id"]))
            for side in ("from", "to")
        ]
        for from_column, to_column in (
            (endpoints, endpoints[::-1]) if all(endpoints) else ()
        ):
            model, to_model = (
                relation["project_id"],
                from_column["model_name"],
            ), to_column["model_name"]
            name = (
                f"{to_model}_{to_column['column_name']}"
                if any(entry[1] == to_model for entry in models[model])
                else to_model
            )
            condition = " = ".join(
                f'"{endpoint["model_name"]}".{endpoint["column_name"]}'
                for endpoint in endpoints
            )
            models[model].append(("relationship", name, to_model, None, condition))
            relationship_columns.setdefault(
                (*model, relation["relation_id"]), (name, to_model)
            )
    for (project, _), row in sorted(columns.items()):
        with suppress(TypeError, ValueError, KeyError):
            *relation_ids, target_id = (
                int(json.dumps(step)) for step in json.loads(row["lineage"])
            )
            model, path = row["model_name"], ""
            for relation_id in relation_ids:
                name, model = relationship_columns[project, model, relation_id]
                path += f"{name}."
            target_column = columns[project, target_id]
            if (
                row["is_calculated"]
                and row["aggregation"] is not None
                and target_column["model_name"] == model
            ):
                add_column(
                    row,
                    "calculated",
                    f'{row["aggregation"]}({path}"{target_column["column_name"]}")',
                )

    expected = [
        (*model, position, *entry)
        for model in models
        for position, entry in enumerate(models[model], start=1)
    ]
    assert rows(queries.build_manifests(spark, data_dir)) == sort_values(expected)


def test_assembled_manifest_is_queryable_and_reports_skipped_resources(
    spark, frame, store
):
    source_columns = [
        column(1, "buyer", "id"),
        column(2, "sale", "bought_by"),
        column(3, "sale", "paid_by"),
    ]
    columns = frame(
        COLUMN_SCHEMA,
        *source_columns,
        field(4, "buyer", "[9, 2]"),
        field(5, "buyer", "[7, 2]"),
    ).withColumns(
        {
            "is_pk": F.col("column_id") == 1,
            "not_null": F.col("column_id") == 2,
            "description": F.lit("Text"),
        }
    )
    relations = frame(
        RELATION_SCHEMA, (7, 1, 2, 404), (8, 1, 2, 1), (9, 1, 3, 1)
    ).withColumns({"relation_name": F.lit("twice"), "join_type": F.lit("MANY_TO_ONE")})
    manifest = Manifest.from_json(
        assemble_manifests(columns, relations, store).first().manifest
    )
    tables = {
        "buyer": frame("id int", (1,), (2,)),
        "sale": frame("bought_by int, paid_by int", (1, 2), (1, 2)),
    }
    assert rows(SemanticLayer(spark, manifest, tables).table("buyer")) == [
        (1, None),
        (2, 2),
    ]
    assert [relationship.name for relationship in manifest.relationships] == [
        "twice",
        "twice_9",
    ]
    assert rows(store.read("set_aside"), "resource_id", "reason") == [
        (5, "unknown_relationship"),
        (7, "unknown_end"),
    ]
