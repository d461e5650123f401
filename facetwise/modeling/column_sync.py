"""Sync model columns with a new selection of source columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.modeling import COLUMN_KEY, TABLE_KEY
from facetwise.modeling.onboarding import column_declaration, assign_column_ids
from facetwise.operators.joins import repartition_for_skew_join, union_by_name
from facetwise.sources.store import Store
from facetwise.sources.workspace import checkpoint

_MODEL_COLUMN_KEY = ["project_id", "model_name", "source_table", "source_column"]


def detect_column_changes(
    columns: DataFrame, catalog: DataFrame, is_selected: Column
) -> DataFrame:
    """Return the ``create``, ``delete`` and ``retype`` actions that sync each model with the selected catalog columns.

    Models whose source table is missing from the catalog are skipped; drift resolution handles them.
    """
    declaration = F.struct(
        *[value.alias(name) for name, value in column_declaration().items()]
    )
    desired_columns = (
        catalog.filter(is_selected)
        .select(
            *COLUMN_KEY,
            F.col("data_type").alias("source_type"),
            declaration.alias("declaration")
        )
        .distinct()
        .join(
            repartition_for_skew_join(
                columns.select(*TABLE_KEY, "model_name").distinct()
            ),
            TABLE_KEY,
        )
    )
    existing_columns = (
        columns.filter(~F.col("is_calculated"))
        .join(
            repartition_for_skew_join(catalog.select(*TABLE_KEY).distinct()),
            TABLE_KEY,
            "left_semi",
        )
        .select(*_MODEL_COLUMN_KEY, "column_id", "data_type")
    )
    action = (
        F.when(F.col("column_id").isNull(), "create")
        .when(F.col("declaration").isNull(), "delete")
        .when(~F.col("data_type").eqNullSafe(F.col("source_type")), "retype")
    )
    return (
        existing_columns.join(desired_columns, _MODEL_COLUMN_KEY, "full")
        .withColumns({"action": action, "new_type": F.col("declaration.data_type")})
        .filter(F.col("action").isNotNull())
        .select(*_MODEL_COLUMN_KEY, "column_id", "action", "new_type", "declaration")
    )


def sync_columns(
    columns: DataFrame, catalog: DataFrame, is_selected: Column, store: Store
) -> DataFrame:
    """Publish ``model_columns`` with the changes applied and return the changes. Existing ids are preserved."""
    changes = checkpoint(detect_column_changes(columns, catalog, is_selected))
    retained_columns = (
        columns.join(
            changes.select("column_id", "action", "new_type").dropna(
                subset="column_id"
            ),
            "column_id",
            "left",
        )
        .filter(~F.col("action").eqNullSafe("delete"))
        .withColumn("data_type", F.coalesce("new_type", "data_type"))
        .select(*columns.columns)
    )
    new_columns = changes.filter(F.col("action") == "create").select(
        *_MODEL_COLUMN_KEY, "declaration.*", F.lit(False).alias("is_calculated")
    )
    store.save(
        "model_columns",
        union_by_name(retained_columns, assign_column_ids(new_columns, columns)),
    )
    return changes.drop("declaration")
