"""Create models and relationships from a data source's catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwise.functions.numbers import null_to_zero
from facetwise.functions.text import empty_to_null, sanitize_column_name
from facetwise.modeling import COLUMN_KEY, DEFAULT_TYPE, TABLE_KEY
from facetwise.operators.joins import repartition_for_skew_join
from facetwise.operators.ordered import with_row_number
from facetwise.sources.store import Store
from facetwise.sources.workspace import checkpoint


def column_declaration() -> dict[str, Column]:
    """Return the expressions that map a catalog row to a model column definition."""
    return {
        "column_name": sanitize_column_name("source_column"),
        "data_type": F.coalesce(empty_to_null("data_type"), F.lit(DEFAULT_TYPE)),
        "not_null": F.coalesce(F.lower("is_nullable") != "yes", F.lit(False)),
        "is_pk": F.coalesce("is_pk", F.lit(False)),
    }


def assign_column_ids(new_columns: DataFrame, existing_columns: DataFrame) -> DataFrame:
    """Assign sequential ids to new model columns, starting after the maximum id in ``existing_columns``."""
    max_id = existing_columns.select(null_to_zero(F.max("column_id"))).scalar()
    numbered = with_row_number(new_columns, [], [*COLUMN_KEY, "model_name"], "_number")
    return numbered.withColumn("column_id", max_id + F.col("_number")).drop("_number")


def find_unmodelled_columns(catalog: DataFrame, columns: DataFrame) -> DataFrame:
    """Return proposed column definitions for all source tables that have no model.

    ``name_clash`` flags columns of the same table whose sanitized names collide.
    """
    modelled_tables = repartition_for_skew_join(columns.select(*TABLE_KEY).distinct())
    proposed_columns = catalog.join(modelled_tables, TABLE_KEY, "left_anti").select(
        *COLUMN_KEY,
        F.translate("source_table", ".", "_").alias("model_name"),
        *[expr.alias(name) for name, expr in column_declaration().items()],
    )
    name_count = F.count("*").over(Window.partitionBy(*TABLE_KEY, "column_name"))
    return proposed_columns.distinct().withColumn("name_clash", name_count > 1)


def onboard_tables(catalog: DataFrame, columns: DataFrame, store: Store) -> DataFrame:
    """Write ``new_models`` and ``new_columns`` for the unmodelled tables, and return all their columns.

    Tables with a column name collision are skipped and listed in ``set_aside``. Existing models are not modified.
    """
    proposed_columns = checkpoint(find_unmodelled_columns(catalog, columns))
    conflicting_columns = proposed_columns.filter("name_clash")
    valid_columns = proposed_columns.join(
        conflicting_columns, TABLE_KEY, "left_anti"
    ).drop("name_clash")
    with store.update() as version:
        new_columns = version.replace(
            "new_columns",
            assign_column_ids(valid_columns, columns).withColumn(
                "is_calculated", F.lit(False)
            ),
        )
        version.replace(
            "new_models",
            new_columns.groupBy(*TABLE_KEY, "model_name").agg(
                F.count("*").alias("columns")
            ),
        )
        version.replace(
            "set_aside", conflicting_columns.select(*COLUMN_KEY, "column_name")
        )
    return proposed_columns


def infer_relations_from_foreign_keys(
    catalog: DataFrame, columns: DataFrame, relations: DataFrame
) -> DataFrame:
    """Propose a relationship for each foreign key between two models that has no matching relationship yet."""

    def select_endpoint(side: str, table_col: str, column_col: str) -> DataFrame:
        source_columns = columns.filter(~F.col("is_calculated")).select(
            *COLUMN_KEY, "column_id", "model_name"
        )
        return source_columns.toDF(
            "project_id", table_col, column_col, f"{side}_column_id", f"{side}_model"
        )

    endpoint_cols = ("from_column_id", "to_column_id")
    undirected_key = {
        "_low": F.least(*endpoint_cols),
        "_high": F.greatest(*endpoint_cols),
    }
    return (
        catalog.select(*COLUMN_KEY, "ref_table", "ref_column")
        .dropna()
        .distinct()
        .join(select_endpoint("from", "source_table", "source_column"), COLUMN_KEY)
        .join(
            select_endpoint("to", "ref_table", "ref_column"),
            ["project_id", "ref_table", "ref_column"],
        )
        .filter(F.col("from_model") != F.col("to_model"))
        .withColumns(undirected_key)
        .join(
            relations.withColumns(undirected_key).select(*undirected_key).distinct(),
            list(undirected_key),
            "left_anti",
        )
        .select(
            *endpoint_cols,
            "project_id",
            "from_model",
            "to_model",
            F.lit("ONE_TO_MANY").alias("join_type"),
        )
    )
