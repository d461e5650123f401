"""Schema context for LLM prompts: table retrieval, DDL generation and schema pruning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetwise.functions.arrays import item_count, array_or_empty, collect_ordered_list
from facetwise.functions.text import estimate_tokens
from facetwise.modeling import DEFAULT_TYPE
from facetwise.operators.joins import repartition_for_skew_join, union_by_name
from facetwise.retrieval.matching import TOP_K, is_kind, search

MODEL = ["project_id", "model_name"]


def find_relevant_tables(
    questions: DataFrame, index: DataFrame, key_col: str, k: int = TOP_K
) -> DataFrame:
    """Return the distinct ``model_name`` values among each question's ``k`` nearest table descriptions."""
    matches = search(
        questions, index.filter(is_kind("table_description")), key_col, ["item_id"], k
    )
    return matches.groupBy(
        key_col, "project_id", F.col("item_id").alias("model_name")
    ).agg(F.min("rank").alias("rank"))


def bidirectional_relations(columns: DataFrame, relations: DataFrame) -> DataFrame:
    """Return each foreign-key relationship once per direction: model, column, ``other_model`` and ``other_column``."""

    def select_endpoint(side: str) -> DataFrame:
        return columns.select(
            F.col("column_id").alias(f"{side}_column_id"),
            F.struct(*MODEL, "column_name").alias(side),
        )

    def build_edge(source: str, target: str):
        source_cols = [
            F.col(source)[name].alias(name) for name in (*MODEL, "column_name")
        ]
        return F.struct(
            *source_cols,
            F.col(target)["model_name"].alias("other_model"),
            F.col(target)["column_name"].alias("other_column"),
        )

    return (
        relations.filter(F.col("join_type") != "MANY_TO_MANY")
        .join(select_endpoint("from"), "from_column_id")
        .join(select_endpoint("to"), "to_column_id")
        .filter(F.col("from.project_id") == F.col("to.project_id"))
        .select(
            "relation_id",
            F.inline(F.array(build_edge("from", "to"), build_edge("to", "from"))),
        )
    )


def build_table_ddl(columns: DataFrame) -> DataFrame:
    """Generate a ``CREATE TABLE`` statement for each model."""
    column_definition = F.concat_ws(
        " ",
        "column_name",
        F.coalesce("data_type", F.lit(DEFAULT_TYPE)),
        F.when(F.col("is_pk"), "PRIMARY KEY"),
    )
    body = F.array_join(collect_ordered_list(column_definition, "column_id"), ",\n  ")
    return columns.groupBy(*MODEL).agg(
        F.concat(
            F.lit("CREATE TABLE "), "model_name", F.lit(" (\n  "), body, F.lit("\n);")
        ).alias("ddl"),
        F.bool_or("is_calculated").alias("has_calculated"),
    )


def build_schema_context(
    tables: DataFrame, ddl: DataFrame, key_col: str, token_budget: int
) -> DataFrame:
    """Join each question's ``tables`` to their ``ddl`` and flag questions whose total exceeds ``token_budget``.

    Each table's DDL is generated once and reused across questions. Tables missing from ``ddl`` are dropped.
    """
    tables_with_ddl = tables.join(
        repartition_for_skew_join(ddl.withColumn("tokens", estimate_tokens("ddl"))),
        MODEL,
    )
    return tables_with_ddl.withColumn(
        "needs_pruning",
        F.sum("tokens").over(Window.partitionBy(key_col)) > token_budget,
    )


def prune_schema(
    questions: DataFrame, columns: DataFrame, relations: DataFrame, key_col: str
) -> DataFrame:
    """Prune each question's schema to the models and columns selected in its ``picks`` array.

    A selection without column names keeps all columns. If a model is selected more than once, the last entry is used.
    A relationship is kept only if both of its models are selected.
    """
    selected_models = F.reverse("picks.model_name")
    deduplicated_selections = F.filter(
        F.reverse("picks"),
        lambda selection, i: F.array_position("picked_models", selection["model_name"])
        == i + 1,
    )
    selections = questions.withColumn("picked_models", selected_models).select(
        key_col, "project_id", "picked_models", F.inline(deduplicated_selections)
    )

    columns_and_relations = union_by_name(
        columns.select(
            *MODEL,
            "column_id",
            F.struct("column_name", "is_calculated").alias("column"),
        ),
        bidirectional_relations(columns, relations).select(
            *MODEL, F.struct("relation_id", "other_model").alias("link")
        ),
    )
    models = columns_and_relations.groupBy(*MODEL).agg(
        collect_ordered_list(
            "column", "column_id", where=F.col("column").isNotNull()
        ).alias("columns"),
        F.sort_array(F.collect_set("link")).alias("links"),
    )
    selected_columns = F.filter(
        "columns",
        lambda column: (item_count("column_names") == 0)
        | F.array_contains("column_names", column["column_name"]),
    )
    selected_relations = F.filter(
        "links",
        lambda relation: F.array_contains("picked_models", relation["other_model"]),
    )
    return (
        selections.join(repartition_for_skew_join(models), MODEL)
        .withColumn("kept", selected_columns)
        .select(
            key_col,
            *MODEL,
            F.array_distinct("kept.column_name").alias("kept_columns"),
            array_or_empty(selected_relations["relation_id"]).alias("kept_relations"),
            F.array_contains("kept.is_calculated", True).alias("has_calculated"),
        )
    )
