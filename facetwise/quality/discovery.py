"""Infer foreign key relationships from the values of integer columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from facetwise.functions import quote
from facetwise.operators.joins import union_by_name
from facetwise.sources.tables import create_literal_df
from facetwise.sources.workspace import checkpoint


def find_candidate_relationships(
    tables: Mapping[str, DataFrame], min_containment: float = 0.95
) -> DataFrame:
    """Find child columns with at least ``min_containment`` of their distinct values in another table's unique column.

    Dense integer keys overlap by coincidence, so each child's candidates are ranked: first by whether
    the names match after the table prefix, then by the child's coverage of the parent's values.

    All columns are compared in one pass. An inverted index maps each distinct value to the set of columns
    containing it, so the overlap of two columns is a sum over a few column sets rather than a table join.
    """
    columns = [
        {"table": table, "column": field.name, "stem": field.name.split("_", 1)[-1]}
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, (IntegerType, LongType))
    ]
    if not columns:
        raise ValueError("None of the tables has an integer column")
    for column_id, column in enumerate(columns):
        column["id"] = column_id

    column_sets_df = checkpoint(
        _unpivot_columns(tables, columns)
        .groupBy("value", "id")
        .agg(((F.count("*") > 1) & F.col("value").isNotNull()).alias("repeated"))
        .groupBy("value")
        .agg(F.sort_array(F.collect_list(F.struct("id", "repeated"))).alias("holders"))
        .groupBy("holders", F.col("value").isNull().alias("is_null"))
        .agg(F.count("value").alias("values"))
    )
    exploded_df = column_sets_df.select("*", F.inline("holders"))
    metadata_df = create_literal_df(
        column_sets_df.sparkSession,
        columns,
        "id int, table string, column string, stem string",
    )
    profiles_df = (
        exploded_df.groupBy("id")
        .agg(
            F.sum("values").alias("values"),
            F.bool_or("repeated").alias("repeats"),
            F.bool_or("is_null").alias("has_null"),
        )
        .join(metadata_df, "id")
    )
    overlaps_df = (
        exploded_df.select(
            F.col("id").alias("child_id"),
            F.explode("holders.id").alias("parent_id"),
            "values",
        )
        .groupBy("child_id", "parent_id")
        .agg(F.sum("values").alias("shared"))
    )
    unique_keys_df = profiles_df.filter(~F.col("repeats") & ~F.col("has_null"))
    pairs_df = overlaps_df.join(_prefix_columns(profiles_df, "child"), "child_id").join(
        _prefix_columns(unique_keys_df, "parent"), "parent_id"
    )
    candidates_df = pairs_df.filter(
        F.col("child_table") != F.col("parent_table")
    ).select(
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
        F.try_divide("shared", "child_values").alias("containment"),
        F.try_divide("shared", "parent_values").alias("coverage"),
        F.when(F.col("child_repeats"), "MANY_TO_ONE")
        .otherwise("ONE_TO_ONE")
        .alias("join_type"),
        (F.col("child_stem") == F.col("parent_stem")).alias("name_match"),
    )
    rank_window = Window.partitionBy("child_table", "child_column").orderBy(
        F.desc("name_match"), F.desc("coverage"), "parent_table", "parent_column"
    )
    contained_df = candidates_df.filter(F.col("containment") >= min_containment)
    return contained_df.withColumn("rank", F.row_number().over(rank_window))


def _unpivot_columns(tables: Mapping[str, DataFrame], columns: list[dict]) -> DataFrame:
    scans = (
        tables[column["table"]].selectExpr(
            f"{column['id']} AS id", f"bigint({quote(column['column'])}) AS value"
        )
        for column in columns
    )
    return union_by_name(*scans)


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[f"{prefix}_{name}" for name in df.columns])
