"""Knowledge export queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.knowledge.exports import export_knowledge
from facetwise.operators.joins import union_by_name
from facetwise.sources.tables import read_table
from facetwise.sources.workspace import new_scratch_path


def export_knowledge_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all example pairs and instructions as CSV files, and return the exported records."""
    export = export_knowledge(
        read_table(spark, data_dir, "knowledge_docs"),
        output or new_scratch_path(spark, "export"),
    )
    exported_dfs = [
        export.pairs.select(
            "project_id", F.lit("sql_pair"), F.lit(""), "question", "sql", F.lit("")
        ),
        export.instructions.select(
            "project_id",
            F.lit("instruction"),
            "instruction_id",
            "questions",
            "instruction",
            "is_default",
        ),
    ]
    column_names = (
        "project_id",
        "doc_kind",
        "instruction_id",
        "questions",
        "payload",
        "is_default",
    )
    return union_by_name(*[df.toDF(*column_names) for df in exported_dfs])
