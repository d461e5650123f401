"""Data quality checks over a directory of tables."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from facetwise.marts import open_mart
from facetwise.operators.joins import union_by_name
from facetwise.plans.layer import SemanticLayer
from facetwise.plans.manifest import Manifest, get_declaration
from facetwise.quality.discovery import find_candidate_relationships
from facetwise.quality.profile import estimate_profile, profile_tables
from facetwise.quality.text_dates import parse_dates
from facetwise.quality.text_keys import find_text_relationships
from facetwise.quality.validation import (
    count_column_violations,
    build_relationship_report,
)
from facetwise.sources.store import Store
from facetwise.sources.tables import TableFolder, read_table
from facetwise.sources.workspace import new_scratch_path

TEXT_TABLES = (
    "learning_records",
    "learners",
    "course_contents",
    "source_catalog",
    "model_columns",
    "knowledge_docs",
    "knowledge_changes",
)
SALES_TABLES = ("customer", "orders", "lineitem", "part", "supplier")
BIRTH_DATE_PATTERNS = ("yyyy-MM-dd", "d/M/yyyy")


def profile_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SALES_TABLES
) -> DataFrame:
    """Profile every column of the sales tables with its type and exact row, null and distinct counts."""
    return profile_tables({name: read_table(spark, data_dir, name) for name in tables})


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scalar columns of the usage log with exact row and null counts and approximate distinct counts."""
    return estimate_profile(
        read_table(spark, data_dir, "learning_records").drop("client")
    )


def validate_model_columns(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("learning_records", "learners"),
) -> DataFrame:
    """Count the rows that violate each key, not-null, enum and type constraint on the platform's tables."""
    layer = _open_expectations_layer(spark, data_dir)
    return union_by_name(
        *[
            count_column_violations(
                layer, get_declaration(layer.manifest.models, name, "model")
            )
            for name in models
        ]
    )


def validate_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orphans, fan-out and observed cardinality of each expected relationship."""
    layer = _open_expectations_layer(spark, data_dir)
    return union_by_name(
        *[
            build_relationship_report(layer, relationship)
            for relationship in layer.manifest.relationships
        ]
    )


def discover_relationships(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("region", "nation", *SALES_TABLES),
) -> DataFrame:
    """Return ranked candidate relationships between the sales tables, inferred from their values."""
    return find_candidate_relationships(
        {name: read_table(spark, data_dir, name) for name in tables}
    )


def discover_text_relationships(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = TEXT_TABLES
) -> DataFrame:
    """Return ranked candidate relationships between string columns of the learning and service tables."""
    return find_text_relationships(
        {name: read_table(spark, data_dir, name) for name in tables}
    )


def parse_text_dates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patterns: Sequence[str] = BIRTH_DATE_PATTERNS,
) -> DataFrame:
    """Parse each learner's free-text birth date and quarantine the unparseable values."""
    layer = open_mart(spark, data_dir, "activity")
    store = Store(spark, output or new_scratch_path(spark, "dates"))
    return parse_dates(
        layer, "learners", "birth_date", patterns, "born_on", store
    ).report


def _open_expectations_layer(spark: SparkSession, data_dir: str) -> SemanticLayer:
    manifest = Manifest.load(Path(__file__).with_name("expectations.json"))
    return SemanticLayer(spark, manifest, TableFolder(spark, data_dir))
