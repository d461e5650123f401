"""Bundled semantic models and queries for a sales warehouse, a learning platform and API traffic."""

from pathlib import Path

from pyspark.sql import SparkSession

from facetwise.plans.layer import SemanticLayer
from facetwise.plans.manifest import Manifest
from facetwise.sources.tables import TableFolder


def get_mart_path(name: str) -> Path:
    """Return the path of a bundled manifest: ``sales``, ``gross_sales``, ``learning``, ``activity`` or ``traffic``."""
    return Path(__file__).with_name(f"{name}.json")


def load_mart_manifest(name: str) -> Manifest:
    """Load a bundled manifest by name."""
    return Manifest.load(get_mart_path(name))


def open_mart(spark: SparkSession, data_dir: str, name: str) -> SemanticLayer:
    """Create a semantic layer from a bundled manifest and the tables in ``data_dir``."""
    return SemanticLayer(spark, load_mart_manifest(name), TableFolder(spark, data_dir))
