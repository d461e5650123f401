"""Shared fixtures. All questions, SQL, replies and people hard-coded in the tests are synthetic."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from facetwise.operators.nearest import TILE_SETTING
from facetwise.operators.skew import HOT_KEY_SETTING
from facetwise.session import build_session, configured
from facetwise.sources.store import Store
from tests.rough_data import write_empty_copy, write_dirty_copy

# Thresholds low enough that a few dozen rows exercise the code paths for hot keys and large projects.
FORCE_SKEW_HANDLING_CONF = {HOT_KEY_SETTING: "3", TILE_SETTING: "24"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={temp_dir / 'derby.log'}",
        "spark.buffer.pageSize": "1m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_copy(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(schema: str, *rows: tuple) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        table = pa.Table.from_pylist(
            [dict(zip(struct_type.names, row)) for row in rows],
            to_arrow_schema(struct_type),
        )
        return spark.createDataFrame(table, struct_type)

    return create_df


@pytest.fixture(params=[{}, FORCE_SKEW_HANDLING_CONF], ids=["whole", "split"])
def any_split(request, spark) -> Iterator[None]:
    """Run a test twice: once with default settings and once with skew handling forced on."""
    with configured(spark, request.param):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")
