"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key place count hash start spans words label score weight component text_sha256 keep_id group_size "
    "n_tokens token_ids shard _salt"
).split()


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a multi-partition DataFrame from ``(doc_id, text)`` pairs.

    The result also has columns with conflicting names and a map column with a dot in its name.
    """

    def create_documents(pairs) -> DataFrame:
        extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES} | {
            "a.b": F.create_map(F.lit(1), F.lit(2))
        }
        return (
            frame("doc_id long, text string", *pairs)
            .repartition(3)
            .withColumns(extra_columns)
        )

    return create_documents


@pytest.fixture(scope="session")
def odd_docs(documents) -> DataFrame:
    return documents(EDGE_CASE_ROWS)
