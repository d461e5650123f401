"""Run SQL statements over named DataFrames, and chain dependent steps as common table expressions (CTEs)."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from facetwise.functions import quote
from facetwise.plans.expressions import extract_names, to_spark_sql

PREVIEW_ROWS = 500
# The text that follows the statement in the SQL submitted to Spark.
_CTE_SUFFIX = "\n)"


@dataclass(frozen=True)
class Step:
    """A named statement in a multi-step query; later steps reference it by name."""

    name: str
    statement: str


def extract_table_name_candidates(statement: str) -> set[str]:
    """Return every identifier in the statement that could be a table name, in lower case."""
    return {part.lower() for name in extract_names(statement) for part in name}


def normalise_statement(statement: str) -> str:
    """Convert a statement to Spark SQL and strip trailing semicolons and whitespace."""
    return re.sub(r"[\s;]+\Z", "", to_spark_sql(statement))


def apply_replacements(
    statement: str, replacements: Sequence[tuple[slice, str]]
) -> str:
    """Replace slices of a normalised statement. Offsets count back from the end of the SQL submitted to Spark."""
    text = statement + _CTE_SUFFIX
    for span, replacement in sorted(replacements, key=lambda entry: entry[0].start):
        text = text[: span.start] + replacement + text[span.stop :]
    return text.removesuffix(_CTE_SUFFIX)


def run_statement(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query that can reference ``tables`` by name.

    The tables are bound as CTEs, so the session's views are unaffected, and a statement
    that is not a query, such as ``DROP TABLE``, fails to parse instead of running.
    """
    candidates = extract_table_name_candidates(statement)
    referenced_tables = [name for name in tables if name.lower() in candidates]
    dataframes = {
        f"table{index}": tables[name].alias(name)
        for index, name in enumerate(referenced_tables)
    }
    query = "(\n" + normalise_statement(statement) + _CTE_SUFFIX
    if not referenced_tables:
        return spark.sql(query)
    ctes = (
        f"{_escape_braces(quote(name))} AS (SELECT * FROM {{{key}}})"
        for name, key in zip(referenced_tables, dataframes)
    )
    return spark.sql(f"WITH {', '.join(ctes)} {_escape_braces(query)}", **dataframes)


def build_chained_statement(steps: Sequence[Step], upto: int | None = None) -> str:
    """Chain steps as CTEs and select from the step at zero-based index ``upto``, or the last step by default."""
    last_index = len(steps) - 1 if upto is None else upto
    if not 0 <= last_index < len(steps):
        raise IndexError(f"There is no step {last_index} among {len(steps)} steps")
    ctes = (
        f"{quote(step.name)} AS (\n{step.statement.strip().rstrip(';')}\n)"
        for step in steps[: last_index + 1]
    )
    return f"WITH {', '.join(ctes)} SELECT * FROM {quote(steps[last_index].name)}"


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
