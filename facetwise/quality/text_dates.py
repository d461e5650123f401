"""Parse a model's free-text date column and quarantine the unparseable values."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.plans.expressions import to_string_literal
from facetwise.plans.layer import SemanticLayer
from facetwise.plans.manifest import Field, ManifestError, get_declaration
from facetwise.sources.store import Store

# The regex for each date pattern token; all other characters are matched literally.
_DATE_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


class ParsedDates(NamedTuple):
    """A ``layer`` whose model includes the parsed date column, and a row-level parse ``report``."""

    layer: SemanticLayer
    report: DataFrame


def parse_dates(
    layer: SemanticLayer,
    model: str,
    column: str,
    patterns: Sequence[str],
    output_column: str,
    store: Store,
) -> ParsedDates:
    """Add the date column ``output_column`` to ``model`` by parsing ``column`` with the first matching pattern.

    A pattern such as ``d/M/yyyy`` must match the whole string, ignoring surrounding spaces, and yield a valid date.
    The report has the primary key, the raw string, its ``status`` (``missing``, ``parsed`` or ``unreadable``), the
    date and the ``pattern_no``. Unparseable strings are written with their keys to the ``quarantine`` table.
    """
    model_def = get_declaration(layer.manifest.models, model, "model")
    source_field = get_declaration(
        model_def.stored_columns, column, f"column of {model}"
    )
    if not model_def.primary_key or not patterns:
        raise ManifestError(
            f"Reading dates needs at least one pattern and a primary key of {model!r}"
        )

    def build_parse_exprs(text_sql: str) -> list[str]:
        return [_build_parse_date_sql(text_sql, pattern) for pattern in patterns]

    date_field = Field(
        output_column,
        "DATE",
        f"coalesce({', '.join(build_parse_exprs(source_field.expression or quote(source_field.name)))})",
    )
    layer = layer.with_fields(model, [date_field])

    when_clauses = (
        f"WHEN {sql} IS NOT NULL THEN {pattern_no}"
        for pattern_no, sql in enumerate(build_parse_exprs(quote(column)), start=1)
    )
    status = (
        F.when(F.col("pattern_no").isNotNull(), "parsed")
        .when(F.trim(quote(column)) != "", "unreadable")
        .otherwise("missing")
    )
    source_cols = [quote(model_def.primary_key), quote(column)]
    report_df = (
        layer.select(model, [model_def.primary_key, column, output_column])
        .withColumn("pattern_no", F.expr(f"CASE {' '.join(when_clauses)} END"))
        .select(
            *source_cols, status.alias("status"), quote(output_column), "pattern_no"
        )
    )
    store.save(
        "quarantine",
        report_df.filter(F.col("status") == "unreadable").select(*source_cols),
    )
    return ParsedDates(layer, report_df)


def _build_parse_date_sql(text_sql: str, pattern: str) -> str:
    """Build a SQL expression that parses ``text_sql`` as a date using ``pattern``, or yields null.

    Spark's built-in parser depends on the session config and fails the job on some slightly malformed inputs.
    """
    tokens = re.findall(r"y+|M+|d+|.", pattern, re.DOTALL)
    date_parts = [token[0] for token in tokens if token in _DATE_TOKEN_PATTERNS]
    if sorted(date_parts) != sorted("yMd") or any(
        token[0] in "yMd" and token not in _DATE_TOKEN_PATTERNS for token in tokens
    ):
        raise ValueError(
            f"The pattern {pattern!r} must have a year, a month and a day, out of {', '.join(_DATE_TOKEN_PATTERNS)}"
        )
    regex = "".join(
        (
            f"({_DATE_TOKEN_PATTERNS[token]})"
            if token in _DATE_TOKEN_PATTERNS
            else rf"\x{{{ord(token):x}}}"
        )
        for token in tokens
    )
    regex_literal = to_string_literal(rf"\A *{regex} *\z")
    iso_replacement = "-".join(f"${date_parts.index(part) + 1}" for part in "yMd")
    return f"try_cast(if(regexp_like({text_sql}, {regex_literal}), regexp_replace({text_sql}, {regex_literal}, '{iso_replacement}'), NULL) AS DATE)"
