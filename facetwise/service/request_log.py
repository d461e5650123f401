"""Pagination and response payload compaction for the API request log."""

import json
import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.functions.dates import moment
from facetwise.functions.json import get_array, parse_object, replace_member
from facetwise.operators.ranking import limit_with_row_number

# Maps each API type to the JSON path of its result rows and the label used for them in the note.
LARGE_PAYLOAD_FIELDS = {
    "RUN_SQL": (("records",), "records"),
    "GENERATE_VEGA_CHART": (("vegaSpec", "data", "values"), "data points"),
}

# Values that may not round-trip through VARIANT: numbers with an exponent or many digits, and escaped surrogates.
_JSON_EDGE_CASE_PATTERN = r"[:,\[]\s*+-?(?:[0-9.]{30}|[0-9.]++[eE])|\\u[dD][89a-fA-F]"
_COMPACTED_RESPONSE_TYPE = pa.struct(
    {"omitted": pa.int32(), "note": pa.string(), "slim_payload": pa.string()}
)
_SEPARATOR = re.compile(r"[ \t\r\n]*[{:,]?[ \t\r\n]*")


def paginate_log(
    log_df: DataFrame,
    equality_filters: Mapping[str, Any],
    start: datetime | None = None,
    end: datetime | None = None,
    offset: int = 0,
    limit: int = 20,
) -> DataFrame:
    """Return one page of requests matching ``equality_filters`` from ``start`` to ``end`` inclusive, newest first.

    Adds ``position`` (the row number across all pages), the ``total`` match count and ``has_more``. Timestamp
    ties are broken by request ID, so consecutive pages never overlap or skip a row.
    """
    for name, value in equality_filters.items():
        log_df = log_df.filter(F.col(name) == value)
    if start:
        log_df = log_df.filter(F.col("created_at") >= moment(start))
    if end:
        log_df = log_df.filter(F.col("created_at") <= moment(end))
    limited_df = limit_with_row_number(
        log_df.orderBy(F.desc("created_at"), "request_id"), offset + limit
    )
    return (
        limited_df.filter(F.col("position") > offset)
        .withColumns(
            {
                "position": F.col("position").cast("bigint"),
                "total": log_df.select(F.count("*")).scalar(),
            }
        )
        .withColumn("has_more", F.col("total") > offset + limit)
    )


def compact_responses(log_df: DataFrame) -> DataFrame:
    """Add ``slim_payload``: the response with its result rows replaced by a ``note`` giving the ``omitted`` count.

    All other JSON fields keep their values, and responses without a result array are unchanged. Uses Spark's
    native JSON functions, falling back to a Python UDF that edits the raw text only where they could alter a
    value, such as a number with more than 30 digits.
    """

    @F.arrow_udf("omitted int, note string, slim_payload string")
    def compact_udf(api_types: pa.Array, payloads: pa.Array) -> pa.Array:
        non_null_indices = pc.indices_nonzero(payloads.is_valid())
        requests = zip(
            api_types.take(non_null_indices).to_pylist(),
            payloads.take(non_null_indices).to_pylist(),
        )
        compacted = pa.array(
            [
                _slim(text, *LARGE_PAYLOAD_FIELDS[api_type])
                for api_type, text in requests
            ],
            _COMPACTED_RESPONSE_TYPE,
        )
        return compacted.take(
            pc.index_in(
                pa.array(np.arange(len(payloads), dtype=np.uint64)), non_null_indices
            )
        )

    def compact_natively(api_type: str) -> Column:
        path, label = LARGE_PAYLOAD_FIELDS[api_type]
        note = F.concat("_omitted", F.lit(f" {label} omitted"))
        payload = F.to_json(
            replace_member("_response", path, F.to_variant_object(F.array(note)))
        )
        compacted = F.struct(
            F.col("_omitted").alias("omitted"),
            note.alias("note"),
            payload.alias("slim_payload"),
        )
        return F.when(
            (F.col("api_type") == api_type) & F.col("_omitted").isNotNull(), compacted
        )

    def count_result_rows(api_type: str) -> Column:
        rows = get_array(
            "_response", ".".join(["$", *LARGE_PAYLOAD_FIELDS[api_type][0]])
        )
        return F.when(F.col("api_type") == api_type, F.array_size(rows))

    large_payload = F.when(
        F.col("api_type").isin(*LARGE_PAYLOAD_FIELDS), F.col("response_payload")
    )
    needs_fallback = F.col("_is_unusual")
    return (
        log_df.withColumn("_is_unusual", large_payload.rlike(_JSON_EDGE_CASE_PATTERN))
        .withColumn("_response", parse_object(F.when(~needs_fallback, large_payload)))
        .withColumn(
            "_omitted", F.coalesce(*map(count_result_rows, LARGE_PAYLOAD_FIELDS))
        )
        .withColumn(
            "_slim",
            F.coalesce(
                *map(compact_natively, LARGE_PAYLOAD_FIELDS),
                compact_udf("api_type", F.when(needs_fallback, large_payload)),
            ),
        )
        .select(*map(quote, log_df.columns), "_slim.*")
        .withColumn("slim_payload", F.coalesce("slim_payload", "response_payload"))
    )


def _slim(text: str, path: Sequence[str], label: str) -> tuple[int, str, str] | None:
    """Replace the JSON array at ``path`` with a note and return the array length, the note and the updated text."""
    # Numeric values are unused, so keep them as strings. ``int`` rejects NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
    try:
        rows = decoder.decode(text)
        for name in path:
            rows = rows[name]
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
    if not isinstance(rows, list):
        return None
    start, end = 0, len(text)
    for name in path:
        start, end = _find_member_span(decoder, text, start, name)
    note = f"{len(rows)} {label} omitted"
    return len(rows), note, f'{text[:start]}["{note}"]{text[end:]}'


def _find_member_span(
    decoder: json.JSONDecoder, text: str, pos: int, name: str
) -> tuple[int, int]:
    """Return the start and end offsets of the last value for key ``name`` in the valid JSON object at ``pos``."""
    spans = {}
    while text[pos := _SEPARATOR.match(text, pos).end()] != "}":
        key, pos = decoder.raw_decode(text, pos)
        start = _SEPARATOR.match(text, pos).end()
        _, pos = decoder.raw_decode(text, start)
        spans[key] = start, pos
    return spans[name]
