"""Execute SQL requests against a deployed manifest and return the results as JSON records."""

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.operators.ranking import limit_with_row_number
from facetwise.plans.layer import SemanticLayer
from facetwise.plans.manifest import Manifest
from facetwise.plans.shared import SharedResultCache
from facetwise.sources.tables import create_literal_df
from facetwise.sources.workspace import checkpoint

DEFAULT_LIMIT = 1_000
NO_LIMIT = 2**63 - 1
LOG_SCHEMA = (
    "request_id string, api_type string, request_payload string, response_payload string, "
    "status_code int, duration_ms bigint, created_at timestamp_ntz"
)


def run_sql(
    spark: SparkSession,
    manifest: Manifest | None,
    statement: str,
    output: str,
    limit: int | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    dimensions: Mapping[str, Sequence[str]] | None = None,
    filters: Mapping[str, str] | None = None,
    shared: SharedResultCache | None = None,
) -> DataFrame:
    """Run a query and return up to ``limit`` rows as JSON records, preserving the query's sort order.

    Records are written to ``output/records/<request id>`` and returned with ``position`` and
    ``total_rows``. Every request, including a failed one, is appended to the Parquet log at ``output/log``.
    See :meth:`SemanticLayer.sql` for ``dimensions`` and ``filters``. Requests over the same tables can pass
    the same ``shared`` cache to reuse intermediate results common to their metrics.
    """
    request_id = str(uuid.uuid4())
    received_at = utc_now()
    start_time = time.monotonic()
    status, response = 500, {"error": "interrupted"}
    try:
        _validate_request(manifest, statement, limit)
        result_df = SemanticLayer(spark, manifest, tables, shared=shared).sql(
            statement, dimensions, filters
        )
        limited_df = limit_with_row_number(
            result_df.select(F.struct("*").alias("row")),
            DEFAULT_LIMIT if limit is None else limit,
        )
        records = checkpoint(
            limited_df.select(_to_json_record(F.col("row")), "position")
        )
        records.select("record").write.text(f"{output}/records/{request_id}")
        row_count = records.count()
        status, response = 200, {"totalRows": row_count}
        return records.withColumn("total_rows", F.lit(row_count).cast("bigint"))
    except Exception as error:
        status = 400 if isinstance(error, (ValueError, AnalysisException)) else 500
        response = {"error": summarize_error(error)}
        raise
    finally:
        log_entry = {
            "request_id": request_id,
            "api_type": "RUN_SQL",
            "request_payload": json.dumps({"sql": statement, "limit": limit}),
            "response_payload": json.dumps(response),
            "status_code": status,
            "duration_ms": round(1000 * (time.monotonic() - start_time)),
            "created_at": received_at,
        }
        create_literal_df(spark, [log_entry], LOG_SCHEMA).write.mode("append").parquet(
            f"{output}/log"
        )


def export_records(df: DataFrame, path: str) -> None:
    """Write a DataFrame of any size to a new directory as JSON records, in parallel."""
    df.select(_to_json_record(F.struct("*"))).write.text(path)


def utc_now() -> str:
    """Return the current UTC time as a timezone-naive ISO 8601 string for log entries."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat()


def summarize_error(error: Exception) -> str:
    """Return the error message without the query plan or stack trace that Spark appends."""
    return str(error).strip().split("\n\tat ")[0].split(";\n")[0]


def _validate_request(
    manifest: Manifest | None, statement: str, limit: int | None
) -> None:
    if not (statement or "").strip():
        raise ValueError("The request has no SQL statement")
    if manifest is None:
        raise ValueError("Nothing is deployed yet; deploy a manifest first")
    if (limit or 0) < 0:
        raise ValueError("The limit must not be negative")


def _to_json_record(row: Column) -> Column:
    return F.to_json(row, {"ignoreNullFields": "false"}).alias("record")
