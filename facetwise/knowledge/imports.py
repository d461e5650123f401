"""Bulk CSV imports. Invalid records do not fail the import: they are quarantined with the reason in ``status``."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.functions.text import null_to_empty, is_true_string, split_list, strip
from facetwise.sources.csv import read_csv, read_header
from facetwise.sources.store import Store
from facetwise.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

MAX_TEXT_LENGTH = 1_000
_SOURCE_COLUMNS = {"change_id": "bigint", "project_id": "bigint"}
PAIR_COLUMNS = {**_SOURCE_COLUMNS, "question": "string", "sql": "string"}
INSTRUCTION_COLUMNS = {
    **_SOURCE_COLUMNS,
    "instruction_id": "string",
    "instruction": "string",
    "questions": "string",
    "is_default": "string",
}


@dataclass(frozen=True)
class ImportReport:
    """The result of one import: all stored ``records`` with their ``status``, and the accepted and failed counts."""

    records: DataFrame
    accepted: int
    failed: int

    @property
    def total(self) -> int:
        return self.accepted + self.failed


def import_pairs(spark: SparkSession, path: str, store: Store) -> ImportReport:
    """Append question/SQL pairs from CSV files to ``sql_pairs``, and invalid ones to ``sql_pairs_failed``."""
    records = _read_csv_columns(
        spark, path, PAIR_COLUMNS, required=["question", "sql"]
    ).select(
        *_SOURCE_COLUMNS,
        null_to_empty("question").alias("question"),
        null_to_empty("sql").alias("sql_text"),
        "_malformed",
    )
    rejection_rules = {
        "no_question": strip("question") == "",
        "no_sql": strip("sql_text") == "",
        "question_too_long": F.length("question") > MAX_TEXT_LENGTH,
    }
    return _store_records(records, rejection_rules, store, "sql_pairs")


def import_instructions(spark: SparkSession, path: str, store: Store) -> ImportReport:
    """Append instructions from CSV files to ``instructions``, and invalid ones to ``instructions_failed``.

    Values are trimmed, and the trigger questions are split on ``;``.
    """
    raw_df = _read_csv_columns(
        spark,
        path,
        INSTRUCTION_COLUMNS,
        required=["instruction_id", "instruction", "is_default"],
    )
    records = raw_df.withColumns(
        {
            "instruction_id": strip("instruction_id"),
            "instruction": strip("instruction"),
            "questions": split_list("questions"),
            "is_default": is_true_string("is_default"),
        }
    )
    rejection_rules = {
        "no_id": F.col("instruction_id") == "",
        "no_text": F.col("instruction") == "",
        "too_long": F.length("instruction") > MAX_TEXT_LENGTH,
    }
    return _store_records(records, rejection_rules, store, "instructions")


def _read_csv_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str], required: Sequence[str]
) -> DataFrame:
    """Read the declared ``columns`` by header name, filling missing optional columns with null."""
    header = read_header(spark, path)
    missing = [name for name in required if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")
    schema = ", ".join(
        f"{quote(name)} {columns.get(name, 'string')}" for name in header
    )
    records = read_csv(spark, path, schema, malformed="_malformed")
    select_cols = [
        F.col(name) if name in header else F.lit(None).cast(dtype).alias(name)
        for name, dtype in columns.items()
    ]
    return records.select(*select_cols, "_malformed")


def _store_records(
    records: DataFrame, rejection_rules: Mapping[str, Column], store: Store, table: str
) -> ImportReport:
    status = F.when(F.col("_malformed"), "malformed")
    for reason, condition in rejection_rules.items():
        status = status.when(condition, reason)
    records = checkpoint(
        records.withColumn("status", status.otherwise("accepted")).drop("_malformed")
    )
    is_valid = F.col("status") == "accepted"
    with store.update() as version:
        accepted_df = version.append(table, records.filter(is_valid))
        failed_df = version.append(f"{table}_failed", records.filter(~is_valid))
    report = ImportReport(
        accepted_df.union(failed_df),
        *records.agg(F.count_if(is_valid), F.count_if(~is_valid)).first(),
    )
    logger.info(
        "Imported %s: %d accepted, %d failed, %d in total",
        table,
        report.accepted,
        report.failed,
        report.total,
    )
    return report
