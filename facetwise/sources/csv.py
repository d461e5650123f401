"""Lossless reading and writing of RFC 4180-style CSV files.

Values may span multiple lines, so files are not splittable and each is read by a single task. Store large
datasets as multiple files, as Spark does when writing.
"""

import csv
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from facetwise.functions import quote
from facetwise.sources import files

_FORMAT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would strip NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CORRUPT_RECORD_FIELD = StructField("_raw_record", StringType())
_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
    # Spark reads a quoted empty string as null unless nullValue is overridden. The sentinel uses Unicode noncharacters.
    "nullValue": "\ufdd0null\ufdd0",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new directory. Nulls become empty fields and empty strings are quoted."""
    df.write.options(**_FORMAT_OPTIONS, **_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    malformed: str | None = None,
) -> DataFrame:
    """Read CSV files with LF or CRLF line endings, inferring the schema in an extra pass if none is given.

    The job fails if a file's header does not match the schema. It also fails on malformed records,
    unless ``malformed`` names an additional column in which to flag them.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No CSV file at {path}")
    if schema is None:
        schema = _read(spark, [path], None, inferSchema=True).schema
    fields = list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    mode = "PERMISSIVE" if malformed else "FAILFAST"

    records = _read(spark, [path], fields, mode=mode)
    crlf_headers = _read_crlf_headers(spark, path)
    if crlf_headers:
        non_crlf_paths = [
            files.escaped(unquote(uri))
            for uri in records.inputFiles()
            if unquote(uri) not in crlf_headers
        ]
        records = _read_crlf(spark, crlf_headers, fields, mode)
        records = (
            records.union(_read(spark, non_crlf_paths, fields, mode=mode))
            if non_crlf_paths
            else records
        )
    if malformed:
        records = records.withColumn(
            malformed, F.col(_CORRUPT_RECORD_FIELD.name).isNotNull()
        )
    return records.drop(_CORRUPT_RECORD_FIELD.name)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first CSV file at ``path``."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No CSV file at {path}")
    return _read(spark, [path], None).columns


def _read(
    spark: SparkSession, paths: list[str], fields: list[StructField] | None, **options
) -> DataFrame:
    schema = None if fields is None else StructType([*fields, _CORRUPT_RECORD_FIELD])
    return spark.read.options(**{**_FORMAT_OPTIONS, **_READ_OPTIONS, **options}).csv(
        paths, schema=schema
    )


def _read_crlf_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Map each file whose first line ends in CRLF to its column names."""
    lines = spark.read.text(path, lineSep="\n").filter("_metadata.file_block_start = 0")
    numbered_lines = lines.select(
        F.input_file_name().alias("file"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    headers = numbered_lines.groupBy("file").agg(
        F.min_by("value", "line").alias("header")
    )
    crlf_headers = headers.filter(F.col("header").rlike(r"\A[^\r]*\r\z")).collect()
    return {
        unquote(file): next(csv.reader([header.lstrip("\ufeff")]))
        for file, header in crlf_headers
    }


def _read_crlf(
    spark: SparkSession,
    headers: dict[str, list[str]],
    fields: list[StructField],
    mode: str,
) -> DataFrame:
    """Read CRLF files using LF as the line separator, then strip the trailing CR from the last column.

    Setting ``lineSep`` to CRLF would also normalize CRLF to LF inside values. The parser already drops a CR after
    a closing quote, so values that must have been quoted (those with a comma or line break) are left unchanged.
    """
    for file, header in headers.items():
        if [name.lower() for name in header] != [
            field.name.lower() for field in fields
        ]:
            raise ValueError(
                f"The header of {file} is not {', '.join(field.name for field in fields)}"
            )
    *leading_fields, last_field = fields
    paths = list(map(files.escaped, headers))
    options = {"mode": mode, "lineSep": "\n", "enforceSchema": True}
    records = _read(
        spark,
        paths,
        [*leading_fields, StructField(last_field.name, StringType())],
        **options,
    )

    raw_value = F.col(quote(last_field.name))
    if isinstance(last_field.dataType, StringType):
        return records.withColumn(
            last_field.name,
            F.when(
                raw_value != "\r",
                F.regexp_replace(raw_value, r"\A([^,\r\n]*)\r\z", "$1"),
            ),
        )
    parsed_value = F.from_csv(
        F.btrim(raw_value, F.lit("\r")), f"value {last_field.dataType.simpleString()}"
    )["value"]
    malformed_value = F.when(
        parsed_value.isNull() & (F.btrim(raw_value, F.lit("\r")) != ""), raw_value
    )
    if mode == "FAILFAST":
        parse_error = F.raise_error(
            F.concat(F.lit(f"Malformed {last_field.name}: "), raw_value)
        )
        return records.withColumn(
            last_field.name,
            F.when(malformed_value.isNull(), parsed_value).otherwise(parse_error),
        )
    return records.withColumns(
        {
            last_field.name: parsed_value,
            _CORRUPT_RECORD_FIELD.name: F.coalesce(
                _CORRUPT_RECORD_FIELD.name, malformed_value
            ),
        }
    )
