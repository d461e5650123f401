"""Mapping from source database column types to Spark types."""

import re

# Type names reported by data sources, keyed by the corresponding Spark type.
_SOURCE_TYPE_NAMES = {
    "boolean": ("BOOLEAN", "BOOL"),
    "tinyint": ("TINYINT",),
    "smallint": ("INT2", "SMALLINT"),
    "int": ("INT", "INT4", "INTEGER"),
    "bigint": ("INT8", "BIGINT", "INT64", "OID"),
    "float": ("FLOAT4", "REAL"),
    "double": ("FLOAT8", "FLOAT64", "DOUBLE", "DOUBLE PRECISION"),
    "string": (
        "VARCHAR",
        "CHAR",
        "BPCHAR",
        "TEXT",
        "STRING",
        "NAME",
        "JSON",
        "UUID",
        "INET",
    ),
    "date": ("DATE",),
    "timestamp_ntz": ("TIMESTAMP", "DATETIME"),
    "timestamp_ltz": ("TIMESTAMPTZ", "TIMESTAMP WITH TIME ZONE"),
    "binary": ("BYTEA", "VARBINARY"),
}
_SPARK_TYPES = {
    name: spark_name
    for spark_name, names in _SOURCE_TYPE_NAMES.items()
    for name in names
}
_DEFAULT_DECIMAL = "(38,9)"


def to_spark_type(declared_type: str | None) -> str | None:
    """Return the Spark type for a declared type, or None if the source type should be kept."""
    match = re.fullmatch(r"\s*([\w ]+?)\s*(\([\d, ]+\))?\s*", declared_type or "")
    if not match:
        return None
    name, type_params = match[1].upper(), match[2]
    return (
        f"decimal{type_params or _DEFAULT_DECIMAL}"
        if name in ("DECIMAL", "NUMERIC")
        else _SPARK_TYPES.get(name)
    )
