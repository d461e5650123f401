"""Flatten struct columns into top-level columns."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from facetwise.functions import quote
from facetwise.functions.text import NAME_PUNCTUATION

_PUNCTUATION_TO_UNDERSCORE = str.maketrans(dict.fromkeys(NAME_PUNCTUATION, "_"))


def iter_leaf_paths(
    data_type: DataType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    """Yield the path of every non-struct field, at any depth, in schema order."""
    if not isinstance(data_type, StructType):
        yield prefix
        return
    for field in data_type.fields:
        yield from iter_leaf_paths(field.dataType, (*prefix, field.name))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace each struct column with its leaf fields, named by joining their path with ``_``."""
    columns = {}
    for path in iter_leaf_paths(df.schema):
        name = (
            "_".join(path).translate(_PUNCTUATION_TO_UNDERSCORE)
            if len(path) > 1
            else path[0]
        )
        if name in columns:
            raise ValueError(f"Flattening gives two columns named {name!r}")
        columns[name] = F.col(".".join(map(quote, path))).alias(name)
    return df.select(*columns.values())
