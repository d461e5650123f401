"""JSON column expressions. Strings are parsed once into variants, which preserve the JSON type of each member."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName, as_column

_END_SENTINEL = "facetwise: end of text"
_OBJECT_MAP_TYPE = "map<string,variant>"


def parse(text: ColumnOrName) -> Column:
    """Parse a string into a variant, returning null unless the entire string is one valid JSON value.

    Spark ignores anything after the first value. To detect trailing content, the string is parsed as the
    first element of an array whose second element must be a sentinel.

    As in most JSON parsers, the last value wins for duplicate keys. Spark only supports this through a
    session config, which this function enables as a side effect.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            get_member(pair, "$[1]", "string") == _END_SENTINEL,
            get_member(pair, "$[0]"),
        )

    # Bind the parsed value to a lambda variable so it is evaluated once despite being referenced twice.
    return F.transform(F.array(wrapped), unwrap)[0]


def parse_object(text: ColumnOrName) -> Column:
    """Like :func:`parse`, but also return null for valid JSON that is not an object."""
    return F.when(as_column(text).rlike(r"^\s*\{"), parse(text))


def get_member(value: ColumnOrName, path: str, data_type: str = "variant") -> Column:
    """Extract the member at ``path`` as ``data_type``, or null if it is missing or cannot be cast."""
    return F.try_variant_get(value, path, data_type)


def get_array(value: ColumnOrName, path: str, element_type: str = "variant") -> Column:
    """Extract the array at ``path`` for use with ``explode``, or null if the member is not an array."""
    return get_member(value, path, f"array<{element_type}>")


def as_string(value: ColumnOrName) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", lax_string(value))


def lax_string(value: ColumnOrName) -> Column:
    """Cast any JSON value to a string."""
    return get_member(value, "$", "string")


def lax_boolean(value: ColumnOrName) -> Column:
    """Cast a JSON boolean or a case-insensitive ``true``/``false`` string to boolean; otherwise return null."""
    text = F.lower(lax_string(value))
    return F.when(text == "true", True).when(text == "false", False)


def lax_integer(value: ColumnOrName) -> Column:
    """Cast a JSON integer or a string of ASCII digits to bigint; return null on overflow or any other input."""
    json_type = F.schema_of_variant(value)
    text = lax_string(value)
    is_integer = (json_type == "BIGINT") | (
        (json_type == "STRING") & text.rlike(r"\A[0-9]+\z")
    )
    return F.when(is_integer, text.try_cast("bigint"))


def lax_double(value: ColumnOrName) -> Column:
    """Cast a JSON number or a numeric string to double; otherwise return null."""
    text = lax_string(value)
    return F.when(
        text.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"),
        text.try_cast("double"),
    )


def replace_member(
    value: ColumnOrName, path: Sequence[str], replacement: Column
) -> Column:
    """Replace the member at ``path`` with the variant ``replacement``, leaving all other members unchanged."""
    if not path:
        return replacement

    def replace_if_on_path(key: Column, member: Column) -> Column:
        return F.when(
            key == path[0], replace_member(member, path[1:], replacement)
        ).otherwise(member)

    return F.to_variant_object(
        F.transform_values(get_member(value, "$", _OBJECT_MAP_TYPE), replace_if_on_path)
    )


def merge_objects(value: ColumnOrName, overrides: Column) -> Column:
    """Merge two objects, with ``overrides`` taking precedence. A non-object ``value`` is treated as ``{}``."""
    override_map = get_member(overrides, "$", _OBJECT_MAP_TYPE)
    other_members = F.map_filter(
        get_member(value, "$", _OBJECT_MAP_TYPE),
        lambda key, _: ~F.map_contains_key(override_map, key),
    )
    return F.to_variant_object(
        F.coalesce(F.map_concat(other_members, override_map), override_map)
    )


def with_member(value: ColumnOrName, key: str, member: Column) -> Column:
    """Return the object with ``key`` set to the variant ``member``."""
    other_members = F.map_filter(
        get_member(value, "$", _OBJECT_MAP_TYPE), lambda name, _: name != key
    )
    return F.to_variant_object(
        F.map_concat(other_members, F.create_map(F.lit(key), member))
    )
