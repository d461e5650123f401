"""Array column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName, as_column


def array_or_empty(items: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(items, F.array())


def item_count(items: ColumnOrName) -> Column:
    """Return the size of an array, or 0 for null."""
    return F.coalesce(F.array_size(items), F.lit(0))


def distinct_non_null(items: ColumnOrName) -> Column:
    """Return the distinct non-null elements of an array, or an empty array for null."""
    return F.array_except(array_or_empty(items), F.array(F.lit(None)))


def collect_ordered_list(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Collect a group's values, including nulls, into an array sorted ascending by ``order_by``.

    The array is held in a single row, so use this only when the group size is bounded or the array is the result.
    """
    sort_keys = [
        as_column(key).alias(f"key{index}") for index, key in enumerate(order_by)
    ]
    entry = F.struct(*sort_keys, as_column(value).alias("value"))
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["value"]
