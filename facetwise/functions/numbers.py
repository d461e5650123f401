"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName, as_column


def null_to_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, digits: int = 2
) -> Column:
    """Divide two integers and round half up, returning null if the divisor is zero.

    Decimal division keeps a quotient such as 1.005 exact, whereas a double would round it down.
    """
    quotient = F.try_divide(
        as_column(dividend).cast("decimal(20,0)"),
        as_column(divisor).cast("decimal(20,0)"),
    )
    return F.round(quotient, digits).cast("double")


def fingerprint(*columns: ColumnOrName, copies: Column | None = None) -> Column:
    """Aggregate a multiset of rows into an order-independent hash. ``copies`` gives each row's multiplicity.

    Row hashes are summed in three 20-bit chunks, which cannot overflow below eight trillion rows.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    chunks = [
        F.shiftright(row_hash, offset).bitwiseAND(0xFFFFF) for offset in (0, 20, 40)
    ]
    return F.xxhash64(
        *[F.sum(chunk if copies is None else chunk * copies) for chunk in chunks]
    )
