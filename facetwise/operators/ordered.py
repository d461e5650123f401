"""Skew-tolerant ordered window computations.

A standard window sorts each group in a single task, so these operators only use one when there are no
hot keys. Otherwise they range-partition the rows into evenly sized slices, process the slices in parallel
and carry only partial aggregates or a few boundary rows from one slice to the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName
from facetwise.operators.joins import null_safe_join
from facetwise.operators.skew import find_hot_keys
from facetwise.sources.workspace import checkpoint

# Maps each running aggregate to (aggregate function, function that merges two partial results).
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}
_BLOCK_ROWS = 1024


def with_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, tuple[str, ColumnOrName]],
    exclusive: bool = False,
) -> DataFrame:
    """Add running aggregates, specified as ``name: (function, value)`` where function is sum, min or max.

    Rows that tie on ``order_by`` get the same result. With ``exclusive``, only preceding rows are
    aggregated and ``order_by`` must have no ties.
    """
    if partition_by and find_hot_keys(df, partition_by) is None:
        return _aggregate_over_window(df, partition_by, order_by, aggregates, exclusive)
    return _aggregate_across_slices(df, partition_by, order_by, aggregates, exclusive)


def with_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Add a 1-based row number per group, or over the whole DataFrame. ``order_by`` must have no ties."""
    return with_running_aggregates(
        df, partition_by, order_by, {name: ("sum", F.lit(1))}
    )


def with_previous_values(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    n: int,
    name: str,
) -> DataFrame:
    """Add an ordered array of the non-null values of ``value`` in the ``n`` preceding rows of each group."""
    if find_hot_keys(df, partition_by) is None:
        lookback_window = (
            Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(-n, -1)
        )
        return df.withColumn(name, F.collect_list(value).over(lookback_window))

    # Replicate the last n rows of each block into the next block, so its first rows have a full lookback window.
    block_size = max(_BLOCK_ROWS, n)
    row_block = F.floor(F.col("_row") / block_size)
    overlap_block = F.floor((F.col("_row") + n) / block_size)
    lookback_window = (
        Window.partitionBy(*partition_by, "_block").orderBy("_row").rowsBetween(-n, -1)
    )
    return (
        _aggregate_across_slices(
            df, partition_by, order_by, {"_row": ("sum", F.lit(1))}, exclusive=False
        )
        .withColumn("_block", F.explode(F.sequence(row_block, overlap_block)))
        .withColumn(name, F.collect_list(value).over(lookback_window))
        .filter(F.col("_block") == row_block)
        .drop("_row", "_block")
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_over_window(
    df, partition_by, order_by, aggregates, exclusive
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    frame = _preceding_rows_window(window) if exclusive else window
    return df.withColumns(
        {
            name: _AGGREGATES[func][0](value).over(frame)
            for name, (func, value) in aggregates.items()
        }
    )


def _aggregate_across_slices(
    df, partition_by, order_by, aggregates, exclusive
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to make sure both reads below see the same slices.
    sliced_df = checkpoint(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    keys = [*partition_by, "_slice"]
    carry_cols = {name: f"_carry_{name}" for name in aggregates}

    totals_df = sliced_df.groupBy(*keys).agg(
        *[
            _AGGREGATES[func][0](value).alias(carry_cols[name])
            for name, (func, value) in aggregates.items()
        ]
    )
    carry_aggregates = {
        carry_cols[name]: (func, carry_cols[name])
        for name, (func, _) in aggregates.items()
    }
    carry_df = _aggregate_over_window(
        totals_df, partition_by, ["_slice"], carry_aggregates, exclusive=True
    )
    joined_df = null_safe_join(
        _aggregate_over_window(sliced_df, keys, order_by, aggregates, exclusive),
        carry_df,
        keys,
    )
    merged_cols = {
        name: _AGGREGATES[func][1](F.col(carry_cols[name]), F.col(name))
        for name, (func, _) in aggregates.items()
    }
    return joined_df.withColumns(merged_cols).drop("_slice", *carry_cols.values())
