"""Join helpers for skew that Spark does not handle automatically.

Adaptive query execution (AQE) splits a hot key only when both sides come directly from a shuffle, which is not
true of a side aggregated on the join key. :func:`repartition_for_skew_join` lazily restores that plan shape;
:func:`salted_join` eagerly detects hot keys and also helps when a hot key causes join fan-out.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from facetwise.functions import quote
from facetwise.operators.skew import find_hot_keys
from facetwise.sources.workspace import checkpoint

# Broadcast threshold. With a few numeric columns per row, this amounts to tens of megabytes.
BROADCAST_ROWS = 500_000
# Maximum number of keys to inline in an IN filter.
MAX_LISTED_KEYS = 1000


def repartition_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Add a shuffle after an aggregated join side so that AQE can split the other side's hot keys."""
    return aggregated_df.hint("rebalance")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side with vectors or long text, so it is not broadcast through the driver.

    Spark estimates an array's size as that of one element, so it can mistake a large vector table for a small one.
    """
    return df.hint("merge")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting the hot keys of ``left`` to spread them across tasks.

    If ``left`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as ``keys_from``.
    ``condition`` is an additional join predicate that rows with equal keys must satisfy.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join cannot be salted: it would repeat unmatched right rows"
        )
    hot_keys = find_hot_keys(left if keys_from is None else keys_from, on)
    if hot_keys is None:
        return _equi_join(left, right, on, how, condition)

    is_hot = F.xxhash64(
        *[F.col(key).try_cast(left.schema[key].dataType) for key in on]
    ).isin(hot_keys.hashes)
    complex_types = (ArrayType, MapType, StructType, VariantType)
    scalar_cols = [
        quote(field.name)
        for field in left.schema
        if not isinstance(field.dataType, complex_types)
    ]
    # Row content and partition id are stable across task retries; the partition id spreads duplicate rows.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *scalar_cols), F.lit(hot_keys.tasks)
    )
    salt_values = F.sequence(
        F.lit(0).cast("bigint"), F.when(is_hot, hot_keys.tasks - 1).otherwise(0)
    )
    left = left.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    right = right.withColumn("_salt", F.explode(salt_values))
    return _equi_join(left, right, [*on, "_salt"], how, condition).drop("_salt")


def broadcast_or_salted_join(
    left: DataFrame, narrow: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow table of keys and numbers, broadcasting it if its row count is small and salting otherwise."""
    if narrow.count() <= BROADCAST_ROWS:
        return left.join(F.broadcast(narrow), list(on), how)
    return salted_join(left, narrow, on, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join in which null keys match each other. The output keeps the key columns of ``left``."""
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(on)}
    condition = [
        F.col(quote(key)).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def among(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose integer ``key`` is in ``keys_df``. Small key sets use an IN filter for predicate pushdown."""
    distinct_keys = keys_df.select(F.col(key).cast("bigint")).dropna().distinct()
    key_literals = [
        str(value) for (value,) in distinct_keys.limit(MAX_LISTED_KEYS + 1).collect()
    ]
    if len(key_literals) > MAX_LISTED_KEYS:
        return broadcast_or_salted_join(
            df, checkpoint(distinct_keys), [key], "left_semi"
        ).select(*map(quote, df.columns))
    return df.filter(f"{quote(key)} IN ({', '.join(key_literals) or 'NULL'})")


def bloom_filter_rows(
    df: DataFrame, keys: Sequence[Column], keys_df: DataFrame, blocks: int
) -> DataFrame:
    """Keep rows whose ``keys`` match a row of ``keys_df``, plus a few false positives, without shuffling ``df``.

    ``keys_df`` is reduced to a Bloom filter of ``blocks`` 64-bit blocks, which is broadcast as a table. Key types
    must be the same on both sides. With four keys per block, the false positive rate is about 1%.
    """

    def compute_block_and_mask(columns: Sequence[Column]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*columns)
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        bit1, bit2, bit3 = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        return F.shiftrightunsigned(key_hash, 18) % blocks, bit1.bitwiseOR(
            bit2
        ).bitwiseOR(bit3)

    block, mask = compute_block_and_mask(
        [F.col(quote(name)) for name in keys_df.columns]
    )
    bloom = keys_df.groupBy(block.alias("_block")).agg(F.bit_or(mask).alias("_bits"))
    block, mask = compute_block_and_mask(keys)
    return df.join(
        F.broadcast(bloom),
        (block == F.col("_block")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "semi",
    )


def filter_and_repartition(
    df: DataFrame, row_id: str, ids_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Keep rows whose unique ``row_id`` is in ``ids_df`` and repartition them, with one shuffle and no sort.

    Choose ``num_partitions`` so that each partition of ``ids_df`` fits in a task's memory.
    """
    ids_df = ids_df.select(row_id)
    if ids_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(ids_df), row_id, "left_semi").repartition(
            num_partitions, row_id
        )
    partitioned_ids = ids_df.repartition(num_partitions, row_id).hint("shuffle_hash")
    return df.repartition(num_partitions, row_id).join(
        partitioned_ids, row_id, "left_semi"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine several single-row summaries into one row with all their columns."""
    unioned = union_by_name(*summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, list(on), how)
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(on)}
    key_conditions = [
        F.col(quote(key)) == F.col(alias) for key, alias in key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    ).drop(*key_aliases.values())
