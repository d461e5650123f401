"""Detect data skew: hot keys that would overload a single task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.session import shuffle_partitions

# A key with at most this many rows is never split, regardless of its share of the table.
HOT_KEY_SETTING = "spark.facetwise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Expected number of sampled rows for a key at the hot key threshold. Determines the sampling fraction.
_SAMPLE_ROWS_AT_THRESHOLD = 200


class HotKeys(NamedTuple):
    """The ``xxhash64`` hashes of the hot keys, and the number of tasks to spread the largest key across."""

    hashes: list[int]
    tasks: int


def get_max_rows_per_task(df: DataFrame) -> int:
    """Return the configured maximum number of rows to process in a single task."""
    return int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that exceed both the hot key threshold and the average shuffle partition size, or None.

    There cannot be more hot keys than partitions. Counts are estimated from a sample of the key columns,
    which is safe because they only affect how work is distributed, never the result.
    """
    threshold = get_max_rows_per_task(df)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    num_partitions = shuffle_partitions(df.sparkSession)

    counts_df = (
        df.select(*keys).sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    max_count, total_count = counts_df.agg(F.max("count"), F.sum("count")).first()
    cutoff = max(threshold * fraction, (total_count or 0) / num_partitions)
    if (max_count or 0) <= cutoff:
        return None
    hashes = [
        key_hash
        for key_hash, _ in counts_df.filter(F.col("count") > cutoff)
        .limit(num_partitions)
        .collect()
    ]
    return HotKeys(hashes, 4 * math.ceil(num_partitions * max_count / total_count))
