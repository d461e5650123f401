"""A blocked Bloom filter over 64-bit hashes, built by Spark and probed with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks are 64 bits, so the filter is at most 32 MB. Exceeding its capacity only raises the false positive rate.
MAX_BLOCKS = 1 << 22
_HASHES_PER_BLOCK = 4
# The three lowest 6-bit fields of a hash select the bits to set. The remaining bits select the block.
_BIT_INDEX_SHIFTS = (0, 6, 12)
_BLOCK_INDEX_SHIFT = 18


def build_bloom_filter(df: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter from a column of uniformly distributed ``bigint`` hashes."""
    blocks = np.zeros(min(df.count() // _HASHES_PER_BLOCK + 1, MAX_BLOCKS), np.int64)
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_INDEX_SHIFTS
        )
    )
    block_index = (
        F.shiftrightunsigned(column, _BLOCK_INDEX_SHIFT) % len(blocks)
    ).alias("block")
    non_empty_blocks = (
        df.groupBy(block_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    blocks[non_empty_blocks["block"].to_numpy()] = non_empty_blocks["bits"].to_numpy()
    return blocks.view(np.uint64)


def might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test unsigned hashes for membership, with no false negatives and a false positive rate of about 1%."""
    block = blocks[(hashes >> _BLOCK_INDEX_SHIFT) % len(blocks)]
    return (
        np.bitwise_and.reduce(
            [block >> (hashes >> shift & 63) for shift in _BIT_INDEX_SHIFTS]
        )
        & 1
        == 1
    )
