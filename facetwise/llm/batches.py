"""Helpers for running NumPy and Arrow code over a text column with bounded memory usage."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName, as_column

Built = TypeVar("Built")

SLICE_BYTES = 2 << 20
MAX_SLICE_ROWS = 1 << 13


def to_valid_utf8(column: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can always decode the text."""
    return F.make_valid_utf8(F.coalesce(as_column(column), F.lit("")))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of texts into slices of bounded size."""
    return iter_slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def iter_slices_by_size(
    row_bytes: np.ndarray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` bytes and ``MAX_SLICE_ROWS`` rows. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(row_bytes)
    start = 0
    while start < len(row_bytes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop
    release_memory()


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C heap, where NumPy allocates its arrays.
    pa.system_memory_pool().release_unused()


def with_memory_release(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap a grouped map function to release unused memory after each large group."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.get_total_buffer_size() >= SLICE_BYTES // 2:
            release_memory()
        return result

    return wrapper


def map_texts(
    column: ColumnOrName, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing it one null-free slice at a time."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield func(texts[row_slice])

    return F.arrow_udf(map_slices, result_type)(to_valid_utf8(column))


def cache_per_worker(factory: Callable[[Any], Built], data: Any) -> Callable[[], Built]:
    """Broadcast plain ``data`` and return a getter that lazily builds ``factory(data)`` once per Python worker.

    The object lives as long as the worker runs tasks of the same job, so any internal cache stays warm. It must
    not contain reference cycles, or it would outlive its job until a full garbage collection, which is rare.
    """
    broadcast_var = SparkSession.active().sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create


def to_python(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), segment_sums(
        is_non_empty, word_lists.value_lengths().to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment of integers. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from contiguous segments of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
