"""Cache intermediate results that are shared by the queries in a batch."""

from collections.abc import Callable, Hashable
from threading import Lock

from pyspark.sql import DataFrame

from facetwise.sources.workspace import checkpoint


class SharedResultCache:
    """A thread-safe cache of DataFrames, each computed and checkpointed by the first query that needs it.

    Create one per batch: its queries must read the same tables, and entries are not invalidated when those change.
    """

    def __init__(self) -> None:
        self._results: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, Lock] = {}

    def get(self, key: Hashable, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the result for ``key``, computing it on a cache miss. After a failure, the next call retries."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = checkpoint(compute())
            return self._results[key]
