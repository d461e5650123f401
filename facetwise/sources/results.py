"""Persistent cache that serves query results until they are refreshed or expire."""

import hashlib
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from facetwise.sources.store import Store


class ResultCache:
    """Cache of one result per name, stored under ``path``. A failed refresh keeps the previous result."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def serve(
        self,
        name: str,
        definition: str,
        compute: Callable[[], DataFrame],
        refresh: bool = False,
        max_age: timedelta | None = None,
        family: str | None = None,
    ) -> DataFrame:
        """Return the cached result, computing it first if it is missing or stale, or if ``refresh`` is set.

        A result is stale if it is older than ``max_age``, has been invalidated, or has a different ``definition``.
        Results in the same ``family`` derive from the same data, so refreshing one invalidates the others.
        """
        store = self.store(name)
        latest, now = store.latest(), time.time()
        if not refresh and latest.notes.get("definition") == _sha256_hex(definition):
            computed_at = latest.notes["computed_at"]
            is_expired = family and computed_at < self._expiry(
                family
            ).latest().notes.get("expired_at", 0)
            if not is_expired and (
                max_age is None or now - computed_at <= max_age.total_seconds()
            ):
                return latest.read("result")
        with store.update() as version:
            version.notes.update(
                name=name, definition=_sha256_hex(definition), computed_at=now
            )
            result = version.replace("result", compute())
        if refresh and family:
            self.expire(family, now)
        return result

    def expire(self, family: str, cutoff: float | None = None) -> None:
        """Invalidate results in ``family`` started before ``cutoff`` (default: now), so they recompute on next read."""
        with self._expiry(family).update() as version:
            version.notes["expired_at"] = cutoff or time.time()

    def store(self, name: str) -> Store:
        """Return the table store backing the cache entry ``name``."""
        return Store(self._spark, f"{self._path}/{_sha256_hex(name)}")

    def _expiry(self, family: str) -> Store:
        return self.store(f"expiry of {family}")


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
