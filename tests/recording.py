"""Watching the calls that tasks make to a model, from the test's own process."""

import json
import sys
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark import cloudpickle


def register_pickle_by_value(module: str) -> None:
    """Let tasks call a test module's functions without importing it."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


register_pickle_by_value(__name__)


class RecordingModel:
    """Wraps an embedder or model, noting each batch in a folder. Each distinct batch fails ``failures`` times."""

    def __init__(self, call: Callable, folder: Path, failures: int = 0) -> None:
        self._call, self._failures = call, failures
        self._folder = folder / f"calls-{uuid.uuid4().hex}"
        self._folder.mkdir()

    def __call__(self, texts: list[str]):
        draft = self._folder / uuid.uuid4().hex
        draft.write_text(json.dumps(texts))
        draft.rename(draft.with_suffix(".json"))
        if self._failures and self.batches.count(texts) <= self._failures:
            raise ConnectionError("made-up outage")
        return self._call(texts)

    @property
    def batches(self) -> list[list[str]]:
        return [json.loads(path.read_text()) for path in self._folder.glob("*.json")]

    @property
    def texts(self) -> list[str]:
        return sorted(text for batch in self.batches for text in batch)
