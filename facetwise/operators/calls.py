"""Calling a caller's model from inside a task: in batches, and with retries."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

Request = TypeVar("Request")
Reply = TypeVar("Reply")


@dataclass(frozen=True)
class BatchConfig:
    """At most ``size`` texts per call and ``attempts`` tries; the pause between tries doubles."""

    size: int = 32
    attempts: int = 3
    pause_seconds: float = 0.5

    def calls(
        self, call: Callable[[list[Request]], Sequence[Reply]], texts: Sequence[Request]
    ) -> Iterator[tuple[Reply, float]]:
        """Each text's reply, in order, with its share of the call's duration in seconds."""
        for start in range(0, len(texts), self.size):
            batch = list(texts[start : start + self.size])
            started = time.monotonic()
            replies = self._retried(call, batch)
            share = (time.monotonic() - started) / len(batch)
            yield from ((reply, share) for reply in replies)

    def outcomes(
        self, call: Callable[[list[Request]], Sequence[Reply]], texts: Sequence[Request]
    ) -> list[tuple[Reply | None, float, str | None]]:
        """Like :meth:`calls`, but a text that cannot be answered gets its error instead of stopping the others.

        The texts of a batch that keeps failing are tried once more, each by itself.
        """
        results = []
        for start in range(0, len(texts), self.size):
            batch = texts[start : start + self.size]
            try:
                results += [
                    (reply, seconds, None) for reply, seconds in self.calls(call, batch)
                ]
            except Exception as error:
                failed = [(None, 0.0, f"{type(error).__name__}: {error}")]
                results += (
                    replace(self, size=1, attempts=1).outcomes(call, batch)
                    if len(batch) > 1
                    else failed
                )
        return results

    def _retried(
        self, call: Callable[[list[Request]], Sequence[Reply]], batch: list[Request]
    ) -> Sequence[Reply]:
        for attempt in range(self.attempts):
            try:
                replies = call(batch)
                if len(replies) != len(batch):
                    raise ValueError(
                        f"The model gave {len(replies)} replies to {len(batch)} texts"
                    )
                return replies
            except Exception:
                if attempt + 1 == self.attempts:
                    raise
                time.sleep(self.pause_seconds * 2**attempt)
        raise ValueError("At least one attempt is needed")
