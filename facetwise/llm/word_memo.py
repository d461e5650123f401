"""Memoization of per-word computations."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from facetwise.llm.batches import to_list_array, segment_sums


class WordCache:
    """Size-bounded cache of per-word ``compute`` results, backed by Arrow arrays.

    When the cache is full, the newer half is evicted, since frequent words tend to appear first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the result for each of ``words``, computing and caching any misses."""
        encoded = words.cast(pa.string()).dictionary_encode()
        # Build the hash table from the small input batch and probe with the large cache to keep the table small.
        matches = pc.index_in(self._words, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )

        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        results = self._results.take(cache_indices).take(encoded.indices)

        while self._words.nbytes + self._results.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return results

    def concatenated(self, words: pa.Array, words_per_text: np.ndarray) -> pa.ListArray:
        """Look up list-valued results for ``words`` and concatenate them into one list per text."""
        word_results = self.look_up(words)
        return to_list_array(
            word_results.flatten(),
            segment_sums(word_results.value_lengths().to_numpy(), words_per_text),
        )
