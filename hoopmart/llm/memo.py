"""A size-bounded, Arrow-backed cache of per-word results on a worker."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 32 * 2**20
# Longer words rarely recur and would take cache space from those that do.
MAX_WORD_BYTES = 32


class WordCache:
    """Memoizes `compute`, which returns one value per word, by calling it only on cache misses.

    Words are cached in arrival order up to about `max_bytes`; frequent words tend to arrive early.
    Results never depend on the cache contents, so task retries are deterministic.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._kept = self._computed(pa.array([], pa.large_string()))

    @property
    def nbytes(self) -> int:
        return self._kept.nbytes

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.cast(pa.large_string())
        # Arrow rehashes the second argument on every call, so pass the smaller side there.
        positions = pc.index_in(self._kept["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        entries = self._computed(words.take(misses))
        values = pa.concat_arrays(
            [self._kept["value"].filter(positions.is_valid()), entries["value"]]
        )
        self._keep(
            entries.filter(
                pc.less_equal(pc.binary_length(entries["word"]), MAX_WORD_BYTES)
            )
        )
        return values.take(np.argsort(np.concatenate([hits, misses])))

    def _computed(self, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"word": words, "value": self._compute(words)})

    def _keep(self, entries: pa.RecordBatch) -> None:
        max_rows = (
            len(entries) * (self._max_bytes - self.nbytes) // max(entries.nbytes, 1)
        )
        if max_rows > 0:
            self._kept = pa.concat_batches([self._kept, entries[:max_rows]])
