"""Tests that compare cached word values with uncached computation."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopmart.llm.memo import MAX_WORD_BYTES, WordCache

BATCHES_STRATEGY = st.lists(
    st.lists(st.text("aé\x00", max_size=3), unique=True), max_size=6
)


@settings(deadline=None, database=None)
@given(BATCHES_STRATEGY, st.sampled_from([0, 100, 10_000]))
def test_results_are_independent_of_cache_contents(batches, max_bytes):
    cache = WordCache(pc.utf8_reverse, max_bytes)
    for words in batches:
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word[::-1] for word in words
        ]


def test_computes_only_new_and_oversized_words():
    calls = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        calls.append(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths)
    long_word = "x" * (MAX_WORD_BYTES + 1)
    cache(pa.array(["a", long_word, "bb"]))
    assert cache(pa.array(["bb", "ccc", long_word, "a"])).to_pylist() == [
        2,
        3,
        len(long_word),
        1,
    ]
    assert calls[-1] == ["ccc", long_word]


def test_cache_stops_growing_at_max_bytes():
    cache = WordCache(pc.utf8_reverse, max_bytes=5000)
    for batch in range(20):
        cache(pa.array([f"{batch:02}-{word:02}" for word in range(100)]))
    assert 4500 < cache.nbytes <= 5000
