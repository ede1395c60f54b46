"""Bloom filter joins that look up a batch of keys in a much larger table without shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import materialize
from hoopmart.operators.sizing import are_keys_broadcastable, with_key_join_hint

# Four keys of four bits each per 64-bit word give a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
# Each broadcast row has several words of overhead, so words are grouped into one page per row.
WORDS_PER_PAGE = 16
# Caps the broadcast at about 32 MB. The false positive rate rises beyond 8 million keys.
MAX_WORDS = 2**21


def bloom_semi_join(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi-join `df` on the columns of `keys`, which has approximately `key_count` rows.

    A blocked Bloom filter drops nearly all non-matching rows on the map side. Only the remaining
    rows go through the exact join, which may require a shuffle.
    """
    return _prefilter_and_join(df, keys, key_count, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Anti-join counterpart of `bloom_semi_join`. Bloom filter misses are not shuffled.

    If the keys are too large to broadcast, they are first joined against only the key columns of
    the Bloom filter matches, so that full rows are shuffled only for the false positives.
    """
    if are_keys_broadcastable(keys, key_count):
        false_positives = _prefilter_and_join(df, keys, key_count, "left_anti")
    else:
        left_keys = df.select(*keys.columns)
        unmatched_keys = materialize(
            _prefilter_and_join(left_keys, keys, key_count, "left_anti").distinct()
        )
        count = unmatched_keys.count()
        candidates = filter_bloom_matches(df, unmatched_keys, count)
        join_condition = [
            candidates[column].eqNullSafe(unmatched_keys[column])
            for column in keys.columns
        ]
        false_positives = candidates.join(
            with_key_join_hint(unmatched_keys, count), join_condition, "left_semi"
        )
    return filter_bloom_misses(df, keys, key_count).unionByName(
        false_positives.hint("rebalance")
    )


def prune_keys(df: DataFrame, keys: DataFrame, key_count: int) -> tuple[DataFrame, int]:
    """Return the keys that may occur in `df` and their count. Broadcastable keys are not pruned."""
    if are_keys_broadcastable(keys, key_count):
        return keys, key_count
    candidate_keys = filter_bloom_matches(keys, df.select(*keys.columns), df.count())
    count = candidate_keys.count()
    return candidate_keys if count else keys.limit(0), count


def filter_bloom_matches(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return all rows that match one of the keys, plus a few false positives."""
    return _apply_bloom_filter(df, keys, key_count, "left_semi")


def filter_bloom_misses(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the exact complement of `filter_bloom_matches`: rows guaranteed to match no key."""
    return _apply_bloom_filter(df, keys, key_count, "left_anti")


def _prefilter_and_join(
    df: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    distinct_keys = with_key_join_hint(keys.distinct(), key_count)
    return filter_bloom_matches(df, keys, key_count).join(
        distinct_keys, keys.columns, how
    )


def _apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    word_index, bitmask = _word_and_bits(
        keys.columns, min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)
    )
    # A page is identified by the index of its first word.
    slot = word_index % WORDS_PER_PAGE
    page = word_index - slot
    hashed_keys = keys.select(
        page.alias("_word"), slot.alias("_slot"), bitmask.alias("_bits")
    )
    word_exprs = ", ".join(
        f"bit_or(IF(_slot = {n}, _bits, 0L))" for n in range(WORDS_PER_PAGE)
    )
    pages = F.broadcast(
        aggregate_by(hashed_keys, ["_word"], _words=f"array({word_exprs})")
    )
    all_bits_set = (
        bitmask.bitwiseAND(F.get(pages["_words"], slot.cast("int"))) == bitmask
    )
    return df.join(pages, (page == pages["_word"]) & all_bits_set, how)


def _word_and_bits(key_columns: list[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index (high 32 hash bits) and bitmask (six low hash bits per set bit)."""
    hash_expr = f"xxhash64({', '.join(key_columns)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    return F.expr(f"shiftrightunsigned({hash_expr}, 32) % {num_words}"), F.expr(
        " | ".join(bit_exprs)
    )
