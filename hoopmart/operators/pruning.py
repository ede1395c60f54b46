"""Convert keys known only at runtime into predicates that can be pushed down to a Parquet scan."""

from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.membership import filter_bloom_matches
from hoopmart.operators.ranking import ascending, top_k

MAX_RANGES = 32

# Key groupings from coarsest to finest: increasingly long prefixes, then the full key.
PREFIX_GROUPINGS = [
    *(f"left(key, {length})" for length in (0, 1, 2, 3, 4, 6, 8, 12)),
    "key",
]


class KeyRanges(NamedTuple):
    """A range predicate covering a set of keys, and the key count including duplicates."""

    condition: Column
    key_count: int


def compute_key_ranges(keys: DataFrame) -> KeyRanges:
    """Cover the non-null values of a single string column with at most `MAX_RANGES` ranges.

    Uses one range per group of the finest prefix grouping within that limit, so small key sets are
    matched exactly and an outlier does not widen the other keys' range. Runs in a single pass.
    """
    [column] = keys.columns
    prefix_expr = (
        f"posexplode(array({', '.join(PREFIX_GROUPINGS)})) AS (fineness, group)"
    )
    prefixes = keys.toDF("key").dropna().selectExpr("key", prefix_expr)
    ranges_df = aggregate_by(
        prefixes, ["fineness", "group"], low="min(key)", high="max(key)", n="count(*)"
    )
    range_rows = sorted(
        top_k(ranges_df, ["fineness"], ascending("low"), MAX_RANGES + 1).collect()
    )
    ranges_by_level = [
        list(ranges) for _, ranges in groupby(range_rows, lambda row: row.fineness)
    ]
    finest_ranges = next(
        (ranges for ranges in reversed(ranges_by_level) if len(ranges) <= MAX_RANGES),
        [],
    )
    predicates = [F.col(column).between(row.low, row.high) for row in finest_ranges]
    return KeyRanges(
        reduce(or_, predicates, F.lit(False)), sum(row.n for row in finest_ranges)
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match a key, plus a few false positives, without shuffling `df`.

    Range predicates skip row groups in a sorted table. A Bloom filter is applied to the rest.
    """
    ranges = compute_key_ranges(keys)
    return filter_bloom_matches(df.filter(ranges.condition), keys, ranges.key_count)
