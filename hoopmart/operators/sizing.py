"""Size estimates for broadcasts and shuffles. Sizes come from file listings; no job is run."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate size of one key in a broadcast hash table.
BYTES_PER_KEY = 96

# Target Parquet input per task: a few hundred thousand rows, which can be sorted or grouped in memory.
TASK_BYTES = 4 * 2**20


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the files and other inputs that a plan reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count that scales with input size, keeping the data per task bounded."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= spark._jconf.defaultSizeInBytes():
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(math.ceil(input_bytes / TASK_BYTES), 1)
    # Smaller inputs still use every core, as long as each gets at least 1/16 of `TASK_BYTES`.
    return max(
        num_partitions,
        min(16 * input_bytes // TASK_BYTES, spark.sparkContext.defaultParallelism),
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a table's total input size is within the session's broadcast threshold."""
    return (
        estimate_input_bytes(lookup)
        <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it `is_broadcastable`.

    Spark estimates a join's size as the product of its sides, so it overestimates a lookup built
    from a join and would broadcast or shuffle the large table instead. Only pass tables that are
    no larger than a small multiple of their inputs.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def with_lookup_join_hint(lookup: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but fall back to a shuffle hash join for larger lookups.

    A sort-merge join would sort the large side of the join and spill it again.
    """
    return (
        F.broadcast(lookup) if is_broadcastable(lookup) else lookup.hint("shuffle_hash")
    )


def are_keys_broadcastable(keys: DataFrame, key_count: int) -> bool:
    """Return whether a hash table of `key_count` keys fits the session's broadcast threshold."""
    return (
        key_count * BYTES_PER_KEY
        <= keys.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_key_join_hint(keys: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint if the keys fit the threshold, and a sort-merge join hint otherwise.

    Spark would estimate their size from their share of the source files. Keys compress so well
    that it could broadcast sets that take a hundred times the threshold in memory.
    """
    return (
        F.broadcast(keys)
        if are_keys_broadcastable(keys, key_count)
        else keys.hint("merge")
    )
