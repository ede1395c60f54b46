"""Stable, collision-free negative surrogate ids for generated rows.

A key's id defaults to its hash, which is stateless and rarely collides. The few keys that do
collide are recorded in a table of reassigned ids, allocated from a reserved range that hashed ids
may not use. Existing keys keep their ids, so a new key can never take the id of a stored row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.keys import synthetic_id
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import materialize
from hoopmart.operators.membership import filter_bloom_matches
from hoopmart.operators.projection import derive
from hoopmart.operators.sizing import (
    with_lookup_join_hint,
    broadcast_if_small,
    estimate_partition_count,
)

# Reassigned ids range from -1 down to this value. Striping them avoids a single-partition window.
LOWEST_REASSIGNED = -(2**32)
STRIPES = 1024


def resolve_hash_collisions(
    keys: DataFrame, key: Sequence[str], reassigned_df: DataFrame | None
) -> DataFrame:
    """Return `key` and `reassigned_id` for every key that cannot use its hash as its id.

    The result includes the previous reassignments in `reassigned_df`. `keys` has one row for every
    key ever seen, with `is_new` set for those without an id yet. When keys share a hash, the
    existing key keeps it; otherwise the smallest key gets it. Collisions among existing keys are
    already resolved, so only those that may collide with a new key are shuffled.
    """
    key_columns = ", ".join(key)
    if reassigned_df is None:
        reassigned_df = keys.limit(0).selectExpr(*key, "0L AS reassigned_id")
        hashed_df = derive(keys, hash=synthetic_id(*key))
    else:
        hashed_df = _find_new_key_collision_candidates(keys, key).join(
            broadcast_if_small(reassigned_df), list(key), "left_anti"
        )
    hash_rank = f"row_number() OVER (PARTITION BY hash ORDER BY is_new, {key_columns})"
    collisions_df = derive(hashed_df, claim=hash_rank).filter(
        f"claim > 1 OR hash >= {LOWEST_REASSIGNED}"
    )

    # Existing ids are contiguous within a stripe, so ranking them first reproduces the same ids.
    striped_df = derive(
        reassigned_df.unionByName(
            collisions_df.select(*key, "hash"), allowMissingColumns=True
        ),
        stripe=f"pmod(~coalesce(reassigned_id, hash), {STRIPES})",
    )
    order_by = f"reassigned_id DESC NULLS LAST, {key_columns}"
    stripe_rank = f"row_number() OVER (PARTITION BY stripe ORDER BY {order_by})"
    return striped_df.selectExpr(
        *key, f"~(stripe + {STRIPES}L * ({stripe_rank} - 1)) AS reassigned_id"
    )


def find_collision_candidates(keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with a duplicate or reserved hash, plus a few Bloom filter false positives.

    Only the hashes are shuffled.
    """
    hashed_df = _with_hash(keys, key)
    hashes_df = hashed_df.select("hash").repartition(
        estimate_partition_count(keys), "hash"
    )
    hash_counts_df = aggregate_by(hashes_df, ["hash"], claims="count(*)")
    collisions_df = materialize(
        hash_counts_df.filter(f"claims > 1 OR hash >= {LOWEST_REASSIGNED}").select(
            "hash"
        )
    )
    return filter_bloom_matches(hashed_df, collisions_df, collisions_df.count()).drop(
        "hash"
    )


def with_ids(
    df: DataFrame, key: Sequence[str], reassigned_df: DataFrame, name: str
) -> DataFrame:
    """Add the id column `name`, using the key's reassigned id if it has one and its hash otherwise."""
    # Grouping tells Spark the join key is unique, so it can eliminate the join if the id is unused.
    lookup_df = aggregate_by(reassigned_df, key, reassigned_id="min(reassigned_id)")
    joined_df = df.join(with_lookup_join_hint(lookup_df), list(key), "left")
    return joined_df.select(
        *df.columns, F.coalesce("reassigned_id", synthetic_id(*key)).alias(name)
    )


def _find_new_key_collision_candidates(
    keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return new keys, keys that collide with them and a few false positives, with their `hash`."""
    new_hashes_df = keys.filter("is_new").select(synthetic_id(*key).alias("hash"))
    return filter_bloom_matches(
        _with_hash(keys, key), new_hashes_df, new_hashes_df.count()
    )


def _with_hash(keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `hash` via a generator, since a projection would be inlined into each Bloom filter probe."""
    return keys.select("*", F.explode(F.array(synthetic_id(*key))).alias("hash"))
