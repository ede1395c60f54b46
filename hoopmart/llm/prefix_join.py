"""Sort-merge range join that matches keys to their prefixes.

In sorted order, the keys sharing a prefix form an interval that starts at the prefix itself, and
any two such intervals are nested or disjoint. Keys and prefixes are sorted together and processed
in a single sweep. At a prefix, the stack of active intervals becomes that prefix on top of its
enclosing prefixes; at a key, any intervals that have since ended are popped.

Neither side is broadcast or collected. The sort range-partitions both sides evenly, and each
partition's sweep starts from the last stack of the preceding partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.lineage import Scratch


def with_enclosing_prefixes(
    df: DataFrame, prefixes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add a `stack` column to `df` containing the `prefixes` rows that its `key` starts with.

    Both inputs need a non-null string `key`, which must be unique in `prefixes`. The stack is an
    array of structs, shortest prefix first, or empty if none match. The result is backed by a table
    in `scratch`.
    """
    prefix_events = _build_prefix_stacks(prefixes).withColumn(
        "salt", F.lit(None).cast("long")
    )
    # Nulls sort first, so a prefix precedes an equal key. Salting spreads hot keys across partitions.
    probe_events = df.select(
        "key", F.xxhash64("*").alias("salt"), F.struct("*").alias("point")
    )
    # Materialize first: the sort reads its input twice, once to sample the keys.
    events = scratch.write(
        prefix_events.unionByName(probe_events, allowMissingColumns=True)
    )
    sorted_events = events.orderBy("key", "salt").withColumn(
        "slice", F.spark_partition_id()
    )
    events = scratch.write(sorted_events, replacing=events)

    running_window = Window.partitionBy("slice").orderBy("key", "salt")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_events = events.unionByName(
        _forward_fill_stacks(events), allowMissingColumns=True
    ).select(
        "point", F.last("stack", ignorenulls=True).over(running_window).alias("stack")
    )
    matching_prefixes_expr = (
        "coalesce(filter(stack, open -> startswith(point.key, open.key)), array())"
    )
    return filled_events.filter("point IS NOT NULL").selectExpr(
        "point.*", f"{matching_prefixes_expr} AS stack"
    )


def _build_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    """Build each prefix's stack of itself and its enclosing prefixes. Its length bounds the depth."""
    entries = prefixes.selectExpr("key AS outer_key", "struct(*) AS entry")
    prefix_lengths = prefixes.selectExpr(
        "key", "explode(sequence(0, length(key))) AS chars"
    )
    # Most prefixes share their leading characters, so the join key is skewed.
    enclosing = lookup_join(
        prefix_lengths, entries, {"left(key, chars)": "outer_key"}, "inner"
    )
    return aggregate_by(
        enclosing, ["key"], stack="sort_array(collect_list((chars, entry))).entry"
    )


def _forward_fill_stacks(events: DataFrame) -> DataFrame:
    """Carry the last preceding stack into each partition. The global window has one row for each."""
    last_stacks = aggregate_by(
        events, ["slice"], stack="max_by(stack, IF(point IS NULL, key, NULL))"
    )
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return last_stacks.select(
        "slice", F.last("stack", ignorenulls=True).over(preceding_window).alias("stack")
    )
