"""Lookup joins, effective-dated joins and self-joins between the two sides of an event.

Lookup tables grow with the data, so none is broadcast without a size check. A lookup is broadcast
while its inputs are under `spark.sql.autoBroadcastJoinThreshold`. Larger ones use a shuffled hash
join with the lookup as the build side, and adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.sizing import with_lookup_join_hint, is_broadcastable


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Mapping[str, str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a smaller lookup table on possibly skewed keys.

    `on` is a shared column name, or maps columns of `df` to columns of `lookup_df`. Null keys never
    match, and the lookup's join keys are dropped from the result.

    AQE only splits a skewed join when both sides read directly from a shuffle. A lookup that was
    just aggregated by its key would reuse that partitioning, leaving the hot key on one task.
    Null-safe equality hashes differently, which forces a separate shuffle of the lookup.
    """
    on = {on: on} if isinstance(on, str) else on
    key_aliases = {column: f"_lookup_{column}" for column in on.values()}
    conditions = (
        f"{left} <=> {key_aliases[key]} AND {key_aliases[key]} IS NOT NULL"
        for left, key in on.items()
    )
    hinted_df = with_lookup_join_hint(lookup_df.withColumnsRenamed(key_aliases))
    return df.join(hinted_df, F.expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def partition_preserving_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, str], event: str
) -> DataFrame:
    """Run an inner `lookup_join` without reshuffling `df` if it is partitioned by `event`.

    A lookup too large to broadcast is first joined to each event's distinct keys, and the matches
    are then shuffled to the partitions of `df`.
    """
    if is_broadcastable(lookup_df):
        return lookup_join(df, lookup_df, on, "inner")
    matches_df = lookup_join(df.select(event, *on).distinct(), lookup_df, on, "inner")
    return df.join(matches_df.hint("shuffle_hash"), [event, *on])


def effective_date_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *,
    on: Mapping[str, str],
    at: str,
    span: tuple[str, str],
    event: str | None = None,
) -> DataFrame:
    """Inner join to the lookup rows whose half-open validity interval `span` contains `at`.

    If `event` is given, `df` keeps its partitioning by that column.
    """
    start, end = span
    if event:
        joined_df = partition_preserving_lookup_join(df, lookup_df, on, event)
    else:
        joined_df = lookup_join(df, lookup_df, on, "inner")
    return joined_df.filter(f"{start} <= {at} AND {at} < {end}").drop(start, end)


def effective_date_lookup(
    df: DataFrame,
    columns: Sequence[str],
    lookup_df: DataFrame,
    *,
    key: str,
    value: str,
    at: str,
    span: tuple[str, str],
) -> DataFrame:
    """Replace each of `columns` with the `value` for that `key` as of `at`, or null if there is none.

    If intervals overlap, the smallest value is used, so rows are never duplicated. Each key's
    history is first deduplicated by interval, so the number of dates bounds the collected list.
    """
    start, end = span
    intervals_df = aggregate_by(lookup_df, [key, start, end], value=f"min({value})")
    history_df = aggregate_by(
        intervals_df, [key], _history=f"collect_list(struct(value, {start}, {end}))"
    )
    effective_entry = F.expr(
        f"array_min(filter(_history, h -> h.{start} <= {at} AND {at} < h.{end}))"
    )
    for column in columns:
        joined_df = lookup_join(df, history_df, {column: key})
        df = joined_df.withColumn(column, effective_entry["value"]).drop("_history")
    return df


def unordered_pair_join(
    df: DataFrame,
    events_df: DataFrame,
    *,
    on: Mapping[str, str],
    pair: tuple[str, str],
    event_pair: tuple[str, str],
    how: str = "left",
) -> DataFrame:
    """Join on the `on` columns and on a pair of participants in either order.

    Each event is exploded into both orderings, which makes the participants part of the equi-join
    key. An OR condition would instead compare every row with every event that matches `on`.
    """
    first, second = event_pair
    orderings = f"array(({first} AS _one, {second} AS _other), ({second} AS _one, {first} AS _other))"
    exploded_df = events_df.selectExpr("*", f"inline(array_distinct({orderings}))")
    return lookup_join(df, exploded_df, {**on, pair[0]: "_one", pair[1]: "_other"}, how)


def opponent_self_join(
    df: DataFrame, *, event: str, side: str, values: Sequence[str], prefix: str
) -> DataFrame:
    """Self-join on `event` to add the prefixed `side` and `values` columns of each opposing row.

    Both join inputs are partitioned by `event` alone, so they share one shuffle with each other and
    with any other join on the event. Duplicate input rows cause join fan-out.
    """
    opponents_df = df.selectExpr(
        event, *(f"{name} AS {prefix}{name}" for name in (side, *values))
    )
    return df.join(opponents_df, event).filter(f"{side} <> {prefix}{side}")
