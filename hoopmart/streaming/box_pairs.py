"""Join a player's basic and advanced box scores, which arrive in two separate streams.

Spark's stream-stream join must either keep unbounded state or, with a watermark, drop late rows.
This job buffers rows in a table partitioned by creation time instead, and each micro-batch reads
only the partitions that can contain matches for its rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopmart.operators.projection import derive, filter_active_rows, filter_by_params
from hoopmart.sources.store import Store
from hoopmart.streaming.feeds import start_batch_writer

PAIRS_TABLE = "box_score_pairs"
ARRIVALS_TABLE = "box_score_arrivals"

JOIN_KEY = ["game_id", "player_id"]

# Two rows match only if they were created at most 30 days apart. Each partition also spans 30
# days, so a row's matches are in the same partition or an adjacent one.
MAX_GAP_MICROS = 30 * 24 * 3600 * 1_000_000
PERIOD_PARTITIONING = {"period": f"floor(unix_micros(created_at) / {MAX_GAP_MICROS})"}


def pair_box_scores(
    basic: DataFrame, advanced: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each joined pair once both sides arrive, in either order."""
    played_df = filter_active_rows(basic, *JOIN_KEY, "created_at").filter(
        "status = 'Played'"
    )
    basic_df = played_df.selectExpr(
        *JOIN_KEY,
        "created_at",
        "true AS is_basic",
        "team",
        "coalesce(pts, 0) AS points",
    )
    advanced_df = filter_active_rows(advanced, *JOIN_KEY, "created_at").selectExpr(
        *JOIN_KEY,
        "created_at",
        "false AS is_basic",
        "coalesce(usg_percent, 0) AS usage_pct",
        "coalesce(bpm, 0) AS box_plus_minus",
    )
    combined_df = basic_df.unionByName(advanced_df, allowMissingColumns=True)
    return start_batch_writer(
        derive(combined_df, **PERIOD_PARTITIONING), destination, _process_batch, every
    )


def _process_batch(batch: DataFrame, store: Store) -> None:
    buffered_df = _read_buffered_rows(batch, store)
    new_basic_pairs_df = _join_box_scores(
        basic=batch, advanced=batch.unionByName(buffered_df)
    )
    store.append(
        PAIRS_TABLE,
        new_basic_pairs_df.unionByName(
            _join_box_scores(basic=buffered_df, advanced=batch)
        ),
    )
    store.append(ARRIVALS_TABLE, batch, PERIOD_PARTITIONING)


def _read_buffered_rows(batch: DataFrame, store: Store) -> DataFrame:
    """Read buffered rows from the batch's periods and the adjacent ones.

    The periods are safe to collect because their number is bounded by the date range.
    """
    if ARRIVALS_TABLE not in store:
        return batch.limit(0)
    periods = batch.selectExpr("collect_set(period)").first()[0]
    candidate_periods = {period + offset for period in periods for offset in (-1, 0, 1)}
    return filter_by_params(store.read(ARRIVALS_TABLE), period=candidate_periods)


def _join_box_scores(basic: DataFrame, advanced: DataFrame) -> DataFrame:
    """Join the basic rows in `basic` to the advanced rows in `advanced` within the maximum gap."""
    left_df = basic.filter("is_basic").selectExpr(
        *JOIN_KEY, "team", "points", "created_at AS basic_at"
    )
    right_df = advanced.filter("NOT is_basic").selectExpr(
        *JOIN_KEY, "usage_pct", "box_plus_minus", "created_at AS advanced_at"
    )
    within_max_gap = (
        f"abs(unix_micros(basic_at) - unix_micros(advanced_at)) <= {MAX_GAP_MICROS}"
    )
    joined_df = left_df.join(right_df, JOIN_KEY).filter(within_max_gap)
    pairs_df = derive(joined_df, complete_at="greatest(basic_at, advanced_at)")
    return pairs_df.drop("basic_at", "advanced_at")
