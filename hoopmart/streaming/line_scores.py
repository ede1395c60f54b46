"""Merge inserts, updates and soft deletes into one current line score per game and team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.projection import derive
from hoopmart.sources.store import Store
from hoopmart.streaming.feeds import start_batch_writer

MERGED_TABLE = "merged_line_scores"
KEYLESS_TABLE = "keyless_line_scores"

MERGE_KEY = ["game_id", "team"]
KEY_NOT_NULL = "game_id IS NOT NULL AND team IS NOT NULL"
PERIODS = ("q1", "q2", "q3", "q4", "ot1", "ot2", "ot3")

# Deduplication keeps the row that sorts highest by these columns; nulls sort lowest.
PRECEDENCE_COLUMNS = ("changed_at", "is_live", "total", *PERIODS)

# Most changes affect recent rows, so a merge rewrites only the last few quarterly partitions.
QUARTER_PARTITIONING = {
    "changed_quarter": "coalesce(floor(unix_seconds(changed_at) / (91 * 86400)), 0)"
}


def merge_line_scores(
    changes: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw line scores by game and team, quarantining rows with null keys.

    Deletes are stored as tombstones, so an older row that arrives late cannot overwrite them.
    The streaming state holds each key's latest version and the quarters of all its changes. The
    stored row must be in one of those partitions, so a batch prunes the rest. A row with a null
    key is keyed by its full contents and stored as `raw`, with its occurrence count in `copies`.
    """
    versions_df = derive(
        changes,
        raw=F.when(F.expr(f"NOT ({KEY_NOT_NULL})"), F.struct(*changes.columns)),
        changed_at="coalesce(deleted_at, updated_at, created_at)",
        is_live="deleted_at IS NULL",
        **QUARTER_PARTITIONING,
    )
    state_df = aggregate_by(
        versions_df,
        [*MERGE_KEY, "raw"],
        winner=f"max(struct({', '.join(PRECEDENCE_COLUMNS)}))",
        quarters="collect_set(changed_quarter)",
        copies="count(*)",
    )
    return start_batch_writer(state_df, destination, _upsert_batch, every)


def read_current_line_scores(store: Store) -> DataFrame:
    """Return the latest line score for each game and team, excluding soft-deleted rows."""
    return (
        store.read(MERGED_TABLE)
        .filter("is_live")
        .select(*MERGE_KEY, *PERIODS, "total", "changed_at")
    )


def _upsert_batch(changed: DataFrame, store: Store) -> None:
    quarters_df = changed.selectExpr("explode(quarters) AS quarter").agg(
        F.collect_set("quarter")
    )
    partition_predicate = F.col("changed_quarter").isin(quarters_df.first()[0])
    latest_df = changed.filter(KEY_NOT_NULL).select(*MERGE_KEY, "winner.*")
    store.upsert(
        MERGED_TABLE,
        latest_df,
        MERGE_KEY,
        QUARTER_PARTITIONING,
        within=partition_predicate,
    )
    null_key_df = changed.filter(f"NOT ({KEY_NOT_NULL})").select(
        "raw", "copies", "winner.changed_at"
    )
    store.upsert(
        KEYLESS_TABLE,
        null_key_df,
        ["raw"],
        QUARTER_PARTITIONING,
        within=partition_predicate,
    )
