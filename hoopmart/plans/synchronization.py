"""Incrementally sync the seven raw tables to a common cut-off by fetching only changed data.

A snapshot as of a cut-off excludes rows created after it and treats rows deleted after it as still
active. A correction soft-deletes one row and inserts another, so exactly one of the two is active
in any snapshot, regardless of how many connections read the source or when they read it.

Rows have no primary key, so they are upserted in groups: all rows of a game, or a single shot.
"""

from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hoopmart.operators.lineage import Scratch
from hoopmart.operators.membership import filter_bloom_matches
from hoopmart.operators.projection import derive
from hoopmart.operators.sizing import with_key_join_hint
from hoopmart.plans.concurrency import run_concurrently
from hoopmart.plans.sql_catalog import publish
from hoopmart.sources.origins import (
    DatabaseOrigin,
    Origin,
    open_destination,
    open_source,
    get_read_dependencies,
)
from hoopmart.sources.schemas import AUDIT_TIMESTAMP_COLUMNS, SOURCE_SCHEMAS
from hoopmart.sources.store import Store

CUT_OFF_METADATA_KEY = "source_cut_off"
SYNC_GROUP_KEYS = dict.fromkeys(SOURCE_SCHEMAS, "game_id") | {
    "player_shot_charts": "id"
}

# Changes mostly affect recently created rows, so older partitions are rarely rewritten.
PARTITION_BY_ARRIVAL_MONTH = {"arrival_month": "trunc(created_at, 'month')"}


class SyncResult(NamedTuple):
    """The result of syncing one raw table. `changed_groups` is None for a full load."""

    table_name: str
    changed_groups: int | None
    rows_removed: int
    rows_added: int


def sync_sources(
    spark: SparkSession, origin: Origin | str, warehouse: str, cut_off: datetime
) -> list[SyncResult]:
    """Sync each raw table to its source as of `cut_off`, and publish them all with that cut-off.

    If no cut-off is stored, as after a plain extract, tables are loaded in full. A naive `cut_off`
    is treated as UTC. It must not precede the stored cut-off or be in the future, and should allow
    time for open source transactions to commit. Hard deletes and updates that leave the audit
    timestamps unchanged are not detected; use `verification` to find those.
    """
    cut_off = cut_off.replace(tzinfo=cut_off.tzinfo or UTC)
    origin = open_source(spark, origin)
    draft = open_destination(spark, warehouse, [origin])
    last_cut_off = get_stored_cut_off(draft)
    if last_cut_off and cut_off < last_cut_off:
        raise ValueError(
            f"The copies are as of {last_cut_off}, and cannot go back to {cut_off}"
        )
    if cut_off > datetime.now(UTC):
        raise ValueError(
            f"The cut-off {cut_off} lies in the future, so changes could be lost"
        )

    def sync_table(name: str) -> SyncResult:
        if last_cut_off:
            return _replace_changed_groups(origin, draft, name, last_cut_off, cut_off)
        rows_removed = draft.read(name).count() if name in draft else 0
        draft.overwrite(
            name, snapshot_as_of(origin.read(name), cut_off), PARTITION_BY_ARRIVAL_MONTH
        )
        return SyncResult(name, None, rows_removed, draft.read(name).count())

    steps = {name: partial(sync_table, name) for name in SOURCE_SCHEMAS}
    results = run_concurrently(
        spark, steps, get_read_dependencies(dict.fromkeys(steps, origin))
    )
    draft.notes[CUT_OFF_METADATA_KEY] = cut_off.isoformat()
    publish(draft)
    return list(results.values())


def get_stored_cut_off(warehouse: Store) -> datetime | None:
    """Return the cut-off that the raw tables are synced to, or None if they are not synced."""
    iso_timestamp = warehouse.notes.get(CUT_OFF_METADATA_KEY)
    return iso_timestamp and datetime.fromisoformat(iso_timestamp)


def snapshot_as_of(df: DataFrame, cut_off: datetime) -> DataFrame:
    """Drop rows created after `cut_off` and revert soft deletes made after it."""
    cut_off_sql = _literal(cut_off)
    existing_df = df.filter(f"created_at IS NULL OR created_at <= {cut_off_sql}")
    return derive(
        existing_df, deleted_at=f"IF(deleted_at <= {cut_off_sql}, deleted_at, NULL)"
    )


def _replace_changed_groups(
    origin: Origin, draft: Store, name: str, since: datetime, until: datetime
) -> SyncResult:
    key = SYNC_GROUP_KEYS[name]
    start = _literal(since)
    end = _literal(until)
    window_filters = (
        f"{col} > {start} AND {col} <= {end}" for col in AUDIT_TIMESTAMP_COLUMNS
    )
    with Scratch(draft.spark) as scratch:
        if isinstance(origin, DatabaseOrigin):
            snapshot_df = snapshot_as_of(
                scratch.write(origin.read_touched(name, key, since, until)), until
            )
        else:
            snapshot_df = snapshot_as_of(origin.read(name), until)
        changed_keys_df = scratch.write(
            snapshot_df.filter(" OR ".join(window_filters)).select(key).distinct()
        )
        num_keys, num_non_null_keys = changed_keys_df.selectExpr(
            "count(*)", f"count({key})"
        ).first()
        if not num_keys:
            return SyncResult(name, 0, 0, 0)

        candidates_df = filter_bloom_matches(snapshot_df, changed_keys_df, num_keys)
        join_condition = candidates_df[key].eqNullSafe(changed_keys_df[key])
        batch_df = candidates_df.join(
            with_key_join_hint(changed_keys_df, num_keys), join_condition, "left_semi"
        )
        null_key_filter = f"{key} IS NULL" if num_keys > num_non_null_keys else "false"
        rows_added, rows_removed = draft.upsert(
            name, batch_df, [key], clearing=null_key_filter
        )
    return SyncResult(name, num_keys, rows_removed, rows_added)


def _literal(timestamp: datetime) -> str:
    return f"TIMESTAMP '{timestamp.isoformat()}'"
