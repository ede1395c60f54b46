"""Tests that incrementally synced snapshots match the full sources filtered as of a cut-off."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest

from hoopmart.cli import main
from hoopmart.plans.refresh import extract_sources
from hoopmart.plans.synchronization import (
    SYNC_GROUP_KEYS,
    SyncResult,
    get_stored_cut_off,
    sync_sources,
)
from hoopmart.sources.origins import FileSource, open_source
from hoopmart.sources.schemas import AUDIT_TIMESTAMP_COLUMNS, SOURCE_SCHEMAS
from hoopmart.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.database import FakeDatabase
from tests.support.dirt import write_dirty_copy
from tests.support.league import InMemorySource, line_score, utc_datetime, values

MARCH = utc_datetime("2024-03-01")
APRIL = utc_datetime("2024-04-01")
TICK = timedelta(microseconds=1)

LINE_SCORES = [
    line_score(
        "untouched",
        "ANT",
        1,
        created_at=utc_datetime("2023-01-05"),
        updated_at=MARCH - TICK,
    ),
    line_score("corrected", "ANT", 2, created_at=MARCH, deleted_at=APRIL),
    line_score("corrected", "ANT", 3, created_at=APRIL),
    *[line_score("corrected", "BEE", 4)] * 2,
    line_score("corrected later", "ANT", 5, created_at=MARCH, deleted_at=APRIL + TICK),
    line_score("corrected later", "ANT", 6, created_at=APRIL + TICK),
    line_score(None, "ANT", 7, created_at=MARCH),
    line_score(None, "BEE", 8, created_at=MARCH + TICK),
    line_score("long ago", "ANT", 9, created_at=utc_datetime("2023-01-06")),
]


def reference_as_of(rows: list[dict], cut_off: datetime) -> list[dict]:
    def is_after_cut_off(timestamp: datetime | None) -> bool:
        return timestamp is not None and timestamp > cut_off

    existing_rows = [row for row in rows if not is_after_cut_off(row["created_at"])]
    return [
        row | {"deleted_at": None} if is_after_cut_off(row["deleted_at"]) else row
        for row in existing_rows
    ]


def test_each_snapshot_matches_source_as_of_cut_off(spark, samples, tmp_path):
    source_dir = write_dirty_copy(samples / "sf0.001", tmp_path / "raw")
    root = str(tmp_path / "copies")
    main(["sync", "--origin", source_dir, "--warehouse", root, "2024-03-01"])
    results = sync_sources(spark, source_dir, root, APRIL)
    snapshots = open_source(spark, root)
    assert get_stored_cut_off(snapshots) == APRIL
    for name, result in zip(SOURCE_SCHEMAS, results, strict=True):
        source_table, group_key = (
            FileSource(spark, source_dir).read(name).toArrow(),
            SYNC_GROUP_KEYS[name],
        )
        before, after = (
            reference_as_of(source_table.to_pylist(), cut_off)
            for cut_off in (MARCH, APRIL)
        )
        assert_same_rows(
            snapshots.read(name), pa.Table.from_pylist(after, source_table.schema)
        )
        changes = (
            (row[group_key], row[column])
            for row in after
            for column in AUDIT_TIMESTAMP_COLUMNS
            if row[column]
        )
        changed_keys = {key for key, timestamp in changes if MARCH < timestamp <= APRIL}
        row_counts = (
            sum(row[group_key] in changed_keys for row in rows)
            for rows in (before, after)
        )
        assert changed_keys and result == SyncResult(
            name, len(changed_keys), *row_counts
        )


def test_database_sync_is_incremental_and_can_be_retried_after_failure(
    spark, tmp_path, monkeypatch
):
    def fail_publish(store):
        raise InterruptedError

    def read_active_q1_scores() -> list[int]:
        return values(
            Store(spark, root).read("line_scores").filter("deleted_at IS NULL"), "q1"
        )

    source = InMemorySource(spark, line_scores=LINE_SCORES)
    root = str(tmp_path)
    sync_sources(spark, source, root, MARCH)
    initial_locations = set(Store(spark, root).locations("line_scores"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "publish", fail_publish)
        sync_sources(spark, source, root, APRIL)
    assert (
        read_active_q1_scores() == [1, 2, 4, 4, 5, 7, 9]
        and get_stored_cut_off(Store(spark, root)) == MARCH
    )

    database = FakeDatabase(
        {name: source.read(name) for name in SOURCE_SCHEMAS}, connections=1
    )
    assert SyncResult("line_scores", 2, 4, 6) in sync_sources(
        spark, database, root, APRIL
    )
    assert read_active_q1_scores() == [1, 3, 4, 4, 5, 7, 8, 9]
    [[fetched_df]] = [
        database.slices(table) for table in database.reads if "line_scores" in table
    ]
    assert "long ago" not in values(fetched_df, "game_id")
    [unchanged_partition] = initial_locations.intersection(
        Store(spark, root).locations("line_scores")
    )
    assert unchanged_partition.endswith("arrival_month=2023-01-01")
    assert not any(
        result.changed_groups for result in sync_sources(spark, source, root, APRIL)
    )


def test_earlier_or_future_cut_off_is_rejected_and_full_extract_clears_cut_off(
    spark, tmp_path
):
    source = InMemorySource(spark)
    root = str(tmp_path)
    assert {
        result.changed_groups for result in sync_sources(spark, source, root, APRIL)
    } == {None}
    with pytest.raises(ValueError, match="cannot go back"):
        sync_sources(spark, source, root, MARCH)
    with pytest.raises(ValueError, match="in the future"):
        sync_sources(spark, source, root, datetime.now(UTC) + timedelta(days=1))
    assert get_stored_cut_off(extract_sources(spark, source, root)) is None
