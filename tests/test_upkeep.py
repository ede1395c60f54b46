"""Tests for warehouse maintenance jobs: catalog registration, backfills and verification."""

from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from hoopmart.cli import main
from hoopmart.plans import queries as jobs
from hoopmart.plans.refresh import (
    backfill,
    build,
    extract_sources,
    load_lookups,
    refresh,
)
from hoopmart.plans.repeats import DEDUP_SPECS
from hoopmart.plans.sql_catalog import register_warehouse
from hoopmart.plans.verification import DIFFERENCES_PREFIX
from hoopmart.sources.store import Store
from tests.support.league import InMemorySource, game, line_score, utc_datetime, values

MARCH = (date(2024, 3, 1), date(2024, 3, 31))


def test_catalog_reflects_later_jobs_and_preserves_user_views(spark, tmp_path):
    root = str(tmp_path)
    client_session = spark.newSession()
    extract_sources(spark, InMemorySource(spark), root)
    load_lookups(spark, InMemorySource(spark), root)
    build(spark, root, ["fct_game_results"])
    assert register_warehouse(spark, root, "live") == register_warehouse(spark, root)
    spark.sql("CREATE VIEW live_marts.ours AS SELECT 1 AS n")
    assert client_session.table("live_marts.fct_game_results").isEmpty()

    extract_sources(spark, InMemorySource(spark, games=[game("new")]), root)
    assert values(client_session.table("live_staging.stg_games"), "game_id") == ["new"]
    build(spark, root, ["fct_game_results"])
    assert values(client_session.table("live_marts.fct_game_results"), "game_id") == [
        "new"
    ]
    assert values(client_session.table("live_marts.ours"), "n") == [1]


def test_backfill_requires_existing_facts_and_non_empty_date_range(spark, tmp_path):
    with pytest.raises(LookupError, match="needs a refresh first"):
        backfill(spark, str(tmp_path), *MARCH)
    with pytest.raises(ValueError, match="holds no day"):
        backfill(spark, str(tmp_path), *reversed(MARCH))


def test_snapshot_verification_reports_multiset_differences_until_reextracted(
    spark, tmp_path
):
    root = str(tmp_path / "warehouse")
    report_dir = str(tmp_path / "findings")
    duplicate_row = line_score("g", "ANT", 1)
    null_key_row = line_score(None, None)
    stored_rows = [
        duplicate_row,
        null_key_row,
        line_score("g", "BEE", updated_at=utc_datetime("2024-01-01")),
    ]
    updated_row = stored_rows[2] | {
        "updated_at": utc_datetime("2024-01-01 00:00:00.000001")
    }
    source = InMemorySource(
        spark, line_scores=[*[duplicate_row] * 3, null_key_row, updated_row]
    )
    extract_sources(spark, InMemorySource(spark, line_scores=stored_rows), root)

    counts_df = jobs.verify_source_snapshot(spark, source, root, report_dir)
    assert values(counts_df.filter("NOT is_current")) == [
        ("line_scores", 3, 5, 2, 1, 3, False)
    ]
    assert ("games", 0, 0, 0, 0, 0, True) in values(counts_df)
    diff_df = Store(spark, report_dir).read(DIFFERENCES_PREFIX + "line_scores")
    expected = [("missing", "ANT", 2), ("missing", "BEE", 1), ("stale", "BEE", 1)]
    assert values(diff_df, "side", "team", "copies") == expected
    assert Store(spark, root).release_number == 1

    extract_sources(spark, source, root)
    assert all(
        values(
            jobs.verify_source_snapshot(spark, source, root, report_dir), "is_current"
        )
    )
    assert Store(spark, report_dir).read(DIFFERENCES_PREFIX + "line_scores").isEmpty()
    with pytest.raises(ValueError, match="a folder of its own"):
        jobs.verify_source_snapshot(spark, source, root, root)


def reference_resolve_duplicates(
    name: str, rows: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Return the deduplicated and quarantined rows, keeping the highest-priority row per key."""
    order_column = {"games": "game_id", "player_shot_charts": "id"}.get(
        name, "updated_at"
    )

    def get_sort_key(row: dict) -> list:
        return [
            (value is not None, value) for value in (row[order_column], *row.values())
        ]

    rows_by_key, quarantined_rows = {}, []
    for row in sorted(rows, key=get_sort_key, reverse=order_column == "updated_at"):
        key = tuple(row[column] for column in DEDUP_SPECS[name].key)
        if row["deleted_at"]:
            quarantined_rows.append(row | {"reason": "deleted"})
        elif None in key and order_column != "id":
            quarantined_rows.append(row | {"reason": "keyless"})
        elif rows_by_key.setdefault(key, row) is not row:
            quarantined_rows.append(row | {"reason": "repeat"})
    return list(rows_by_key.values()), quarantined_rows
