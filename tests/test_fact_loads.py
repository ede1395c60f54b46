"""Tests for the key locator and the synthetic IDs of generated free throws."""

from datetime import date
from pathlib import Path

import pytest

from hoopmart.functions import keys
from hoopmart.models.catalog import MODELS
from hoopmart.operators import identifiers
from hoopmart.operators.lineage import materialize
from hoopmart.plans.refresh import build
from tests.support.league import (
    InMemorySource,
    box_score,
    create_df,
    game,
    shot,
    values,
)
from tests.support.session import NO_BROADCAST_CONF, count_shuffled_rows, settings

GAMES = MODELS["fct_game_results"]
SHOTS = MODELS["fct_player_shots"]


def create_shots_df(spark, *rows: tuple):
    """Build a minimal shot fact from (shot_id, game_id, day) rows. Negative IDs are free throws."""
    return create_df(
        spark, "shot_id bigint, game_id string, day string", list(rows)
    ).selectExpr(
        "string(shot_id) AS shot_key",
        "shot_id",
        "game_id",
        "shot_id < 0 AS is_free_throw",
        "'season' AS season_key",
        "date(day) AS game_date",
    )


def corrupt_months_except(root: Path, *months: str) -> int:
    """Corrupt the fact files outside `months` so reading them fails. Return how many are intact."""
    files = list(root.glob("tables/fct_*/*/*/game_month=*/*.parquet"))
    files_to_corrupt = [
        file for file in files if file.parent.name.split("=")[1][:7] not in months
    ]
    for file in files_to_corrupt:
        file.write_text("deliberately corrupted for the test")
    return len(files) - len(files_to_corrupt)


def test_colliding_free_throws_get_unique_stable_ids(spark, tmp_path, monkeypatch):
    def load_ids(full: bool = False, **ft_made: int) -> dict[tuple, int]:
        source = InMemorySource(
            spark,
            games=[game("g")],
            player_shot_charts=[shot(len(player), player) for player in ft_made],
            player_game_basic_stats=[
                box_score("g", p, ft=n, fta=n + 2) for p, n in ft_made.items()
            ],
        )
        tables = build(
            spark, str(tmp_path), [SHOTS.name], origin=source, full=full
        ).tables
        free_throws_df = tables[SHOTS.name].filter("is_free_throw")
        rows = values(free_throws_df, "player_key", "is_made", "ft_number", "shot_id")
        ids = {row[:3]: row[3] for row in rows}
        assert len(rows) == len(set(ids.values())) and max(ids.values()) < 0
        return ids

    # Force collisions: only 16 hash values for up to 36 free throws.
    monkeypatch.setattr(keys, "ID_BITS", 4)
    first_ids = load_ids(zelda=6, yuri=4)
    # The new player sorts first, and one player's box score is removed but their fact rows remain.
    second_ids = load_ids(ann=18, zelda=8)
    assert (len(first_ids), len(second_ids)) == (
        14,
        36,
    ) and first_ids.items() < second_ids.items()
    assert load_ids(full=True, ann=18, zelda=8, yuri=4) == second_ids


def test_new_collisions_continue_each_stripes_id_sequence(spark, monkeypatch):
    monkeypatch.setattr(keys, "ID_BITS", 3)
    monkeypatch.setattr(identifiers, "STRIPES", 2)
    reassigned_df, previous_ids = None, {}
    for row_count in (30, 30, 100):
        df = spark.range(row_count).selectExpr(
            "-id AS k", f"id >= {len(previous_ids)} AS is_new"
        )
        reassigned_df = materialize(
            identifiers.resolve_hash_collisions(df, ["k"], reassigned_df)
        )
        ids = dict(
            values(identifiers.with_ids(df, ["k"], reassigned_df, "id"), "k", "id")
        )
        assert (
            previous_ids.items() <= ids.items() and len(set(ids.values())) == row_count
        )
        previous_ids = ids
    assert reassigned_df.count() == 100 - 8


def test_incremental_run_resolves_all_collisions_without_shuffling_history(
    spark, monkeypatch
):
    monkeypatch.setattr(keys, "ID_BITS", 20)
    history_df = spark.range(50_000).selectExpr("id AS k", "true AS is_new")
    previous_df = materialize(
        identifiers.resolve_hash_collisions(history_df, ["k"], None)
    )
    df = spark.range(50_200).selectExpr("id AS k", "id >= 50000 AS is_new")
    with settings(spark, NO_BROADCAST_CONF):
        reassigned_df = identifiers.resolve_hash_collisions(df, ["k"], previous_df)
        assert 200 <= count_shuffled_rows(reassigned_df, "is_new") < 2_000
    ids_df = identifiers.with_ids(df, ["k"], reassigned_df, "id")
    assert (
        reassigned_df.count() > previous_df.count()
        and ids_df.select("id").distinct().count() == 50_200
    )


def test_hashes_in_reserved_id_range_are_reassigned(spark, monkeypatch):
    monkeypatch.setattr(identifiers, "LOWEST_REASSIGNED", -(2**62))
    df = spark.range(50).selectExpr("id AS k", "true AS is_new")
    keys_in_range = values(df.filter(keys.synthetic_id("k") >= -(2**62)), "k")
    assert (
        values(identifiers.resolve_hash_collisions(df, ["k"], None), "k")
        == keys_in_range
        != []
    )
