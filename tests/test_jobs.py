"""Tests for refreshes, incremental loads, data quality checks, audits and extracts."""

import logging
import threading
from datetime import date
from functools import partial

import pytest
from hoopmart.analytics.queries import report_top_scorers
from hoopmart.models.catalog import MODELS
from hoopmart.models.tables import open_tables
from hoopmart.plans.concurrency import run_concurrently
from hoopmart.plans.quality import check_table
from hoopmart.plans.refresh import build
from hoopmart.plans.sql_catalog import DEFAULT_PREFIX, SCHEMA_SUFFIXES
from hoopmart.sources.store import Store
from tests.support.league import (
    InMemorySource,
    box_score,
    game,
    utc_datetime,
    shot,
    create_tables,
    team_row,
    values,
)

FACT_TABLE = "fct_game_results"

# The stored fact's latest date is 31 March, so the next incremental batch starts on 1 March.
INITIAL_GAMES = [
    game("old", "2024-02-29"),
    game("edge", "2024-03-01"),
    game("gone", "2024-03-20"),
    game("last", "2024-03-31"),
]
UPDATED_GAMES = [
    game("old", "2024-02-29", score=(111, 90)),
    game("late", "2024-01-15"),
    game("edge", "2024-03-01", score=(112, 90)),
    game("gone", "2024-03-20", deleted_at=utc_datetime("2024-04-01")),
    game("last", "2024-03-31"),
    game("new", "2024-04-02"),
]
EXPECTED_AFTER_BOTH_RUNS = [
    ("edge", 112),
    ("gone", 100),
    ("last", 100),
    ("new", 100),
    ("old", 100),
]


def load_games(spark, root, games, **options):
    return build(
        spark,
        str(root),
        [FACT_TABLE],
        origin=InMemorySource(spark, games=games),
        **options,
    )


def read_stored_games(spark, root) -> list:
    return values(Store(spark, root).read(FACT_TABLE), "game_id", "home_points")


def test_late_arriving_free_throw_is_upserted_without_duplicates(spark, tmp_path):
    def load_shots(made: int):
        source = InMemorySource(
            spark,
            games=[game("g")],
            player_shot_charts=[shot(1)],
            player_game_basic_stats=[box_score("g", "ann", ft=made, fta=made + 1)],
        )
        [result] = build(
            spark, str(tmp_path), ["fct_player_shots"], origin=source
        ).fact_loads
        return result.batch_rows, result.rows_replaced

    assert [load_shots(made=1), load_shots(made=2)] == [(3, 0), (4, 3)]
    stored_df = Store(spark, tmp_path).read("fct_player_shots")
    expected = [(None, False), (1, False), (1, True), (2, True)]
    assert values(stored_df, "ft_number", "is_made") == expected


def test_interrupted_run_publishes_nothing_and_retry_matches_clean_run(
    spark, tmp_path, monkeypatch
):
    def interrupt_publish(store):
        raise InterruptedError

    load_games(spark, tmp_path, INITIAL_GAMES)
    published = read_stored_games(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "publish", interrupt_publish)
        load_games(spark, tmp_path, UPDATED_GAMES)
    assert read_stored_games(spark, tmp_path) == published

    load_games(spark, tmp_path, UPDATED_GAMES)
    assert read_stored_games(spark, tmp_path) == EXPECTED_AFTER_BOTH_RUNS


@pytest.fixture
def default_names(spark):
    """Drop persistent views on teardown, or they block later dry runs with the default prefix."""
    yield
    for table, suffix in SCHEMA_SUFFIXES.items():
        spark.sql(f"DROP VIEW IF EXISTS {DEFAULT_PREFIX}{suffix}.{table}")


def test_passing_checks_clear_only_that_tables_failures(spark, tmp_path):
    store = Store(spark, tmp_path)
    null_key_rows = [team_row(None, "ANT")]
    dirty_tables = create_tables(
        spark, line_scores=null_key_rows, team_game_adv_stats=null_key_rows
    )
    check_table(dirty_tables, store, "line_scores")
    check_table(dirty_tables, store, "team_game_adv_stats")
    check_table(create_tables(spark), store, "line_scores")
    assert list(store) == ["failures_team_game_adv_stats"]


def test_warehouse_materializes_tables_but_not_views(spark, warehouse):
    tables = open_tables(spark, warehouse)
    assert all(tables.is_stored(name) == model.stored for name, model in MODELS.items())


def test_independent_tasks_run_concurrently_and_failure_skips_downstream_tasks(spark):
    barrier = threading.Barrier(2, timeout=30)
    completed = []

    def run_task(name: str) -> None:
        if name in ("good", "bad"):
            barrier.wait()
        if name == "bad":
            raise ZeroDivisionError
        completed.append(name)

    deps = {"after good": ["good"], "after bad": ["bad"]}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {n: partial(run_task, n) for n in ["good", "bad", *deps]}, deps
        )
    assert completed == ["good", "after good"]
