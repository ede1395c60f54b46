"""Tests that bucketing, sorted files and pruning avoid unnecessary shuffles and scans."""

import re
from datetime import date

import pytest

from hoopmart.analytics import reports
from hoopmart.models.catalog import CLUSTER_BY_GAME, MODELS
from hoopmart.models.tables import DateRange, Tables, open_tables
from hoopmart.operators.assertions import (
    AssertionObserver,
    accepted_values,
    not_null,
    unique,
)
from hoopmart.operators.pruning import MAX_RANGES, compute_key_ranges
from hoopmart.plans import quality
from hoopmart.plans.refresh import build
from hoopmart.sources import clustering
from hoopmart.sources.store import BUCKETS_METADATA_KEY, Store
from tests.support.compare import assert_same_rows
from tests.support.league import InMemorySource, create_df, game, team_row, values
from tests.support.session import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    count_scanned_rows,
    settings,
    get_shuffled_columns,
)

# Per intermediate model: one column found only in its basic stats, one only in its advanced stats.
METRIC_COLUMNS = {
    "int_team_performance": ("pace", "offensive_rating"),
    "int_player_performance": ("steals", "usage_pct"),
}


@pytest.mark.parametrize("name", METRIC_COLUMNS)
def test_box_scores_use_bucketed_join_or_shuffle_once(
    spark, warehouse, dirty_folder, name
):
    with settings(spark, NO_BROADCAST_CONF):
        stored_tables = open_tables(spark, warehouse)
        raw_tables = open_tables(spark, dirty_folder)
        for df, expected_shuffles in [
            (stored_tables.derive(name), 0),
            (raw_tables[name], 1),
        ]:
            team_shuffles = [
                columns for columns in get_shuffled_columns(df) if "team" in columns
            ]
            assert [
                sum(c in columns for columns in team_shuffles)
                for c in METRIC_COLUMNS[name]
            ] == [expected_shuffles] * 2
        assert_same_rows(stored_tables.derive(name), stored_tables[name])


def test_compaction_restores_bucketing_after_upsert_and_leaves_no_catalog_tables(
    spark, tmp_path
):
    def joins_without_shuffle() -> bool:
        with settings(spark, NO_BROADCAST_CONF):
            joined_df = store.read("t").join(store.read("t"), ["game_id", "n"])
            assert values(joined_df) == values(store.read("t").dropna())
            return not get_shuffled_columns(joined_df)

    store = Store(spark, tmp_path / "a store")
    schema = "game_id string, n int"
    store.overwrite(
        "t",
        create_df(spark, schema, [("a", 1), ("b", 1), (None, 1)]),
        clustering=CLUSTER_BY_GAME,
    )
    assert joins_without_shuffle()
    store.upsert("t", create_df(spark, schema, [("b", 2)]), ["game_id"])
    assert (
        values(store.read("t")) == [(None, 1), ("a", 1), ("b", 2)]
        and not joins_without_shuffle()
    )
    store.compact("t")
    assert joins_without_shuffle() and not spark.catalog.listTables(pattern="hoopmart*")


def test_enriched_shots_shuffle_once_and_shot_fact_has_no_shuffle(
    spark, warehouse, dirty_folder
):
    with settings(spark, NO_BROADCAST_CONF):
        tables = open_tables(spark, warehouse)
        shuffles = get_shuffled_columns(
            tables.derive("int_player_shots_enriched", to_store=True)
        )
        assert sum("shot_x_coordinate" in columns for columns in shuffles) == 1
        fact_df = tables.derive("fct_player_shots")
        assert not re.search("Exchange|Join", get_physical_plan(fact_df))
    assert_same_rows(fact_df, open_tables(spark, dirty_folder)["fct_player_shots"])


def test_incremental_quarter_scoring_load_prunes_line_score_scan(
    spark, samples, tmp_path, monkeypatch
):
    monkeypatch.setattr(clustering, "ROW_GROUP_ROWS", 100)
    raw_tables = open_tables(spark, samples / "sf0.1")
    store = Store(spark, tmp_path)
    store.notes[BUCKETS_METADATA_KEY] = 2
    store.overwrite(
        "line_scores", raw_tables["line_scores"], clustering=CLUSTER_BY_GAME
    )
    for name in ("resolved_games", "dim_teams"):
        store.overwrite(name, raw_tables[name], MODELS[name].partition_by)

    date_range = DateRange(date(2024, 1, 10), date(2024, 2, 10))
    batch_df = Tables(store, store).derive("fct_quarter_scoring", date_range)
    in_range_df = raw_tables["line_scores"].join(
        raw_tables["games"].filter(date_range.condition()), "game_id", "left_semi"
    )
    assert not in_range_df.filter(
        f"created_at > DATE '{date_range.last}' + 30"
    ).isEmpty()
    assert (
        count_scanned_rows(batch_df, "q1")
        < 2 * in_range_df.count()
        < raw_tables["line_scores"].count() / 8
    )
    assert_same_rows(
        batch_df, raw_tables["fct_quarter_scoring"].filter(date_range.condition())
    )


def test_key_ranges_are_capped_cover_all_keys_and_are_not_widened_by_outliers(spark):
    stored_df = spark.range(100_000).selectExpr("lpad(id, 6, '0') AS k", "id")
    keys_df = stored_df.filter("id BETWEEN 50000 AND 50999 OR id = 7").select("k")
    condition, count = compute_key_ranges(
        keys_df.union(create_df(spark, "k string", [(None,)]))
    )
    assert stored_df.filter(condition).count() == count == 1001
    sparse_df = spark.range(1000).selectExpr("char(id % 90 + 33) || id AS k")
    condition, count = compute_key_ranges(sparse_df)
    assert (
        sparse_df.filter(condition).count() == count
        and str(condition).count("<=") <= MAX_RANGES
    )
    assert stored_df.filter(compute_key_ranges(keys_df.limit(0)).condition).isEmpty()


def test_reports_use_latest_non_empty_season_without_repeating_joins(spark, tmp_path):
    game_dates = {
        "old": "2022-01-01",
        "latest": "2023-01-01",
        "no box score yet": "2024-01-01",
    }
    box_scores = [team_row("old", "ANT"), team_row("latest", "BEE")]
    games = [game(game_id, game_date) for game_id, game_date in game_dates.items()]
    source = InMemorySource(spark, games=games, team_game_basic_stats=box_scores)
    stored_tables = build(
        spark, str(tmp_path), ["int_team_performance"], origin=source
    ).tables
    for tables in (Tables(source), stored_tables):
        ratings_df = reports.run_report(reports.report_team_ratings, tables)
        assert not re.search("Join|Subquery", get_physical_plan(ratings_df))
        assert values(ratings_df, "team", "games") == [("BEE", 1)]
    assert all("season_start_year=2022" in file for file in ratings_df.inputFiles())
    assert reports.run_report(
        reports.report_player_impact, Tables(InMemorySource(spark))
    ).isEmpty()


def test_observer_reports_passed_row_level_assertions(spark, tmp_path):
    checks = [
        not_null("game_id"),
        not_null("n"),
        accepted_values("n", 1),
        accepted_values("n", 2),
    ]
    observer = AssertionObserver([*checks, unique("game_id")])
    assert observer.passed() == set()
    df = create_df(spark, "game_id string, n int", [("a", 1), ("b", None)])
    Store(spark, tmp_path).overwrite(
        "t", observer.watch(df), clustering=CLUSTER_BY_GAME
    )
    assert observer.passed() == {checks[0], checks[2]}


def test_checks_passed_during_build_need_no_extra_scan(
    spark, dirty_folder, tmp_path, monkeypatch
):
    scanned_checks = []
    find_failures = quality.find_failures

    def spy_find_failures(df, checks):
        scanned_checks.extend(check.check_name for check in checks)
        return find_failures(df, checks)

    monkeypatch.setattr(quality, "find_failures", spy_find_failures)
    models = [
        "stg_line_scores",
        "stg_games",
        "stg_team_game_adv_stats",
        "int_team_performance",
    ]
    checks = build(spark, str(tmp_path), models, origin=dirty_folder).checks
    assert sum(check.check_name == "not_null" for check in checks) == 6
    assert sorted(scanned_checks) == ["unique", "unique_combination"]
