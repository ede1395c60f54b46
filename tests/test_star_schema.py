"""Tests for the star schema invariants of a published warehouse built from dirty tables."""

import pytest

from hoopmart.models.catalog import MODELS, select_models
from hoopmart.models.tables import open_tables
from tests.support.league import values

DIMENSION_KEYS = {
    "team_key": "dim_teams",
    "player_key": "dim_players",
    "season_key": "dim_seasons",
    "date_key": "dim_dates",
    "arena_key": "dim_arenas",
    "shot_zone_key": "dim_shot_zones",
    "archetype_key": "dim_player_game_archetypes",
}


@pytest.fixture(scope="module")
def tables(spark, warehouse):
    return open_tables(spark, warehouse)


@pytest.fixture(scope="module")
def members(tables) -> dict[str, list]:
    return {
        key: values(tables[dimension], key) for key, dimension in DIMENSION_KEYS.items()
    }


def test_dimension_keys_are_unique_and_never_null(members):
    for key_column, key_values in members.items():
        assert len(set(key_values) - {None}) == len(key_values), key_column


@pytest.mark.parametrize("fact", select_models("fact"))
def test_fact_foreign_keys_exist_in_dimensions(tables, members, fact):
    fact_df = tables[fact].drop(MODELS[fact].load_key)
    key_columns = [column for column in fact_df.columns if column.endswith("_key")]
    distinct_keys = fact_df.selectExpr(
        *(f"collect_set({column})" for column in key_columns)
    ).first()
    for column, keys in zip(key_columns, distinct_keys, strict=True):
        assert keys and set(keys) <= set(
            members.get(column, members["team_key"])
        ), column


def test_period_point_differentials_sum_to_zero(tables):
    by_period = tables["fct_quarter_scoring"].groupBy("game_id", "period")
    totals_df = by_period.sum("period_point_differential").toDF(
        "game_id", "period", "margin"
    )
    assert set(values(totals_df, "margin")) == {0}


def test_matching_shots_to_games_preserves_all_shots(tables):
    staged_df, matched_df = tables.pick(
        "stg_player_shot_charts", "match_shots_to_games"
    )
    assert staged_df.join(matched_df, "shot_id", "left_anti").isEmpty()
