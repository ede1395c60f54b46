"""Test model logic on hand-computed cases, including quirks that downstream consumers rely on."""

from decimal import Decimal

import pytest

from hoopmart.models.catalog import MODELS, select_models
from hoopmart.sources.schemas import RAW_SCHEMAS
from tests.support.league import (
    TEAMS,
    box_score,
    game,
    line_score,
    utc_datetime,
    advanced_box_score,
    shot,
    create_tables,
    team,
    team_row,
    values,
)

DELETED = {"deleted_at": utc_datetime("2024-05-01")}


def test_models_are_in_topological_order():
    available = set(RAW_SCHEMAS)
    for name, model in MODELS.items():
        assert available >= set(model.inputs), name
        available.add(name)


def test_no_model_depends_on_potentially_stale_fact_tables():
    facts = set(select_models("fact"))
    assert not [name for name, model in MODELS.items() if facts & set(model.inputs)]


def test_models_are_selected_by_layer_or_name():
    assert len(select_models("staging")) == 11
    assert select_models("fct_player_shots", "dim_teams") == [
        "dim_teams",
        "fct_player_shots",
    ]
    with pytest.raises(ValueError, match="neither a model nor"):
        select_models("stagign")


def test_line_scores(spark):
    line_scores = [line_score("g", "ANT", 30, 22, 30, None), line_score("g", None, 1)]
    line_scores.append(line_score("g", "BEE", 1, **DELETED))
    [row] = create_tables(spark, line_scores=line_scores)["stg_line_scores"].collect()
    assert (row.first_half_points, row.second_half_points, row.total_points) == (
        52,
        30,
        None,
    )
    assert (row.q2_momentum, row.q3_momentum, row.q4_momentum) == (-8, 8, -30)
    assert (row.best_quarter, row.min_quarter_score, row.had_ot1) == ("Q1", 0, False)


def test_time_slot_uses_last_digit_of_hour(spark):
    slots = {
        "7:30p": "Prime Time",
        "12:00p": "Afternoon",
        "11:00p": "Afternoon",
        "5:00p": "Late Night",
        "7:30 PM": "Late Night",
        None: "Late Night",
    }
    staged_df = create_tables(
        spark, games=[game(str(t), start_time_et=t) for t in slots]
    )["stg_games"]
    assert dict(values(staged_df, "start_time_et", "game_time_slot")) == slots


def test_overtime_requires_points_in_non_deleted_line_score(spark):
    line_scores = [team_row("a", "ANT", ot2=4)] * 2 + [team_row("b", "ANT", ot1=0)]
    line_scores.append(team_row("c", "ANT", ot1=9, **DELETED))
    staged_df = create_tables(
        spark, games=[game(game_id) for game_id in "abcd"], line_scores=line_scores
    )["stg_games"]
    assert values(staged_df, "game_id", "is_overtime") == [
        (game_id, game_id == "a") for game_id in "abcd"
    ]


def test_player_box_scores(spark):
    rows = [
        box_score("g", "a", mp="34:31", pts=10, trb=10, ast=9),
        box_score("g", "b", mp="25", pts=10, stl=10, blk=10, status="played"),
        box_score("g", "c", mp="1.005", status=None),
    ]
    staged_df = create_tables(spark, player_game_basic_stats=rows)[
        "stg_player_game_basic_stats"
    ]
    flags = ["likely_starter", "did_play", "is_double_double", "is_triple_double"]
    assert values(staged_df, "player_id", "minutes_played", *flags) == [
        ("a", Decimal("34.52"), True, True, True, False),
        ("b", Decimal("25.00"), False, False, True, True),
        ("c", Decimal("1.01"), False, False, False, False),
    ]


def test_possessions_pace_and_four_factors(spark):
    row = team_row(
        "g", "ANT", fg=40, fga=80, three_p=10, fta=25, orb=10, drb=30, tov=14, pts=114
    )
    tables = create_tables(
        spark, team_game_basic_stats=[row, team_row("g", "BEE", mp=0)]
    )
    metric_columns = """possessions_estimate pace effective_fg_pct turnover_rate offensive_rebound_rate
        free_throw_rate points_per_possession""".split()
    empty_row, populated_row = values(
        tables["stg_team_game_basic_stats"], *metric_columns
    )
    assert populated_row == pytest.approx((95, 95, 0.5625, 14 / 105, 0.25, 0.3125, 1.2))
    assert empty_row == (0,) * 7


def test_team_tier_thresholds_are_inclusive_and_unknown_games_get_lowest_tier(spark):
    rows = [team_row("g", "ANT", o_rtg=float(n), d_rtg=float(n)) for n in range(11)]
    rows.append(team_row("unknown", "ANT", o_rtg=200.0, d_rtg=-1.0))
    tables = create_tables(spark, games=[game("g")], team_game_adv_stats=rows)
    columns = ["offensive_rating", "offensive_tier", "defensive_tier"]
    tiers = {
        rating: labels
        for rating, *labels in values(tables["stg_team_game_adv_stats"], *columns)
    }
    assert tiers[1] == ["Below Average Offense", "Elite Defense"]
    assert tiers[9] == ["Elite Offense", "Below Average Defense"]
    assert tiers[200] == ["Poor Offense", "Poor Defense"]


def test_player_flags_for_unknown_game_are_null_unless_row_condition_is_false(spark):
    row = advanced_box_score("unknown", "a", ast_percent=30.0, trb_percent=20.0)
    [flags] = create_tables(spark, player_game_adv_stats=[row])[
        "stg_player_season_flags"
    ].collect()
    assert (flags.usage_quartile, flags.is_high_usage) == ("Q4", None)
    assert (flags.is_versatile, flags.is_three_and_d) == (None, False)


def test_clutch_shots_and_periods(spark):
    cases = [
        ("4th Qtr", "5:00", 5, (4, False, True)),
        ("4th Qtr", "5:01", 5, (4, False, False)),
        ("4th Qtr", "5:00", 6, (4, False, False)),
        ("4th Qtr", "--:--", 0, (4, False, False)),
        ("1st OT", "0:10", 0, (1, True, False)),
        ("3ot", "0:10", 0, (5, True, False)),
        (None, "0:10", 0, (None, False, False)),
    ]
    shots = [
        shot(n, qtr=period, time_remaining=clock, opponent_team_score=deficit)
        for n, (period, clock, deficit, _) in enumerate(cases)
    ]
    staged_df = create_tables(spark, player_shot_charts=shots)["stg_player_shot_charts"]
    actual = values(
        staged_df, "shot_id", "quarter_number", "is_overtime_shot", "is_clutch_shot"
    )
    assert [row[1:] for row in actual] == [case[3] for case in cases]


def test_conformed_games_require_winner_and_teams_valid_for_season(spark):
    games = [
        game("kept", "2010-10-01", visitor="Dabs"),
        game("renamed", "2012-10-01", visitor="Dabs"),
        game("too early", "2010-09-30", visitor="Dabs"),
        game("tied", score=(100, 100)),
        game("unscored", score=(None, 90)),
        game("misspelt", home="ANTS"),
    ]
    team_maps = [
        *TEAMS,
        team("DAB", "Dabs", 2010, 2012),
        team("NEW", "Dabs", 2012, 2030),
    ]
    conformed_df = create_tables(spark, games=games, team_maps=team_maps)[
        "conformed_games"
    ]
    assert values(conformed_df, "game_id", "visitor_team") == [
        ("kept", "DAB"),
        ("renamed", "NEW"),
    ]


def test_tied_game_is_loss_with_null_season_for_both_teams(spark):
    tables = create_tables(
        spark,
        games=[game("g", score=(100, 100))],
        team_game_basic_stats=[team_row("g", code) for code in ("ANT", "BEE", "bee")],
    )
    actual = values(
        tables["int_team_performance"], "team", "game_result", "season_start_year"
    )
    assert actual == [("ANT", "L", None), ("BEE", "L", None)]


def test_player_game_is_retained_with_unmapped_loser_or_missing_advanced_stats(spark):
    tables = create_tables(
        spark,
        games=[game("g", visitor="Strangers")],
        player_game_basic_stats=[box_score("g", "ann"), box_score("g", "bob")],
        player_game_adv_stats=[
            advanced_box_score("g", "ann", mp="4:00"),
            advanced_box_score("g", "bob", "XXX"),
        ],
    )
    columns = [
        "player_id",
        "season_start_year",
        "game_result",
        "minutes_played",
        "usage_tier",
    ]
    assert values(tables["int_player_performance"], *columns) == [
        ("ann", 2023, "W", 30, "Insufficient Minutes"),
        ("bob", 2023, "W", 30, None),
    ]
    fact_df = tables["fct_player_game_stats"]
    keys = values(fact_df, "archetype_key IS NULL", "season_key", "date_key")
    assert keys == [(False, None, 20240304), (True, None, 20240304)]


def test_duplicate_box_scores_do_not_fan_out_and_city_mismatch_nulls_arena_key(spark):
    tables = create_tables(
        spark,
        games=[game("g", arena="Hall")],
        team_game_basic_stats=[
            team_row("g", "ANT", fga=90),
            team_row("g", "ANT", fga=80),
        ],
        team_game_adv_stats=[
            team_row("g", "ANT", o_rtg=rating) for rating in (101.0, 109.0)
        ],
        arena_maps=[{"arena_name": "Hall", "city": city} for city in ("Bly", "Ash")],
        arena_mappings=[{"arena_name": "Hall", "city": "Bly"}],
    )
    columns = [
        "arena_city",
        "home_offensive_rating",
        "home_pace",
        "visitor_pace",
        "matchup_pace",
    ]
    assert values(tables["int_games_enriched"], *columns) == [
        ("Ash", 109, 90, None, None)
    ]
    assert values(tables["fct_game_results"], "game_id", "arena_key") == [("g", None)]


def test_free_throws_are_generated_only_for_player_games_with_matched_shots(spark):
    tables = create_tables(
        spark,
        games=[game("g")],
        player_game_basic_stats=[
            box_score("g", name, ft=3, fta=5) for name in ("ann", "bob")
        ],
        player_shot_charts=[shot(1), shot(2), shot(3, "bob", opponent="COD")],
    )
    attempts_df = tables["int_player_shots_enriched"]
    free_throws = values(
        attempts_df.filter("shot_id < 0"), "player_id", "is_made", "ft_number"
    )
    assert free_throws == [("ann", False, n) for n in (1, 2)] + [
        ("ann", True, n) for n in (1, 2, 3)
    ]
    assert values(
        attempts_df.filter("NOT has_game_match"), "shot_id", "game_result"
    ) == [(3, "L")]


def test_unattempted_shot_type_has_zero_attempts_and_null_makes(spark):
    shots = [
        shot(1, shot_result=True, distance_ft=2),
        shot(2, shot_type="tip-in", distance_ft=12),
    ]
    tables = create_tables(spark, games=[game("g")], player_shot_charts=shots)
    [row] = tables["fct_player_game_shooting"].collect()
    assert (row.ft_attempts, row.ft_pct, row.ft_makes, row.ft_points) == (
        0,
        0,
        None,
        None,
    )
    assert (row.two_point_attempts, row.true_shooting_pct, row.player_key) == (
        2,
        0.5,
        None,
    )
    assert (row.avg_fg_distance_ft, row.shot_profile_type) == (7, "Rim Attacker")


def test_regulation_game_has_seven_periods_per_team(spark):
    line_scores = [
        line_score("g", "ANT", 30, 20, 25, 25),
        line_score("g", "bee", 20, 25, 20, 25),
    ]
    tables = create_tables(spark, games=[game("g")], line_scores=line_scores)
    periods = tables["fct_quarter_scoring"].collect()
    assert len({row.quarter_scoring_key for row in periods}) == len(periods) == 14
    assert sum(row.points_scored == 0 for row in periods) == 6
    assert sum(row.team_key is None for row in periods) == 7
    assert sum(row.period_point_differential for row in periods) == 0


def test_dim_players_uses_name_from_latest_known_game(spark):
    names = [
        ("old", "Old"),
        ("new", "New"),
        ("new", None),
        ("new", "Newer"),
        ("?", "Lost"),
    ]
    tables = create_tables(
        spark,
        games=[game("old", "2020-01-01"), game("new", "2024-01-01")],
        player_game_basic_stats=[
            box_score(g, "ann", player_name=name) for g, name in names
        ],
    )
    assert values(tables["dim_players"], "player_name") == ["New"]


def test_dim_dates_uses_iso_weeks(spark):
    [day] = create_tables(spark, games=[game("g", "2021-01-03")])["dim_dates"].collect()
    assert (day.date_key, day.day_of_week, day.week_of_year) == (20210103, 7, 53)
    assert day.is_weekend is True
