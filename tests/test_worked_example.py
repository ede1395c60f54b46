"""Tests for reports and analyses on a small synthetic league with hand-computed expected values."""

from datetime import date

import pytest

from hoopmart.cli import QUERIES
from hoopmart.plans.refresh import refresh
from tests.support.league import (
    InMemorySource,
    box_score,
    game,
    line_score,
    advanced_box_score,
    shot,
    create_tables,
    team_row,
    values,
)

# The first two games fall in the same week, on either side of the 1 October season boundary.
GAMES = [
    game("old", "2023-09-30"),
    game("a", "2023-10-01", score=(101, 100)),
    game("b", "2023-10-02", "Bees", "Ants", (110, 80), is_playoff=True),
    game("c", "2023-10-02", "Cods", "Ants", (90, 95)),
    game("tied", "2023-10-03", visitor="Cods", score=(90, 90)),
]

# Pace 90. Four factors: 56.25% shooting, 9% turnovers, 25% rebounds and 31.25% free throws.
GOOD_TEAM_STATS = {
    "fg": 40,
    "three_p": 10,
    "fga": 80,
    "fta": 25,
    "tov": 9,
    "orb": 10,
    "drb": 30,
}
# Pace 100. Four factors: 40% shooting, 20% turnovers, 0% rebounds and 0% free throws.
POOR_TEAM_STATS = {"fg": 30, "three_p": 4, "fga": 80, "tov": 20, "drb": 40}
TEAM_BOX_SCORES = [
    team_row("old", "ANT", pts=100, **GOOD_TEAM_STATS),
    team_row("a", "ANT", pts=101, **GOOD_TEAM_STATS),
    team_row("a", "BEE", pts=100, **POOR_TEAM_STATS),
    team_row("b", "BEE", pts=110, **GOOD_TEAM_STATS),
    team_row("b", "ANT", pts=80, **POOR_TEAM_STATS),
    team_row("c", "ANT", pts=95, **GOOD_TEAM_STATS),
    team_row("c", "COD", pts=90, **POOR_TEAM_STATS),
    team_row("tied", "ANT", pts=90, **GOOD_TEAM_STATS),
]
HIGH_TEAM_RATES = {"three_p_ar": 0.5, "ast_percent": 60.0, "stl_percent": 10.0}
BASELINE_TEAM_RATES = {"three_p_ar": 0.3, "ast_percent": 50.0, "stl_percent": 5.0}
TEAM_ADVANCED_STATS = [
    team_row("a", "ANT", o_rtg=110.0, d_rtg=100.0, **HIGH_TEAM_RATES),
    team_row("a", "BEE", o_rtg=100.0, d_rtg=110.0, **BASELINE_TEAM_RATES),
    team_row("b", "BEE", o_rtg=120.5, d_rtg=90.0, **HIGH_TEAM_RATES),
    team_row("b", "ANT", o_rtg=90.0, d_rtg=120.5, **BASELINE_TEAM_RATES),
]

# Duplicate rows count as games. Ann has exactly 20 games of exactly 20 minutes; Bob reaches 20
# minutes in only 19 of his 50. Points per game round to 10.1 for Ann (10.05), Bob (10.06) and the
# player with a null name (10.1).
ANN_STATS = {"mp": "20:00", "ast": 10, "trb": 4, "stl": 1, "blk": 2}
BOX_SCORES = [
    box_score("a", "ann", pts=11, ft=3, fta=4, **ANN_STATS),
    *[box_score("a", "ann", pts=10, **ANN_STATS)] * 4,
    *[box_score("b", "ann", pts=10, **ANN_STATS)] * 15,
    *(box_score("a", "x", pts=10 + (n < 5), player_name=None) for n in range(50)),
    *(box_score("a", "bob", "BEE", "20:00", pts=10 + (n < 3)) for n in range(19)),
    *[box_score("a", "bob", "BEE", "19:59", pts=10)] * 31,
    *[box_score("a", "cy", "BEE", pts=30)] * 49,
]
SHARED_PLAYER_RATES = {
    "bpm": 1.005,
    "usg_percent": 30.0,
    "ts_percent": 0.6,
    "o_rtg": 110.0,
    "d_rtg": 111.0,
}
PLAYER_ADVANCED_STATS = [
    advanced_box_score(
        "a", "ann", ast_percent=20.0, trb_percent=13.0, **SHARED_PLAYER_RATES
    ),
    advanced_box_score("b", "ann", **SHARED_PLAYER_RATES),
    advanced_box_score("a", "x", **SHARED_PLAYER_RATES),
    advanced_box_score("a", "bob", "BEE", **SHARED_PLAYER_RATES),
]

RIM_SHOT = {"distance_ft": 2}
THREE_POINT_SHOT = {"distance_ft": 25, "shot_type": "3-pointer"}
CLUTCH_SHOT = {
    "qtr": "4th Qtr",
    "time_remaining": "5:00",
    "team_score": 90,
    "opponent_team_score": 95,
}
BEES_SHOT = {"team": "BEE", "opponent": "ANT"}
# (player, attempts, makes, field overrides). Ann has exactly 50 shots (15 clutch), Bob 49 (14 clutch).
SHOT_CHART_SPECS = [
    ("ann", 20, 15, RIM_SHOT),
    ("ann", 15, 5, THREE_POINT_SHOT),
    ("ann", 15, 5, THREE_POINT_SHOT | CLUTCH_SHOT),
    ("bob", 35, 14, RIM_SHOT | BEES_SHOT),
    ("bob", 14, 0, RIM_SHOT | BEES_SHOT | CLUTCH_SHOT),
    ("unlisted", 4, 4, RIM_SHOT | {"shot_type": "unknown"}),
]
AT_RIM = "At Rim (0-3 ft)"
BEYOND_ARC = "Three Point (24-27 ft)"


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    attempts = [
        (player, n < makes, fields)
        for player, count, makes, fields in SHOT_CHART_SPECS
        for n in range(count)
    ]
    source = InMemorySource(
        spark,
        games=GAMES,
        line_scores=[line_score("a", "ANT", 25, 25, 25, 20, 6)],
        team_game_basic_stats=TEAM_BOX_SCORES,
        team_game_adv_stats=TEAM_ADVANCED_STATS,
        player_game_basic_stats=BOX_SCORES,
        player_game_adv_stats=PLAYER_ADVANCED_STATS,
        player_shot_charts=[
            shot(n, player, date_text="Oct 1,2023", shot_result=is_made, **fields)
            for n, (player, is_made, fields) in enumerate(attempts)
        ],
        team_abbreviation_mappings=[{"source_abbr": "COD", "team_abbr": "BEE"}],
    )
    warehouse = str(tmp_path_factory.mktemp("worked"))
    refresh(spark, source, warehouse)
    return lambda name, **options: QUERIES[name](spark, warehouse, **options)


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row, abs=1e-9) for row in rows]


def test_games_are_sorted_by_date_descending_then_id(ask):
    games_df = ask("report_games").select(
        "game_id", "winning_team", "is_overtime", "is_playoff"
    )
    assert games_df.collect() == [
        ("b", "BEE", False, True),
        ("c", "ANT", False, None),
        ("a", "ANT", True, None),
        ("old", "ANT", False, None),
    ]


def test_team_row_for_tied_game_is_kept_with_null_dimension_keys(ask):
    team_stats_df = ask("fct_team_game_stats").where(
        "team_key = md5('ANT') AND game_id <> 'old'"
    )
    columns = [
        "game_id",
        "date_key",
        "is_home_team",
        "opponent_key = md5('BEE')",
        "pace",
    ]
    assert values(team_stats_df, *columns, "offensive_tier", "defensive_tier") == [
        ("a", 20231001, True, True, 90, "Average Offense", "Average Defense"),
        ("b", 20231002, False, True, 100, "Poor Offense", "Poor Defense"),
        ("c", 20231002, False, False, 90, None, None),
        ("tied", None, None, None, 90, None, None),
    ]


def test_player_leaders_computes_range_per_ranking_and_excludes_nulls(ask):
    ppg_df = ask("player_leaders").where("statistic = 'ppg'")
    assert values(
        ppg_df, "ranked_by", "place", "player_name", "range_min", "range_max"
    ) == [
        ("bpm", 1, "Ann", 10.1, 10.1),
        ("bpm", 2, None, 10.1, 10.1),
        ("ppg", 1, "Cy", 10.1, 30),
        ("ppg", 2, "Ann", 10.1, 30),
        ("ppg", 3, None, 10.1, 30),
    ]


def test_each_season_tier_starts_exactly_at_its_percentile(spark):
    # With ranks 0 to 20, the six percentile thresholds fall on ranks 1, 5, 10, 15, 18 and 19.
    ranked_rows = [
        advanced_box_score(
            "g",
            str(n),
            mp=f"{5 + n}:00",
            usg_percent=n / 1,
            bpm=n / 1,
            ts_percent=n / 20,
        )
        for n in range(21)
    ]
    tables = create_tables(spark, games=[game("g")], player_game_adv_stats=ranked_rows)
    tiers_pdf = tables["stg_player_season_tiers"].toPandas()

    def get_tier_lower_bounds(column: str) -> list[tuple]:
        return list(tiers_pdf.groupby(column).usage_pct.min().sort_values().items())

    assert get_tier_lower_bounds("minutes_based_role") == [
        ("Garbage Time", 0),
        ("Deep Bench", 1),
        ("Regular Rotation", 5),
        ("Key Rotation", 10),
        ("Starter", 15),
        ("Elite Minutes (Top 10%)", 18),
        ("Elite Minutes (Top 5%)", 19),
    ]
    assert get_tier_lower_bounds("usage_tier") == [
        ("Limited Role", 0),
        ("Low Usage Player", 1),
        ("Role Player", 5),
        ("Secondary Option", 10),
        ("Primary Option", 15),
        ("Heliocentric Option", 18),
    ]
    assert [lower_bound for _, lower_bound in get_tier_lower_bounds("impact_tier")] == [
        0,
        1,
        5,
        10,
        15,
        18,
    ]
    assert get_tier_lower_bounds("shooting_efficiency_tier")[1:] == [
        ("Average", 5),
        ("Good", 10),
        ("Elite", 15),
    ]
