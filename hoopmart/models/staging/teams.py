"""Staging models for team box scores, advanced team metrics and season-relative tier labels."""

from pyspark.sql import DataFrame

from hoopmart.functions.labels import case_when
from hoopmart.functions.numeric import safe_divide
from hoopmart.models.staging.common import (
    AUDIT_COLUMNS,
    BOX_SCORE_RENAMES,
    ADVANCED_STATS_RENAMES,
    two_point_splits,
    with_season_thresholds,
    with_season,
)
from hoopmart.models.staging.views import StagingView
from hoopmart.operators.percentiles import group_percentiles
from hoopmart.operators.projection import derive, rename_and_fill, passthrough

REGULATION_PLAYER_MINUTES = 240

# Metrics and percentiles for the season thresholds. The keys form the threshold column names.
METRICS = {
    "ortg": "offensive_rating",
    "drtg": "defensive_rating",
    "tpar": "three_point_attempt_rate",
    "ast": "assist_pct",
    "orb": "offensive_rebound_pct",
    "drb": "defensive_rebound_pct",
    "tov": "turnover_pct",
    "stl_blk": "steal_pct + block_pct",
    "ts": "true_shooting_pct",
    "ftr": "free_throw_rate",
}
PERCENTILES = {"p10": 10, "q1": 25, "median": 50, "q3": 75, "p90": 90}

# Maps each label column to its rules, in evaluation order, and its default label.
# `ortg_value` is the row's offensive rating and `ortg_p90` is the season's 90th percentile.
STYLE_TIERS = {
    "offensive_tier": (
        {
            "Elite Offense": "ortg_value >= ortg_p90",
            "Above Average Offense": "ortg_value >= ortg_q3",
            "Average Offense": "ortg_value >= ortg_q1",
            "Below Average Offense": "ortg_value >= ortg_p10",
        },
        "Poor Offense",
    ),
    "defensive_tier": (
        {
            "Elite Defense": "drtg_value <= drtg_p10",
            "Above Average Defense": "drtg_value <= drtg_q1",
            "Average Defense": "drtg_value <= drtg_q3",
            "Below Average Defense": "drtg_value <= drtg_p90",
        },
        "Poor Defense",
    ),
    "shot_selection_style": (
        {
            "Three Point Heavy": "tpar_value >= tpar_p90",
            "Three Point Leaning": "tpar_value >= tpar_q3",
            "Balanced": "tpar_value >= tpar_q1",
            "Inside Leaning": "tpar_value >= tpar_p10",
        },
        "Inside Focused",
    ),
    "ball_movement_style": (
        {
            "Elite Ball Movement": "ast_value >= ast_p90",
            "High Ball Movement": "ast_value >= ast_q3",
            "Average Ball Movement": "ast_value >= ast_q1",
            "Low Ball Movement": "ast_value >= ast_p10",
        },
        "Isolation Heavy",
    ),
    "ball_security_tier": (
        {
            "Elite Ball Security": "tov_value <= tov_p10",
            "Above Average Ball Security": "tov_value <= tov_q1",
            "Average Ball Security": "tov_value <= tov_q3",
            "Below Average Ball Security": "tov_value <= tov_p90",
        },
        "Poor Ball Security",
    ),
    "defensive_activity": (
        {
            "Elite Defensive Activity": "stl_blk_value >= stl_blk_p90",
            "High Defensive Activity": "stl_blk_value >= stl_blk_q3",
            "Average Defensive Activity": "stl_blk_value >= stl_blk_q1",
            "Low Defensive Activity": "stl_blk_value >= stl_blk_p10",
        },
        "Passive Defense",
    ),
}

# A play ends in a field goal attempt, free throws (0.44 plays per attempt) or a turnover. The sum
# uses exact decimal arithmetic, so rounding error cannot turn zero into a tiny positive number.
PLAYS_EXPR = "field_goals_attempted + 0.44 * free_throws_attempted + turnovers"

BOX_SCORES = StagingView(
    required=("game_id", "team"),
    columns={
        **passthrough("game_id", "team"),
        "minutes_played": f"coalesce(mp, {REGULATION_PLAYER_MINUTES})",
        **rename_and_fill(BOX_SCORE_RENAMES),
        **two_point_splits(),
        "possessions_estimate": f"double({PLAYS_EXPR} - offensive_rebounds)",
        "pace": safe_divide(
            f"{REGULATION_PLAYER_MINUTES} * possessions_estimate", "minutes_played"
        ),
        "effective_fg_pct": safe_divide(
            "field_goals_made + three_pointers_made / 2", "field_goals_attempted"
        ),
        "turnover_rate": safe_divide("turnovers", PLAYS_EXPR),
        # Uses the team's own defensive rebounds; the standard definition uses the opponent's.
        "offensive_rebound_rate": safe_divide(
            "offensive_rebounds", "offensive_rebounds + defensive_rebounds"
        ),
        "free_throw_rate": safe_divide(
            "free_throws_attempted", "field_goals_attempted"
        ),
        "ast_to_tov_ratio": safe_divide("assists", "turnovers"),
        "points_per_possession": safe_divide("points", "possessions_estimate"),
        "three_point_rate": safe_divide(
            "three_pointers_attempted", "field_goals_attempted"
        ),
    },
)

ADVANCED_STATS_VIEW = StagingView(
    required=("game_id", "team"),
    columns={
        **passthrough("game_id", "team"),
        "minutes_played": f"coalesce(mp, {REGULATION_PLAYER_MINUTES})",
        **rename_and_fill(ADVANCED_STATS_RENAMES, usg_percent=100),
        "net_rating": "offensive_rating - defensive_rating",
    },
)


def stg_team_game_basic_stats(box_scores: DataFrame) -> DataFrame:
    """Fill nulls in team box scores and add possessions, pace and the four factors."""
    return BOX_SCORES.of(box_scores)


def stg_team_season_thresholds(advanced: DataFrame, games: DataFrame) -> DataFrame:
    """Compute exact season percentiles of ten team metrics, including duplicates and filled nulls."""
    season_stats_df = with_season(ADVANCED_STATS_VIEW.of(advanced), games, "inner")
    return group_percentiles(
        season_stats_df, ["season_start_year"], METRICS, PERCENTILES
    )


def stg_team_game_adv_stats(
    advanced: DataFrame, games: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Fill nulls in advanced team metrics and add six tier labels based on season percentiles."""
    stats_df = ADVANCED_STATS_VIEW.of(advanced)
    joined_df = with_season_thresholds(
        with_season(stats_df, games, "left"), thresholds, METRICS
    )
    labelled_df = derive(
        joined_df, **{name: case_when(*rules) for name, rules in STYLE_TIERS.items()}
    )
    return labelled_df.selectExpr(
        *ADVANCED_STATS_VIEW.columns, *STYLE_TIERS, *AUDIT_COLUMNS
    )
