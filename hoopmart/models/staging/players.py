"""Staged player box scores and advanced metrics, labelled using thresholds fixed across seasons."""

from pyspark.sql import DataFrame

from hoopmart.functions.labels import at_least_n_reach, case_when
from hoopmart.functions.numeric import safe_divide
from hoopmart.functions.parsing import parse_whole_minutes, parse_minutes
from hoopmart.models.staging.common import (
    BOX_SCORE_RENAMES,
    ADVANCED_STATS_RENAMES,
    two_point_splits,
)
from hoopmart.models.staging.views import StagingView
from hoopmart.operators.projection import rename_and_fill, passthrough

IDENTITY_COLUMNS = ("game_id", "player_id", "team", "player_name")
DOUBLE_DOUBLE_STATS = ("points", "total_rebounds", "assists", "steals", "blocks")
STARTER_MINUTES = 20

# Maps each label column to its rules, in evaluation order, and its default label.
FIXED_TIERS = {
    "shooting_efficiency_tier": (
        {
            "Insufficient Minutes": "minutes_played < 5",
            "Elite": "true_shooting_pct >= 0.60",
            "Good": "true_shooting_pct >= 0.55",
            "Average": "true_shooting_pct >= 0.50",
        },
        "Below Average",
    ),
    "usage_tier": (
        {
            "Garbage Time": "minutes_played < 5",
            "Limited Minutes": "minutes_played < 15",
            "Primary Option": (
                "minutes_played >= 30 AND usage_pct >= 22"
                " OR minutes_played >= 25 AND usage_pct >= 25"
            ),
            "Secondary Option": "minutes_played >= 20 AND usage_pct >= 20",
        },
        "Role Player",
    ),
    "impact_tier": (
        {
            "Insufficient Minutes": "minutes_played < 5",
            "Elite Impact": "box_plus_minus >= 10",
            "High Impact": "box_plus_minus >= 5",
            "Positive Impact": "box_plus_minus >= 0",
            "Negative Impact": "box_plus_minus >= -5",
        },
        "Very Negative Impact",
    ),
    "minutes_based_role": (
        {
            "Starter/Key Player": "minutes_played >= 32",
            "Rotation Player": "minutes_played >= 20",
            "Bench Player": "minutes_played >= 10",
            "Deep Bench": "minutes_played >= 5",
        },
        "Garbage Time",
    ),
}

# Specialist conditions; each flag also requires at least `SPECIALIST_MIN_MINUTES` played.
FIXED_SPECIALIST_RULES = {
    "is_versatile": "assist_pct >= 20 AND total_rebound_pct >= 15",
    "is_defensive_specialist": "(steal_pct >= 2.5 OR block_pct >= 4) AND defensive_rating < 105",
    "is_three_and_d": "three_point_attempt_rate >= 0.4 AND defensive_rating < 110",
}
SPECIALIST_MIN_MINUTES = 15

BOX_SCORES_VIEW = StagingView(
    required=("game_id", "player_id"),
    columns={
        **passthrough(*IDENTITY_COLUMNS),
        "player_status": "coalesce(status, 'Unknown')",
        "did_play": "status <=> 'Played'",
        "minutes_played": f"CAST({parse_minutes('mp')} AS DECIMAL(10, 2))",
        **rename_and_fill(BOX_SCORE_RENAMES),
        **rename_and_fill({"gm_sc": "game_score", "plus_minus": "plus_minus"}),
        **two_point_splits(),
        "points_per_shot": safe_divide("points", "field_goals_attempted"),
        "is_double_double": at_least_n_reach(2, DOUBLE_DOUBLE_STATS, reach=10),
        "is_triple_double": at_least_n_reach(3, DOUBLE_DOUBLE_STATS, reach=10),
        "likely_starter": f"({parse_whole_minutes('mp')} >= {STARTER_MINUTES}) IS TRUE",
    },
)

ADVANCED_STATS_VIEW = StagingView(
    required=("game_id", "player_id"),
    columns={
        **passthrough(*IDENTITY_COLUMNS),
        "minutes_played": parse_minutes("mp"),
        **rename_and_fill({**ADVANCED_STATS_RENAMES, "bpm": "box_plus_minus"}),
        "net_rating": "offensive_rating - defensive_rating",
        **{name: case_when(*rules) for name, rules in FIXED_TIERS.items()},
        **{
            name: f"minutes_played >= {SPECIALIST_MIN_MINUTES} AND {condition}"
            for name, condition in FIXED_SPECIALIST_RULES.items()
        },
    },
)


def stg_player_game_basic_stats(box_scores: DataFrame) -> DataFrame:
    """Fill null box score stats, parse minutes and add two-point splits and double-double flags."""
    return BOX_SCORES_VIEW.of(box_scores)


def stg_player_game_adv_stats(advanced: DataFrame) -> DataFrame:
    """Fill null metrics and add efficiency, usage, impact and role labels and specialist flags."""
    return ADVANCED_STATS_VIEW.of(advanced)
