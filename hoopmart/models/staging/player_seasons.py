"""Season-relative player labels, which make eras with different pace comparable.

In the rules, `usg_value` is the row's usage and `usg_p90` is its season's 90th percentile.
"""

from pyspark.sql import DataFrame

from hoopmart.functions.labels import case_when
from hoopmart.models.staging.common import (
    AUDIT_COLUMNS,
    with_season_thresholds,
    with_season,
)
from hoopmart.operators.percentiles import group_percentiles
from hoopmart.operators.projection import derive

PLAYER_GAME_KEY = ("game_id", "player_id", "team")

# Metrics and percentiles for the season thresholds, keyed by column name prefix and suffix.
METRICS = {
    "min": "minutes_played",
    "usg": "usage_pct",
    "bpm": "box_plus_minus",
    "ts": "true_shooting_pct",
}
PERCENTILES = {"p5": 5, "q1": 25, "median": 50, "q3": 75, "p90": 90, "p95": 95}

INSUFFICIENT_MINUTES = "minutes_played < 5"

# Maps each label column to its rules, in evaluation order, and its default label.
SEASON_TIERS = {
    "minutes_based_role": (
        {
            "Elite Minutes (Top 5%)": "min_value >= min_p95",
            "Elite Minutes (Top 10%)": "min_value >= min_p90",
            "Starter": "min_value >= min_q3",
            "Key Rotation": "min_value >= min_median",
            "Regular Rotation": "min_value >= min_q1",
            "Deep Bench": "min_value >= min_p5",
            "Garbage Time": f"NOT {INSUFFICIENT_MINUTES}",
        },
        "Insufficient Minutes",
    ),
    "usage_tier": (
        {
            "Insufficient Minutes": INSUFFICIENT_MINUTES,
            "Heliocentric Option": "usg_value >= usg_p90 AND min_value >= min_q1",
            "Primary Option": "usg_value >= usg_q3 AND min_value >= min_q3",
            "Secondary Option": "usg_value >= usg_median AND min_value >= min_median",
            "Role Player": "usg_value >= usg_q1 AND min_value >= min_q1",
            "Connector/Specialist": "usg_value >= usg_p5 AND min_value >= min_q1",
            "Low Usage Player": "min_value >= min_p5",
        },
        "Limited Role",
    ),
    "impact_tier": (
        {
            "Insufficient Minutes": INSUFFICIENT_MINUTES,
            "Elite Impact": "bpm_value >= bpm_p90",
            "High Impact": "bpm_value >= bpm_q3",
            "Positive Impact": "bpm_value >= bpm_median",
            "Neutral Impact": "bpm_value >= bpm_q1",
            "Negative Impact": "bpm_value >= bpm_p5",
        },
        "Very Negative Impact",
    ),
    "shooting_efficiency_tier": (
        {
            "Insufficient Minutes": INSUFFICIENT_MINUTES,
            "Elite": "ts_value >= ts_q3",
            "Good": "ts_value >= ts_median",
            "Average": "ts_value >= ts_q1",
        },
        "Below Average",
    ),
}

# Rules for each quartile column; rows that match none default to `Q4`.
QUARTILES = {
    "minutes_quartile": {
        "Insufficient": INSUFFICIENT_MINUTES,
        "Q1": "min_value < min_q1",
        "Q2": "min_value < min_median",
        "Q3": "min_value < min_q3",
    },
    "usage_quartile": {
        "Q1": "usg_value < usg_q1",
        "Q2": "usg_value < usg_median",
        "Q3": "usg_value < usg_q3",
    },
    "bpm_quartile": {
        "Q1": "bpm_value < bpm_q1",
        "Q2": "bpm_value < bpm_median",
        "Q3": "bpm_value < bpm_q3",
    },
}

LEVEL_FLAGS = {
    "is_extreme_minutes": "min_value >= min_p90",
    "is_starter_minutes": "min_value >= min_q3",
    "is_meaningful_minutes": "min_value >= min_q1",
    "is_extreme_usage": "usg_value >= usg_p90",
    "is_high_usage": "usg_value >= usg_q3",
    "is_elite_impact": "bpm_value >= bpm_p90",
    "is_positive_impact": "bpm_value >= bpm_q3",
}

# Specialist conditions; each flag also requires `is_meaningful_minutes`.
SEASON_SPECIALIST_RULES = {
    "is_versatile": "assist_pct >= 20 AND total_rebound_pct >= 13",
    "is_defensive_specialist": "(steal_pct >= 2.5 OR block_pct >= 3) AND defensive_rating <= 110",
    "is_three_and_d": "three_point_attempt_rate >= 0.4 AND defensive_rating <= 110",
}


def stg_season_thresholds(advanced: DataFrame, games: DataFrame) -> DataFrame:
    """Compute exact season percentiles of four metrics, including duplicates and absent players."""
    population_df = with_season(advanced, games, "inner")
    return group_percentiles(population_df, ["season_start_year"], METRICS, PERCENTILES)


def player_season_metrics(
    advanced: DataFrame, games: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return each player-game's advanced metrics with all season-relative labels and flags.

    For a game without a season, labels fall through every threshold-based rule, and flags that
    depend on a threshold are null.
    """
    joined_df = with_season_thresholds(
        with_season(advanced, games, "left"), thresholds, METRICS
    )
    quartile_exprs = {name: case_when(rules, "Q4") for name, rules in QUARTILES.items()}
    label_exprs = {
        **season_tiers(),
        **quartile_exprs,
        **LEVEL_FLAGS,
        **specialist_flags(),
    }
    base_columns = [
        name for name in advanced.columns if name not in (*label_exprs, *AUDIT_COLUMNS)
    ]
    return derive(joined_df, **label_exprs).selectExpr(
        *base_columns, *label_exprs, *AUDIT_COLUMNS
    )


def stg_player_season_tiers(metrics: DataFrame) -> DataFrame:
    """Select season-relative role, usage, impact and efficiency tiers per player-game."""
    return metrics.selectExpr(
        *PLAYER_GAME_KEY, *METRICS.values(), *SEASON_TIERS, *AUDIT_COLUMNS
    )


def stg_player_season_flags(metrics: DataFrame) -> DataFrame:
    """Select season-relative quartiles, level flags and specialist flags per player-game."""
    flag_columns = [*QUARTILES, *LEVEL_FLAGS, *SEASON_SPECIALIST_RULES]
    return metrics.selectExpr(
        *PLAYER_GAME_KEY, "minutes_played", *flag_columns, *AUDIT_COLUMNS
    )


def season_tiers() -> dict[str, str]:
    """Return the four tier expressions, which require the season threshold columns."""
    return {name: case_when(*rules) for name, rules in SEASON_TIERS.items()}


def specialist_flags() -> dict[str, str]:
    """Return the three specialist flag expressions, which require the season threshold columns."""
    minutes_condition = LEVEL_FLAGS["is_meaningful_minutes"]
    return {
        name: f"{minutes_condition} AND {condition}"
        for name, condition in SEASON_SPECIALIST_RULES.items()
    }
