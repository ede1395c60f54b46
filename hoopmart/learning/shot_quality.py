"""Shot make probability model, trained on earlier seasons.

The model is hierarchical, with three levels: zone make rate, situation make rate and shooter skill.
Each level is shrunk toward its parent to avoid overfitting sparse data. All levels are fitted from
counts, so training needs only one aggregation over the shots.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.numeric import log_odds_to_probability
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.lineage import materialize
from hoopmart.operators.projection import derive

ZONE_COLUMN = "shot_distance_zone"
SITUATION_KEYS = [ZONE_COLUMN, "shot_point_value", "feet", "is_buzzer_beater"]
BUZZER_SECONDS = 3

# Smooth each situation's rate with this many pseudo-observations at its zone's make rate.
SITUATION_PRIOR_SHOTS = 200
# Inverse variance of shooter skill in log-odds; 40 is a standard deviation of ~4 percentage points.
SKILL_PRIOR_PRECISION = 40


def shot_make_model(shots: DataFrame, heave_ft: int = 40) -> DataFrame:
    """Score the latest season's shots with make probability and expected points.

    Unseen situations fall back to the zone rate, unseen zones to 0.5, and unseen shooters to
    average skill. The latest season's outcomes are excluded from training. Distance is capped at
    `heave_ft`, which bounds the size of the broadcast situation table.
    """
    features = derive(
        shots.filter("shot_point_value IS NOT NULL"),
        feet=F.least(F.greatest("distance_ft", F.lit(0)), F.lit(heave_ft)),
        is_buzzer_beater=f"(seconds_remaining_in_quarter <= {BUZZER_SECONDS}) IS TRUE",
    )
    counts = materialize(
        aggregate_by(
            features,
            ["season_start_year", "player_id", *SITUATION_KEYS],
            attempts="count(*)",
            makes="count_if(is_made)",
        )
    )
    latest_season = F.lit(counts.selectExpr("max(season_start_year)").first()[0])
    zone_rates, situation_rates, skills = _fit_rates_and_skills(
        counts.filter(counts.season_start_year < latest_season)
    )

    shots_with_rates = (
        features.filter(features.season_start_year == latest_season)
        .join(F.broadcast(zone_rates), ZONE_COLUMN, "left")
        .join(F.broadcast(situation_rates), SITUATION_KEYS, "left")
    )
    predictions = derive(
        lookup_join(shots_with_rates, skills, "player_id"),
        base="coalesce(situation_rate, zone_rate, 0.5D)",
        make_probability=log_odds_to_probability(
            "ln(base / (1 - base)) + coalesce(skill, 0)"
        ),
    )
    return predictions.selectExpr(
        "shot_id",
        "player_id",
        "shot_point_value",
        "is_made",
        "make_probability",
        "make_probability * shot_point_value AS expected_points",
    )


def _fit_rates_and_skills(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the zone make rates, the situation make rates and each shooter's skill in log-odds."""
    totals = aggregate_by(
        counts, SITUATION_KEYS, attempts="sum(attempts)", makes="sum(makes)"
    )
    zone_window = f"OVER (PARTITION BY {ZONE_COLUMN})"
    prior_shots = SITUATION_PRIOR_SHOTS
    rates = materialize(
        derive(
            derive(
                totals,
                zone_rate=f"(sum(makes) {zone_window} + 1) / (sum(attempts) {zone_window} + 2)",
            ),
            situation_rate=f"(makes + {prior_shots} * zone_rate) / (attempts + {prior_shots})",
        )
    )
    situation_rates = rates.select(*SITUATION_KEYS, "situation_rate")
    # One Newton step of a ridge-penalised logistic regression, with the situation as a fixed offset.
    gradient = "sum(makes - attempts * situation_rate)"
    fisher_information = "sum(attempts * situation_rate * (1 - situation_rate))"
    skills = aggregate_by(
        counts.join(F.broadcast(situation_rates), SITUATION_KEYS),
        ["player_id"],
        skill=f"{gradient} / ({fisher_information} + {SKILL_PRIOR_PRECISION})",
    )
    return (
        rates.select(ZONE_COLUMN, "zone_rate").distinct(),
        situation_rates,
        materialize(skills),
    )
