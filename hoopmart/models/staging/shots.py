"""Staged shot charts."""

from pyspark.sql import DataFrame

from hoopmart.functions.dates import season_year_expr
from hoopmart.functions.parsing import parse_date, parse_seconds
from hoopmart.models.staging.views import StagingView
from hoopmart.models.zones import classify_shot_zone
from hoopmart.operators.projection import derive, passthrough

# A clutch shot is taken in the last five minutes of the fourth quarter, within five points.
CLUTCH_SECONDS = 300
CLUTCH_MARGIN = 5

IN_OVERTIME = "qtr RLIKE '(?i)ot'"

SHOT_DATES = {
    "game_date": parse_date("date_text"),
    "season_start_year": season_year_expr("game_date"),
}

# Attributes of the attempt itself, excluding shooter and game context.
SHOT_ATTRIBUTES = {
    # The ordinal prefix takes precedence, so "1st OT" is period 1 with the overtime flag set.
    "quarter_number": f"""decode(
        left(qtr, 3), '1st', 1, '2nd', 2, '3rd', 3, '4th', 4, IF({IN_OVERTIME}, 5, NULL))""",
    "is_overtime_shot": f"coalesce({IN_OVERTIME}, false)",
    "seconds_remaining_in_quarter": parse_seconds("time_remaining"),
    "shot_x_coordinate": "left_px",
    "shot_y_coordinate": "top_px",
    "is_made": "shot_result IS TRUE",
    "shot_type": "shot_type",
    "shot_point_value": "CASE shot_type WHEN '2-pointer' THEN 2 WHEN '3-pointer' THEN 3 END",
    "is_three_pointer": "shot_point_value <=> 3",
    "distance_ft": "coalesce(distance_ft, 0)",
    "shot_distance_zone": classify_shot_zone("coalesce(distance_ft, 0)"),
    "points_generated": "IF(is_made, coalesce(shot_point_value, 0), 0)",
    "team_had_lead": "has_lead IS TRUE",
    "team_score_at_shot": "coalesce(team_score, 0)",
    "opponent_score_at_shot": "coalesce(opponent_team_score, 0)",
    "score_margin_at_shot": "team_score_at_shot - opponent_score_at_shot",
    "is_clutch_shot": f"""(
        quarter_number = 4
        AND abs(score_margin_at_shot) <= {CLUTCH_MARGIN}
        AND seconds_remaining_in_quarter <= {CLUTCH_SECONDS}) IS TRUE""",
}

SHOTS_VIEW = StagingView(
    required=("id", "player_id", "date_text", "team"),
    columns={
        "shot_id": "id",
        **passthrough("player_id", "team", "opponent", "date_text"),
        **SHOT_DATES,
        **SHOT_ATTRIBUTES,
    },
)


def stg_player_shot_charts(shots: DataFrame) -> DataFrame:
    """Drop incomplete or deleted shots and derive date, period, clock, zone, value and margin."""
    return SHOTS_VIEW.of(shots)


def with_shot_attributes(shots: DataFrame) -> DataFrame:
    """Add the staged columns to raw shots without dropping any rows."""
    return derive(shots, **SHOTS_VIEW.columns)


def with_game_date(shots: DataFrame) -> DataFrame:
    """Add the game date and season parsed from `date_text`, or null if it cannot be parsed."""
    return derive(shots, **SHOT_DATES)
