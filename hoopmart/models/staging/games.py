"""Staged games and line scores."""

from pyspark.sql import DataFrame

from hoopmart.functions.dates import season_year_expr
from hoopmart.functions.labels import case_when
from hoopmart.models.staging.views import StagingView
from hoopmart.operators.projection import derive, rename_and_fill, passthrough

QUARTERS = ("Q1", "Q2", "Q3", "Q4")
OVERTIMES = ("OT1", "OT2", "OT3")
PERIOD_COLUMNS = {period: f"{period.lower()}_points" for period in QUARTERS + OVERTIMES}

# Time slots matched on the start time string. Only the hour's last digit is checked, so 11 pm
# is classified as afternoon; published results depend on this behaviour.
TIME_SLOTS = {
    "Prime Time": "start_time_et RLIKE '(?s)[78]:.*p'",
    "Afternoon": "start_time_et RLIKE '(?s)[123]:.*p'",
}

LINE_SCORES_VIEW = StagingView(
    required=("game_id", "team"),
    columns={
        **passthrough("game_id", "team"),
        **rename_and_fill(
            {period.lower(): name for period, name in PERIOD_COLUMNS.items()}
        ),
        "total_points": "total",
        "first_half_points": "q1_points + q2_points",
        "second_half_points": "q3_points + q4_points",
        "regulation_points": "first_half_points + second_half_points",
        "overtime_points": "ot1_points + ot2_points + ot3_points",
        **{f"had_ot{n}": f"ot{n}_points > 0" for n in (1, 2, 3)},
        **{f"q{n}_momentum": f"q{n}_points - q{n - 1}_points" for n in (2, 3, 4)},
        "max_quarter_score": "greatest(q1_points, q2_points, q3_points, q4_points)",
        "min_quarter_score": "least(q1_points, q2_points, q3_points, q4_points)",
        "best_quarter": case_when(
            {
                quarter: f"{PERIOD_COLUMNS[quarter]} = max_quarter_score"
                for quarter in QUARTERS
            }
        ),
    },
)

# Evaluates to the first value if the home team won, the second if the visitor won, otherwise null.
WINNER_CASE_TEMPLATE = """CASE
    WHEN home_points > visitor_points THEN {} WHEN home_points < visitor_points THEN {} END"""
SCORED_IN_OVERTIME = "overtime_points > 0"

# Expects games joined with the `went_to_overtime` flag derived from their line scores.
GAMES_VIEW = StagingView(
    required=("game_id", "game_date", "home_team", "visitor_team"),
    columns={
        **passthrough("game_id", "home_team", "visitor_team", "game_date"),
        "season_year": "year(game_date)",
        "season_start_year": season_year_expr("game_date"),
        "game_month": "month(game_date)",
        "game_day": "day(game_date)",
        "game_day_of_week": "date_format(game_date, 'EEEE')",
        **passthrough("is_playoff", "start_time_et"),
        "game_time_slot": case_when(TIME_SLOTS, "Late Night"),
        "arena": "arena",
        "home_points": "home_pts",
        "visitor_points": "visitor_pts",
        "winning_team": WINNER_CASE_TEMPLATE.format("home_team", "visitor_team"),
        "losing_team": WINNER_CASE_TEMPLATE.format("visitor_team", "home_team"),
        "winner_location": WINNER_CASE_TEMPLATE.format("'HOME'", "'AWAY'"),
        "point_differential": "abs(home_points - visitor_points)",
        "total_points": "home_points + visitor_points",
        "game_duration": "game_duration",
        "is_overtime": "went_to_overtime IS NOT NULL",
        "box_score_url": "box_score_url",
    },
)


def stg_line_scores(line_scores: DataFrame) -> DataFrame:
    """Fill null period scores with 0 and add half and overtime totals, momentum and best quarter."""
    return LINE_SCORES_VIEW.of(line_scores)


def stg_games(games: DataFrame, line_scores: DataFrame) -> DataFrame:
    """Clean games and add date parts, time slot, winner, loser and an overtime flag."""
    overtime_games_df = (
        line_scores.filter(SCORED_IN_OVERTIME).select("game_id").distinct()
    )
    return GAMES_VIEW.of(
        games.join(
            derive(overtime_games_df, went_to_overtime="true"), "game_id", "left"
        )
    )


def stg_games_statement(games: str, line_scores: str) -> str:
    """Return the SQL equivalent of `stg_games` for the given table or view names."""
    overtime_select = f"DISTINCT game_id, true AS went_to_overtime FROM {line_scores}"
    return GAMES_VIEW.statement(
        f"{games} LEFT JOIN (SELECT {overtime_select} WHERE {SCORED_IN_OVERTIME}) USING (game_id)"
    )


def clean_games(games: DataFrame) -> DataFrame:
    """Return `stg_games` without the overtime flag, for when line scores are unavailable."""
    return GAMES_VIEW.of(derive(games, went_to_overtime="NULL")).drop("is_overtime")
