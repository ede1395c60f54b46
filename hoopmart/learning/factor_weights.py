"""Regression weights of the four factors, in points of final margin."""

from pyspark.sql import DataFrame

from hoopmart.models.intermediate.games import unpivot_game_teams
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.regression import grouped_least_squares

WEIGHTED_FACTORS = {
    "efg_weight": "effective_fg_pct",
    "tov_weight": "turnover_rate",
    "orb_weight": "offensive_rebound_rate",
    "ftr_weight": "free_throw_rate",
}


def four_factor_weights(
    games: DataFrame, box_scores: DataFrame, min_games: int = 20
) -> DataFrame:
    """Regress the home margin on the home-minus-away factor differentials, per season.

    The fit is least squares, with one observation per game in which both teams have a box score.
    Duplicate box scores are averaged.
    """
    factors = WEIGHTED_FACTORS.values()
    join_keys = ["game_id", "team"]
    team_games = unpivot_game_teams(games).join(
        box_scores.select(*join_keys, *factors), join_keys
    )
    differentials = aggregate_by(
        team_games,
        ["season_start_year", "game_id"],
        margin="max(home_points - visitor_points)",
        **{
            name: f"""avg({name}) FILTER (WHERE team_location = 'HOME')
                    - avg({name}) FILTER (WHERE team_location = 'AWAY')"""
            for name in factors
        },
    )
    fits = grouped_least_squares(
        differentials.dropna(), ["season_start_year"], WEIGHTED_FACTORS, "margin"
    )
    return fits.filter(fits.observations >= min_games).withColumnRenamed(
        "observations", "games"
    )
