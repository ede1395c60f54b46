"""Team ratings based on scoring margin, adjusted for strength of schedule.

Each season's ratings solve a linear system with one equation per team:

    (games + 1) * rating - (sum of the opponent's rating over the team's games) = total margin.
"""

from pyspark.sql import DataFrame

from hoopmart.learning.schedule import aggregate_matchups
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import Scratch, materialize
from hoopmart.operators.linear_systems import solve
from hoopmart.operators.sizing import broadcast_if_small

SEASON_COLUMN = "season_start_year"
TEAM_SEASON_KEYS = [SEASON_COLUMN, "team"]


def schedule_adjusted_ratings(
    games: DataFrame, tolerance: float = 5e-4, max_steps: int = 1000
) -> DataFrame:
    """Compute each team's rating and mean opponent rating per season.

    Each equation's residual is at most `tolerance` points. Seasons are independent.
    """
    with Scratch(games.sparkSession) as scratch:
        matchups = scratch.write(aggregate_matchups(games, SEASON_COLUMN))

        def weight_opponent_values(teams: DataFrame, value_column: str) -> DataFrame:
            """Multiply the opponent's `value_column` by the game count of each matchup."""
            opponent_values = teams.selectExpr(
                SEASON_COLUMN, "team AS opponent", f"{value_column} AS value"
            )
            joined = matchups.join(
                broadcast_if_small(opponent_values), [SEASON_COLUMN, "opponent"]
            )
            return joined.selectExpr(*TEAM_SEASON_KEYS, "games * value AS faced")

        def multiply(teams: DataFrame) -> DataFrame:
            diagonal_terms = teams.selectExpr(
                *TEAM_SEASON_KEYS, "diagonal * value AS product"
            )
            return diagonal_terms.union(
                weight_opponent_values(teams, "value").selectExpr(
                    *TEAM_SEASON_KEYS, "-faced"
                )
            )

        equations = aggregate_by(
            matchups, TEAM_SEASON_KEYS, diagonal="sum(games) + 1", target="sum(margin)"
        )
        ratings = solve(
            equations,
            *TEAM_SEASON_KEYS,
            multiply,
            scratch,
            tolerance=tolerance,
            max_steps=max_steps,
        )
        opponent_totals = aggregate_by(
            weight_opponent_values(ratings, "solution"),
            TEAM_SEASON_KEYS,
            faced="sum(faced)",
        )
        return materialize(
            ratings.join(opponent_totals, TEAM_SEASON_KEYS).selectExpr(
                *TEAM_SEASON_KEYS,
                "diagonal - 1 AS games",
                "target AS total_margin",
                "solution AS rating",
                "faced / games AS schedule_strength",
            )
        )
