"""The team matchup graph used by the rating models."""

from pyspark.sql import DataFrame

from hoopmart.models.intermediate.games import unpivot_game_teams
from hoopmart.operators.aggregation import aggregate_by


def aggregate_matchups(games: DataFrame, period_column: str) -> DataFrame:
    """Aggregate `games`, `wins` and total `margin` by period, team and opponent."""
    return aggregate_by(
        unpivot_game_teams(games.filter("home_team <> visitor_team")),
        [period_column, "team", "opponent"],
        games="count(*)",
        wins="count_if(points_for > points_against)",
        margin="sum(points_for - points_against)",
    )
