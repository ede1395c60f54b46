"""Nearest-neighbour search over player stat lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.analytics.common import SEASON_COLUMN, SeasonFilter
from hoopmart.analytics.players import (
    PLAYER_SEASON_KEYS,
    COMPARISON_STATISTICS,
    player_leaderboard,
)
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import materialize
from hoopmart.operators.neighbours import nearest_neighbours


def similar_players(
    player_games: DataFrame, season: SeasonFilter = None, k: int = 5
) -> DataFrame:
    """Find the exact `k` nearest neighbours of each qualified player within the same season.

    Players with a null name are excluded. Each of the seven statistics is scaled by its standard
    deviation within the season to give them equal weight; zero-variance statistics are ignored.
    """
    leaderboard = player_leaderboard(player_games, season)
    player_stats = materialize(
        leaderboard.select(*PLAYER_SEASON_KEYS, *COMPARISON_STATISTICS).dropna()
    )
    weights = aggregate_by(
        player_stats,
        [SEASON_COLUMN],
        **{
            f"{name}_weight": f"IF(min({name}) < max({name}), 1 / stddev_pop({name}), 0)"
            for name in COMPARISON_STATISTICS
        },
    )
    # Safe to broadcast: one row per season.
    stats_with_weights = player_stats.join(F.broadcast(weights), SEASON_COLUMN)
    scaled_features = [f"{name} * {name}_weight" for name in COMPARISON_STATISTICS]
    return nearest_neighbours(
        stats_with_weights, [SEASON_COLUMN], ["player_name", "team"], scaled_features, k
    ).selectExpr(
        *PLAYER_SEASON_KEYS,
        "place",
        "neighbour.player_name AS similar_name",
        "neighbour.team AS similar_team",
        "distance",
    )
