"""Entry points that run each model against a published warehouse or a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.learning import (
    adjusted_ratings,
    elo,
    factor_weights,
    game_winner,
    outlook,
    plus_minus,
    shot_clusters,
    shot_quality,
    similarity,
)
from hoopmart.models.tables import open_tables


def similar_players(spark: SparkSession, location: str, **options) -> DataFrame:
    """Find each qualified player's five nearest neighbours per season. Options: `season`, `k`."""
    tables = open_tables(spark, location)
    return similarity.similar_players(tables["int_player_performance"], **options)


def schedule_adjusted_ratings(
    spark: SparkSession, location: str, **options
) -> DataFrame:
    """Rate teams by opponent-adjusted scoring margin. Options: `tolerance`, `max_steps`."""
    tables = open_tables(spark, location)
    return adjusted_ratings.schedule_adjusted_ratings(
        tables["conformed_games"], **options
    )


def team_elo_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly Elo ratings for every team."""
    tables = open_tables(spark, location)
    return elo.team_elo_ratings(tables["conformed_games"])


def season_outlook(spark: SparkSession, location: str, **options) -> DataFrame:
    """Project each season from a mid-season cutoff. Options: `cut_month`, `places`, `batches`."""
    tables = open_tables(spark, location)
    return outlook.season_outlook(tables["conformed_games"], **options)


def shot_make_model(spark: SparkSession, location: str, **options) -> DataFrame:
    """Predict make probability and expected points for latest-season shots. Option: `heave_ft`."""
    tables = open_tables(spark, location)
    return shot_quality.shot_make_model(tables["stg_player_shot_charts"], **options)


def game_winner_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict the home win probability for each game in the latest season."""
    tables = open_tables(spark, location)
    return game_winner.game_winner_model(tables["conformed_games"])


def four_factor_weights(spark: SparkSession, location: str, **options) -> DataFrame:
    """Estimate the four factors' effects on the final margin, per season. Option: `min_games`."""
    tables = open_tables(spark, location)
    return factor_weights.four_factor_weights(
        tables["conformed_games"], tables["stg_team_game_basic_stats"], **options
    )


def shot_profile_clusters(spark: SparkSession, location: str, **options) -> DataFrame:
    """Cluster player-seasons into five shooting styles. Options: `min_attempts`, `tolerance`."""
    tables = open_tables(spark, location)
    return shot_clusters.shot_profile_clusters(
        tables["stg_player_shot_charts"], **options
    )


def player_adjusted_plus_minus(
    spark: SparkSession, location: str, **options
) -> DataFrame:
    """Estimate each player's effect on the margin per 48 minutes. Options: `penalty`, `tolerance`."""
    tables = open_tables(spark, location)
    return plus_minus.player_adjusted_plus_minus(
        tables["stg_player_game_basic_stats"], tables["conformed_games"], **options
    )
