"""Query functions that read each model from a published warehouse or a directory of raw tables.

Audit columns are dropped so that results are deterministic for the same input data.
"""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.models.staging.common import AUDIT_COLUMNS
from hoopmart.models.tables import open_tables


def stg_line_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return cleaned line scores with half and overtime totals, momentum and best quarter."""
    return _read_model(spark, location, "stg_line_scores")


def stg_games(spark: SparkSession, location: str) -> DataFrame:
    """Return cleaned games with season, date parts, time slot, winner, margin and overtime flag."""
    return _read_model(spark, location, "stg_games")


def stg_player_game_basic_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return cleaned player box scores with minutes, two-point splits and double-double flags."""
    return _read_model(spark, location, "stg_player_game_basic_stats")


def stg_player_game_adv_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return cleaned advanced player metrics, labelled using fixed thresholds."""
    return _read_model(spark, location, "stg_player_game_adv_stats")


def stg_season_thresholds(spark: SparkSession, location: str) -> DataFrame:
    """Return exact per-season percentiles of player minutes, usage, impact and true shooting."""
    return _read_model(spark, location, "stg_season_thresholds")


def stg_player_season_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Return season-relative role, usage, impact and efficiency tiers per player-game."""
    return _read_model(spark, location, "stg_player_season_tiers")


def stg_player_season_flags(spark: SparkSession, location: str) -> DataFrame:
    """Return season-relative quartiles, level flags and specialist flags per player-game."""
    return _read_model(spark, location, "stg_player_season_flags")


def stg_team_game_basic_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return cleaned team box scores with possessions, pace and the four factors."""
    return _read_model(spark, location, "stg_team_game_basic_stats")


def stg_team_season_thresholds(spark: SparkSession, location: str) -> DataFrame:
    """Return exact per-season percentiles of ten team metrics."""
    return _read_model(spark, location, "stg_team_season_thresholds")


def stg_team_game_adv_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return cleaned advanced team metrics with six season-relative labels."""
    return _read_model(spark, location, "stg_team_game_adv_stats")


def stg_player_shot_charts(spark: SparkSession, location: str) -> DataFrame:
    """Return cleaned shots with date, period, clock, point value, zone, margin and clutch flag."""
    return _read_model(spark, location, "stg_player_shot_charts")


def player_season_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Return advanced player metrics with all season-relative labels and flags."""
    return _read_model(spark, location, "player_season_metrics")


def resolved_games(spark: SparkSession, location: str) -> DataFrame:
    """Return all staged games with team codes, which are null for unknown team names."""
    return _read_model(spark, location, "resolved_games")


def conformed_games(spark: SparkSession, location: str) -> DataFrame:
    """Return games that have a winner, with the team codes valid in their season."""
    return _read_model(spark, location, "conformed_games")


def match_shots_to_games(spark: SparkSession, location: str) -> DataFrame:
    """Return charted shots matched to games by date and team pair."""
    return _read_model(spark, location, "match_shots_to_games")


def int_team_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return team-games with basic and advanced stats, opponent and result."""
    return _read_model(spark, location, "int_team_performance")


def int_player_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return each player's box score, advanced metrics, tiers and result per game played."""
    return _read_model(spark, location, "int_player_performance")


def int_games_enriched(spark: SparkSession, location: str) -> DataFrame:
    """Return games with the arena city and both teams' ratings, pace and tiers."""
    return _read_model(spark, location, "int_games_enriched")


def int_player_shots_enriched(spark: SparkSession, location: str) -> DataFrame:
    """Return charted shots plus one generated row per free throw."""
    return _read_model(spark, location, "int_player_shots_enriched")


def dim_teams(spark: SparkSession, location: str) -> DataFrame:
    """Return the team dimension, with one row per team code."""
    return _read_model(spark, location, "dim_teams")


def dim_players(spark: SparkSession, location: str) -> DataFrame:
    """Return the player dimension, with each player's latest name."""
    return _read_model(spark, location, "dim_players")


def dim_seasons(spark: SparkSession, location: str) -> DataFrame:
    """Return the season dimension, with display labels."""
    return _read_model(spark, location, "dim_seasons")


def dim_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return the date dimension, covering the first game date through the last."""
    return _read_model(spark, location, "dim_dates")


def dim_arenas(spark: SparkSession, location: str) -> DataFrame:
    """Return the arena dimension, keyed by name and city."""
    return _read_model(spark, location, "dim_arenas")


def dim_shot_zones(spark: SparkSession, location: str) -> DataFrame:
    """Return the seven shot zones, with the number of charted shots in each."""
    return _read_model(spark, location, "dim_shot_zones")


def dim_player_game_archetypes(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct combinations of player tiers and flags present in the data."""
    return _read_model(spark, location, "dim_player_game_archetypes")


def fct_game_results(spark: SparkSession, location: str) -> DataFrame:
    """Return the game fact table: scores, flags, ratings and competitiveness."""
    return _read_model(spark, location, "fct_game_results")


def fct_team_game_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return the team-game fact table: points, ratings, pace and tiers."""
    return _read_model(spark, location, "fct_team_game_stats")


def fct_player_game_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return the player-game fact table: nineteen measures and the archetype."""
    return _read_model(spark, location, "fct_player_game_stats")


def fct_quarter_scoring(spark: SparkSession, location: str) -> DataFrame:
    """Return the period fact table: team and opponent points per period."""
    return _read_model(spark, location, "fct_quarter_scoring")


def fct_player_shots(spark: SparkSession, location: str) -> DataFrame:
    """Return the shot fact table: every matched field-goal attempt and free throw."""
    return _read_model(spark, location, "fct_player_shots")


def fct_player_game_shooting(spark: SparkSession, location: str) -> DataFrame:
    """Return the shooting fact table: attempts, accuracy and shot mix per player-game."""
    return _read_model(spark, location, "fct_player_game_shooting")


def _read_model(spark: SparkSession, location: str, name: str) -> DataFrame:
    return open_tables(spark, location)[name].drop(*AUDIT_COLUMNS)
