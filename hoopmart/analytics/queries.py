"""Entry points that run each report or analysis on a published warehouse or a raw table directory."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.analytics import (
    players,
    reports,
)
from hoopmart.models.tables import open_tables
from hoopmart.sources.schemas import SOURCE_SCHEMAS


def report_games(spark: SparkSession, location: str) -> DataFrame:
    """Return all games with teams, scores, flags and competitiveness tier, newest first."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_games, tables)


def report_season_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return total, overtime and playoff game counts and average points and margin by season."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_season_summary, tables)


def report_competitiveness(spark: SparkSession, location: str) -> DataFrame:
    """Count games in each competitiveness tier across all seasons."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_competitiveness, tables)


def report_home_advantage(spark: SparkSession, location: str) -> DataFrame:
    """Return home wins and home win percentage by season."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_home_advantage, tables)


def report_pace_and_scoring(spark: SparkSession, location: str) -> DataFrame:
    """Return average pace, scoring and shooting efficiency by season."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_pace_and_scoring, tables)


def report_game_drama(spark: SparkSession, location: str) -> DataFrame:
    """Return the percentages of overtime games, close games and blowouts by season."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_game_drama, tables)


def report_team_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Return each team's record, ratings, pace and shooting in the latest season."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_team_ratings, tables)


def report_play_styles(spark: SparkSession, location: str) -> DataFrame:
    """Return win rate and offensive rating by shot-selection style for the latest season."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_play_styles, tables)


def report_top_scorers(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return the top 20 players by career points per game. Options: `min_games`, `k`."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_top_scorers, tables, **options)


def report_player_impact(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return the latest season's top 30 qualified players by BPM. Options: `min_games`, `k`."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_player_impact, tables, **options)


def report_usage_efficiency(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return usage and true shooting for the latest season's qualified players. Option: `min_games`."""
    tables = open_tables(spark, location)
    return reports.run_report(reports.report_usage_efficiency, tables, **options)


def top_performances(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return each season's five highest-scoring player-games. Options: `season`, `k`."""
    tables = open_tables(spark, location)
    return players.top_performances(tables["int_player_performance"], **options)


def player_leaderboard(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return averages, impact metrics and double-double counts for qualified players.

    Options: `season`, `min_games`.
    """
    tables = open_tables(spark, location)
    return players.player_leaderboard(tables["int_player_performance"], **options)


def player_leaders(spark: SparkSession, location: str, **options) -> DataFrame:
    """Return each season's top 15 players by PPG and by BPM, with each statistic's range.

    Options: `season`, `min_games`, `k`.
    """
    tables = open_tables(spark, location)
    return players.player_leaders(tables["int_player_performance"], **options)


def player_comparison(spark: SparkSession, location: str, **options) -> DataFrame:
    """Compare selected players on a league-wide scale. Options: `season`, `names`, `min_games`."""
    tables = open_tables(spark, location)
    return players.player_comparison(tables["int_player_performance"], **options)
