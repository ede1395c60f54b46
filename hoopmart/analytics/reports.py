"""The eleven standard reports, published as extracts after a refresh."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoopmart.analytics.common import (
    SEASON_COLUMN,
    WIN_CONDITION,
    aggregate_by_season,
    win_loss_aggregates,
)
from hoopmart.analytics.players import (
    MIN_QUALIFYING_GAMES,
    player_leaderboard,
    aggregate_by_player_name,
)
from hoopmart.functions.numeric import mean, mean_percent, round_half_up, percent_where
from hoopmart.models.tables import Tables
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.ranking import descending_by, top_k

GAME_LIST_COLUMNS = """
    game_id game_date home_points visitor_points total_points point_differential is_overtime
    is_playoff game_competitiveness_tier is_home_team_winner home_team visitor_team winning_team
""".split()


def report_games(games: DataFrame) -> DataFrame:
    """Return all games with teams, scores, flags and competitiveness tier, newest first."""
    return games.selectExpr(*GAME_LIST_COLUMNS).orderBy(
        descending_by("game_date", "game_id")
    )


def report_season_summary(games: DataFrame) -> DataFrame:
    """Summarize game counts, average points and average margin by season, newest first."""
    return aggregate_by_season(
        games,
        total_games="count(*)",
        overtime_games="count_if(is_overtime)",
        playoff_games="count_if(is_playoff)",
        avg_total_points=mean("total_points"),
        avg_margin=mean("point_differential"),
    ).orderBy(descending_by(SEASON_COLUMN))


def report_competitiveness(games: DataFrame) -> DataFrame:
    """Count games in each competitiveness tier across all seasons, highest count first."""
    tier_counts_df = aggregate_by(
        games, ["game_competitiveness_tier"], games="count(*)"
    )
    return tier_counts_df.orderBy(descending_by("games", "game_competitiveness_tier"))


def report_home_advantage(games: DataFrame) -> DataFrame:
    """Return home wins and home win percentage by season."""
    return aggregate_by_season(
        games,
        total_games="count(*)",
        home_wins="count_if(is_home_team_winner)",
        home_win_pct=percent_where("is_home_team_winner"),
    ).orderBy(SEASON_COLUMN)


def report_pace_and_scoring(enriched_games: DataFrame) -> DataFrame:
    """Return average pace, scoring and shooting efficiency by season.

    Pace and shooting only include games that have box scores for both teams.
    """
    return aggregate_by_season(
        enriched_games,
        games="count(*)",
        avg_pace=mean("matchup_pace"),
        avg_total_points=mean("total_points"),
        avg_efg_pct=mean_percent(
            "(home_effective_fg_pct + visitor_effective_fg_pct) / 2"
        ),
        avg_margin=mean("point_differential"),
    ).orderBy(SEASON_COLUMN)


def report_game_drama(games: DataFrame) -> DataFrame:
    """Return the percentages of overtime games, close games and blowouts by season.

    A margin of exactly 20 counts as a blowout here, although its competitiveness tier is `Decisive`.
    """
    return aggregate_by_season(
        games,
        ot_pct=percent_where("is_overtime"),
        clutch_pct=percent_where("point_differential <= 5"),
        blowout_pct=percent_where("point_differential >= 20"),
    ).orderBy(SEASON_COLUMN)


def report_team_ratings(team_games: DataFrame) -> DataFrame:
    """Return each team's latest-season record, ratings, pace and shooting, highest net rating first."""
    team_stats_df = aggregate_by(
        team_games,
        ["team"],
        **win_loss_aggregates(),
        avg_off_rating=mean("offensive_rating"),
        avg_def_rating=mean("defensive_rating"),
        avg_net_rating=mean("net_rating"),
        avg_pace=mean("pace"),
        avg_efg_pct=mean_percent("effective_fg_pct"),
    )
    return team_stats_df.drop("losses").orderBy(descending_by("avg_net_rating", "team"))


def report_play_styles(team_games: DataFrame) -> DataFrame:
    """Return win rate and offensive rating by shot-selection style for the latest season."""
    return aggregate_by(
        team_games,
        ["shot_selection_style"],
        games="count(*)",
        win_pct=percent_where(WIN_CONDITION),
        avg_off_rating=mean("offensive_rating"),
    ).orderBy(descending_by("avg_off_rating", "shot_selection_style"))


def report_top_scorers(
    player_games: DataFrame, players: DataFrame, min_games: int = 50, k: int = 20
) -> DataFrame:
    """Return the top `k` players by career points per game, grouped by current player name."""
    career_totals_df = aggregate_by_player_name(
        player_games,
        players,
        [],
        games_played="count(*)",
        points="sum(points)",
        rebounds="sum(total_rebounds)",
        assists="sum(assists)",
        true_shooting="sum(true_shooting_pct)",
        rated_games="count(true_shooting_pct)",
    )
    averages_df = career_totals_df.filter(
        career_totals_df.games_played >= min_games
    ).select(
        "player_name",
        "games_played",
        round_half_up("points / games_played").alias("ppg"),
        round_half_up("rebounds / games_played").alias("rpg"),
        round_half_up("assists / games_played").alias("apg"),
        round_half_up("100 * try_divide(true_shooting, rated_games)").alias("ts_pct"),
    )
    return top_k(averages_df, [], descending_by("ppg", "player_name"), k)


def report_player_impact(
    player_games: DataFrame, min_games: int = MIN_QUALIFYING_GAMES, k: int = 30
) -> DataFrame:
    """Return the latest season's top `k` qualified players by box plus-minus."""
    leaderboard_df = player_leaderboard(player_games, min_games=min_games)
    report_df = leaderboard_df.drop(SEASON_COLUMN, "spg", "bpg").withColumnsRenamed(
        {"bpm": "avg_bpm", "net_rtg": "avg_net_rating"}
    )
    return top_k(report_df, [], descending_by("avg_bpm", "player_name", "team"), k)


def report_usage_efficiency(
    player_games: DataFrame, min_games: int = MIN_QUALIFYING_GAMES
) -> DataFrame:
    """Return usage and true shooting for the latest season's qualified players, highest usage first."""
    leaderboard_df = player_leaderboard(player_games, min_games=min_games)
    return leaderboard_df.selectExpr(
        "player_name", "team", "games", "avg_usage", "ts_pct AS efficiency", "ppg"
    ).orderBy(descending_by("avg_usage", "player_name", "team"))


class LatestSeasonInput(NamedTuple):
    """A report input that reads the given columns from a table's latest season."""

    table: str
    columns: list[str]


TEAM_RATINGS_INPUT = LatestSeasonInput(
    "int_team_performance",
    "team game_result offensive_rating defensive_rating net_rating pace effective_fg_pct".split(),
)
TEAM_STYLES_INPUT = LatestSeasonInput(
    "int_team_performance", ["shot_selection_style", "game_result", "offensive_rating"]
)
PLAYER_STATS_INPUT = LatestSeasonInput(
    "int_player_performance",
    """
    season_start_year player_name team minutes_played points assists total_rebounds steals blocks
    box_plus_minus usage_pct true_shooting_pct net_rating is_double_double is_triple_double
    """.split(),
)

# Maps each report to its input tables.
REPORTS = {
    report_games: ["conformed_games"],
    report_season_summary: ["conformed_games"],
    report_competitiveness: ["conformed_games"],
    report_home_advantage: ["conformed_games"],
    report_pace_and_scoring: ["int_games_enriched"],
    report_game_drama: ["conformed_games"],
    report_team_ratings: [TEAM_RATINGS_INPUT],
    report_play_styles: [TEAM_STYLES_INPUT],
    report_top_scorers: ["int_player_performance", "dim_players"],
    report_player_impact: [PLAYER_STATS_INPUT],
    report_usage_efficiency: [PLAYER_STATS_INPUT],
}


def run_report(
    report: Callable[..., DataFrame], tables: Tables, **options
) -> DataFrame:
    """Load the input tables of a report in `REPORTS` and run it."""
    inputs = (
        (
            tables.latest_season(*source)
            if isinstance(source, LatestSeasonInput)
            else tables[source]
        )
        for source in REPORTS[report]
    )
    return report(*inputs, **options)
