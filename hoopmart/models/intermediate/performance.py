"""Team-game and player-game models combining box scores, advanced metrics and game outcomes.

Every box score join includes `game_id` in its join keys. Warehouse tables are bucketed by game, so
they join without a shuffle; unbucketed files are shuffled once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.expressions import Expression, to_column
from hoopmart.models.intermediate.games import IS_CONFORMED, SEASON_VALIDITY_COLUMNS
from hoopmart.models.staging import player_seasons
from hoopmart.models.staging.common import AUDIT_COLUMNS, with_season_thresholds
from hoopmart.models.staging.teams import STYLE_TIERS
from hoopmart.operators.joins import effective_date_join
from hoopmart.operators.projection import derive
from hoopmart.operators.sizing import with_lookup_join_hint

GAME_CONTEXT_COLUMNS = ("game_date", "season_start_year", "is_playoff")
RATINGS = ("offensive_rating", "defensive_rating", "net_rating")
FOUR_FACTORS = (
    "effective_fg_pct",
    "turnover_rate",
    "offensive_rebound_rate",
    "free_throw_rate",
)

PLAYER_MEASURES = """
    points assists total_rebounds steals blocks turnovers plus_minus net_rating box_plus_minus
    field_goals_made field_goals_attempted field_goal_pct
    three_pointers_made three_pointers_attempted three_point_pct
    true_shooting_pct effective_fg_pct usage_pct offensive_rating defensive_rating
""".split()

# The labels and flags that define a player-game archetype.
ARCHETYPE_COLUMNS = """
    usage_tier impact_tier shooting_efficiency_tier minutes_based_role
    is_double_double is_triple_double is_versatile is_defensive_specialist is_three_and_d
""".split()


def int_team_performance(
    box_scores: DataFrame, advanced: DataFrame, games: DataFrame, team_maps: DataFrame
) -> DataFrame:
    """Return each team's basic and advanced stats per game, with date, opponent and result.

    Rows for games that are tied, have no score or include an unknown team are kept as losses with
    a null date and opponent.
    """
    advanced_df = advanced.selectExpr("game_id", "team", *RATINGS, *STYLE_TIERS)
    valid_df = _filter_valid_teams(box_scores, games, team_maps)
    joined_df = valid_df.join(advanced_df, ["game_id", "team"], "left")
    context_exprs = {name: name for name in GAME_CONTEXT_COLUMNS}
    context_exprs["opponent_team"] = "IF(team = home_team, visitor_team, home_team)"
    enriched_df = derive(
        joined_df,
        game_result=f"IF({IS_CONFORMED} AND team = winning_team, 'W', 'L')",
        **_null_unless(IS_CONFORMED, context_exprs),
    )
    outcome_columns = [*GAME_CONTEXT_COLUMNS, "game_result", "opponent_team"]
    metric_columns = ["points", *RATINGS, "pace", *FOUR_FACTORS]
    return enriched_df.selectExpr(
        "game_id", "team", *outcome_columns, *metric_columns, *STYLE_TIERS
    )


def int_player_performance(
    box_scores: DataFrame,
    advanced: DataFrame,
    thresholds: DataFrame,
    games: DataFrame,
    team_maps: DataFrame,
) -> DataFrame:
    """Return player stats and season tiers per game played, with date, location and result.

    Rows for games without a known home team or winner are kept as away losses with a null date
    and season.
    """
    games = derive(
        games, has_outcome="home_team IS NOT NULL AND winning_team IS NOT NULL"
    )
    played_df = _filter_valid_teams(box_scores.filter("did_play"), games, team_maps)
    advanced_df = _filter_valid_teams(advanced, games, team_maps).select(
        *advanced.columns
    )
    enriched_df = derive(
        _with_advanced_metrics(played_df, advanced_df, thresholds),
        game_result="IF(has_outcome AND team = winning_team, 'W', 'L')",
        team_location="IF(has_outcome AND team = home_team, 'HOME', 'AWAY')",
        **_null_unless("has_outcome", {name: name for name in GAME_CONTEXT_COLUMNS}),
    )
    id_columns = ["game_id", "player_id", "player_name", "team"]
    outcome_columns = [*GAME_CONTEXT_COLUMNS, "game_result", "team_location"]
    return enriched_df.selectExpr(
        *id_columns,
        *outcome_columns,
        "minutes_played",
        *PLAYER_MEASURES,
        *ARCHETYPE_COLUMNS,
    )


def _filter_valid_teams(
    df: DataFrame, games: DataFrame, team_maps: DataFrame
) -> DataFrame:
    """Join rows to their game and keep those whose team code is valid in that game's season."""
    return effective_date_join(
        df.join(with_lookup_join_hint(games), "game_id"),
        team_maps.select("team_abbr", *SEASON_VALIDITY_COLUMNS),
        on={"team": "team_abbr"},
        at="season_start_year",
        span=SEASON_VALIDITY_COLUMNS,
        event="game_id",
    )


def _with_advanced_metrics(
    played_df: DataFrame, advanced_df: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Left join advanced metrics by game and player, and add their season-relative labels."""
    metrics_df = advanced_df.drop("team", "player_name", *AUDIT_COLUMNS)
    # Labels use the minutes from the advanced stats, but the output keeps the box score minutes.
    joined_df = played_df.withColumnRenamed("minutes_played", "box_score_minutes").join(
        derive(metrics_df, is_rated="true"), ["game_id", "player_id"], "left"
    )
    label_exprs = player_seasons.season_tiers() | player_seasons.specialist_flags()
    labelled_df = derive(
        with_season_thresholds(joined_df, thresholds, player_seasons.METRICS),
        **_null_unless("is_rated", label_exprs),
    )
    return derive(labelled_df, minutes_played="box_score_minutes")


def _null_unless(
    condition: str, columns: Mapping[str, Expression]
) -> dict[str, Column]:
    predicate = F.expr(condition)
    return {
        name: F.when(predicate, to_column(value)) for name, value in columns.items()
    }
