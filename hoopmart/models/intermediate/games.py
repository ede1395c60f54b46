"""Intermediate game models with team codes, arena cities and home and visitor metrics."""

from pyspark.sql import DataFrame

from hoopmart.functions.labels import case_when
from hoopmart.models.staging.games import GAMES_VIEW
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.joins import effective_date_lookup, lookup_join
from hoopmart.operators.projection import derive

# Season range in which a team code is valid (start inclusive, end exclusive).
SEASON_VALIDITY_COLUMNS = ("start_year", "end_year")

# A game is conformed when it has a winner and both team codes are resolved.
IS_CONFORMED = (
    "point_differential > 0 AND home_team IS NOT NULL AND visitor_team IS NOT NULL"
)

# Competitiveness tiers by final margin; a wider margin is a blowout.
COMPETITIVENESS_TIERS = {
    "Clutch Game": "point_differential <= 5",
    "Competitive": "point_differential <= 10",
    "Decisive": "point_differential <= 20",
}

GAME_CONTEXT_COLUMNS = (
    "game_id",
    "game_date",
    "season_start_year",
    "is_playoff",
    "arena",
)
RESULT_COLUMNS = """
    home_team visitor_team winning_team home_points visitor_points point_differential total_points
""".split()

# Per-team columns of an enriched game. Metric order sets the sort order for deduplicating box scores.
TEAM_METRIC_COLUMNS = """
    offensive_rating defensive_rating net_rating pace effective_fg_pct turnover_rate
""".split()
TEAM_TIER_COLUMNS = ("offensive_tier", "defensive_tier")


def with_team_codes(games: DataFrame, team_maps: DataFrame) -> DataFrame:
    """Replace team names with the codes valid in the game's season, or null if unmatched."""
    return effective_date_lookup(
        games,
        ["home_team", "visitor_team"],
        team_maps,
        key="full_name",
        value="team_abbr",
        at="season_start_year",
        span=SEASON_VALIDITY_COLUMNS,
    )


def resolved_games(games: DataFrame, team_maps: DataFrame) -> DataFrame:
    """Return all staged games with team codes, including ties and games with unknown teams."""
    resolved_df = derive(
        with_team_codes(games, team_maps),
        winning_team=GAMES_VIEW.columns["winning_team"],
    )
    return resolved_df.selectExpr(*GAME_CONTEXT_COLUMNS, *RESULT_COLUMNS, "is_overtime")


def conformed_games(games: DataFrame) -> DataFrame:
    """Return games with a winner and two known teams, the base for all game-level tables."""
    conformed_df = games.filter(IS_CONFORMED).selectExpr(
        *GAME_CONTEXT_COLUMNS,
        *RESULT_COLUMNS,
        "home_points > visitor_points AS is_home_team_winner",
        "is_overtime",
    )
    return derive(conformed_df, game_competitiveness_tier=competitiveness_tier())


def competitiveness_tier() -> str:
    """How close a game was, by its `point_differential`."""
    return case_when(COMPETITIVENESS_TIERS, "Blowout")


def unpivot_game_teams(games: DataFrame) -> DataFrame:
    """Unpivot each game into two rows, one per team."""
    stack_expr = """stack(2,
        'HOME', home_team, visitor_team, home_points, visitor_points,
        'AWAY', visitor_team, home_team, visitor_points, home_points
    ) AS (team_location, team, opponent, points_for, points_against)"""
    return games.selectExpr("*", stack_expr)


def located_games(games: DataFrame, arena_maps: DataFrame) -> DataFrame:
    """Add the arena city to conformed games, using `min(city)` if an arena maps to several."""
    arena_cities_df = aggregate_by(arena_maps, ["arena_name"], arena_city="min(city)")
    return lookup_join(games, arena_cities_df, {"arena": "arena_name"}).selectExpr(
        *GAME_CONTEXT_COLUMNS, "arena_city", *RESULT_COLUMNS, "is_overtime"
    )


def int_games_enriched(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return one row per game with both teams' ratings, pace and tiers, and the matchup pace.

    Duplicate box scores for a team are reduced to the row with the maximum metrics struct, so the
    join cannot duplicate games. Tiers use a separate aggregate, which lets Spark prune the season
    percentile computation when a downstream query does not select them.
    """
    agg_exprs, select_exprs = {}, []
    for side in ("home", "visitor"):
        metrics_expr = (
            f"IF(team = {side}_team, struct({', '.join(TEAM_METRIC_COLUMNS)}), NULL)"
        )
        agg_exprs[f"{side}_figures"] = f"max({metrics_expr})"
        agg_exprs[f"{side}_tiers"] = (
            f"max_by(struct({', '.join(TEAM_TIER_COLUMNS)}), {metrics_expr})"
        )
        select_exprs += [
            f"{side}_figures.{name} AS {side}_{name}" for name in TEAM_METRIC_COLUMNS
        ]
        select_exprs += [
            f"{side}_tiers.{name} AS {side}_{name}" for name in TEAM_TIER_COLUMNS
        ]

    team_metrics_df = team_games.selectExpr(
        "game_id", "team", *TEAM_METRIC_COLUMNS, *TEAM_TIER_COLUMNS
    )
    aggregated_df = aggregate_by(
        games.join(team_metrics_df, "game_id", "left"), games.columns, **agg_exprs
    )
    matchup_pace = "(home_pace + visitor_pace) / 2 AS matchup_pace"
    return aggregated_df.selectExpr(*games.columns, *select_exprs, matchup_pace)
