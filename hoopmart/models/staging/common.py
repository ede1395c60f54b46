"""Column names and transformations shared by the staging models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.numeric import to_millionths, safe_divide
from hoopmart.operators.projection import derive
from hoopmart.operators.sizing import broadcast_if_small

# Trailing columns of a staged table: the source's audit columns and the load timestamp.
AUDIT_COLUMNS = ("created_at", "updated_at", "loaded_at")
AUDIT_EXPRESSIONS = ("created_at", "updated_at", "current_timestamp() AS loaded_at")

# Source-to-warehouse column name mappings, shared by team and player tables.
BOX_SCORE_RENAMES = {
    "fg": "field_goals_made",
    "fga": "field_goals_attempted",
    "fg_percent": "field_goal_pct",
    "three_p": "three_pointers_made",
    "three_pa": "three_pointers_attempted",
    "three_p_percent": "three_point_pct",
    "ft": "free_throws_made",
    "fta": "free_throws_attempted",
    "ft_percent": "free_throw_pct",
    "orb": "offensive_rebounds",
    "drb": "defensive_rebounds",
    "trb": "total_rebounds",
    "ast": "assists",
    "stl": "steals",
    "blk": "blocks",
    "tov": "turnovers",
    "pf": "personal_fouls",
    "pts": "points",
}
ADVANCED_STATS_RENAMES = {
    "ts_percent": "true_shooting_pct",
    "efg_percent": "effective_fg_pct",
    "three_p_ar": "three_point_attempt_rate",
    "f_tr": "free_throw_rate",
    "orb_percent": "offensive_rebound_pct",
    "drb_percent": "defensive_rebound_pct",
    "trb_percent": "total_rebound_pct",
    "ast_percent": "assist_pct",
    "stl_percent": "steal_pct",
    "blk_percent": "block_pct",
    "tov_percent": "turnover_pct",
    "usg_percent": "usage_pct",
    "o_rtg": "offensive_rating",
    "d_rtg": "defensive_rating",
}


def two_point_splits() -> dict[str, str]:
    """Return expressions for two-point makes, attempts and percentage, which box scores omit."""
    return {
        "two_pointers_made": "field_goals_made - three_pointers_made",
        "two_pointers_attempted": "field_goals_attempted - three_pointers_attempted",
        "two_point_pct": safe_divide("two_pointers_made", "two_pointers_attempted"),
    }


def with_season(df: DataFrame, games: DataFrame, how: str) -> DataFrame:
    """Add the season of each row's game."""
    seasons_df = games.select("game_id", "season_start_year")
    return df.join(broadcast_if_small(seasons_df), "game_id", how)


def with_season_thresholds(
    df: DataFrame, thresholds: DataFrame, metrics: Mapping[str, str]
) -> DataFrame:
    """Add each metric as `<metric>_value` and join its season thresholds, at six-decimal precision.

    Rows without a season get null thresholds, so no threshold comparison is true for them.
    """
    threshold_exprs = {
        name: to_millionths(name)
        for name in thresholds.columns
        if name != "season_start_year"
    }
    value_exprs = {
        f"{metric}_value": to_millionths(expr) for metric, expr in metrics.items()
    }
    # There is one row per season, so this is safe to broadcast regardless of data volume.
    thresholds_df = F.broadcast(derive(thresholds, **threshold_exprs))
    return derive(df, **value_exprs).join(thresholds_df, "season_start_year", "left")
