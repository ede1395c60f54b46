"""Filters and aggregations shared across analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.dates import season_label
from hoopmart.functions.expressions import Expression
from hoopmart.functions.numeric import percent_where
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.projection import filter_by_params

SEASON_COLUMN = "season_start_year"
WIN_CONDITION = "game_result = 'W'"

# A season start year, a list of start years, or None for all seasons.
SeasonFilter = int | list[int] | None


def filter_by_season(df: DataFrame, season: SeasonFilter) -> DataFrame:
    """Filter to the selected seasons. Rows with a null season are always dropped."""
    return filter_by_params(
        df.filter(f"{SEASON_COLUMN} IS NOT NULL"), season_start_year=season
    )


def filter_fact_by_season(
    fact_df: DataFrame, seasons_df: DataFrame, season: SeasonFilter
) -> DataFrame:
    """Filter a fact table to the selected seasons and add the season dimension's columns."""
    # Safe to broadcast: the dimension has one row per season. The join also prunes fact partitions.
    return fact_df.join(
        F.broadcast(filter_by_params(seasons_df, season_start_year=season)),
        "season_key",
    )


def aggregate_by_season(df: DataFrame, /, **measures: Expression) -> DataFrame:
    """Return one row per season with its start year, display label and the given measures."""
    label = season_label(SEASON_COLUMN).alias("season_display")
    return aggregate_by(df, [SEASON_COLUMN], **measures).select(
        SEASON_COLUMN, label, *measures
    )


def win_loss_aggregates() -> dict[str, Expression]:
    """Return aggregate expressions for games, wins, losses and win percentage over team-game rows."""
    return {
        "games": "count(*)",
        "wins": f"count_if({WIN_CONDITION})",
        "losses": f"count_if(NOT {WIN_CONDITION})",
        "win_pct": percent_where(WIN_CONDITION),
    }
