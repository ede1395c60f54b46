"""Player leaderboards and comparisons. Traded players are evaluated separately for each team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.analytics.common import SEASON_COLUMN, SeasonFilter, filter_by_season
from hoopmart.functions.expressions import Expression
from hoopmart.functions.numeric import mean, mean_percent
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import materialize
from hoopmart.operators.projection import filter_by_params, unpivot
from hoopmart.operators.ranking import descending_by, top_k

PLAYER_SEASON_KEYS = (SEASON_COLUMN, "player_name", "team")

# To qualify, a player needs this many games of at least this many minutes for one team in one season.
MIN_QUALIFYING_GAMES = 20
MIN_QUALIFYING_MINUTES = 20

# Statistics reported by `player_comparison` and `player_leaders`, respectively.
COMPARISON_STATISTICS = ("ppg", "apg", "rpg", "spg", "bpg", "avg_usage", "ts_pct")
LEADER_STATISTICS = ("ppg", "apg", "rpg", "avg_usage", "ts_pct", "bpm", "net_rtg")

# Comparison settings: the scale's upper bound as a multiple of the league maximum, and the default
# number of players.
SCALE_HEADROOM = 1.15
DEFAULT_COMPARISON_COUNT = 3


def filter_qualifying_games(player_games: DataFrame, season: SeasonFilter) -> DataFrame:
    """Filter to player-games in the selected seasons that meet the minimum minutes threshold."""
    return filter_by_season(player_games, season).filter(
        f"minutes_played >= {MIN_QUALIFYING_MINUTES}"
    )


def aggregate_qualified_players(
    player_games: DataFrame,
    season: SeasonFilter,
    min_games: int,
    /,
    **measures: Expression,
) -> DataFrame:
    """Return the game count and the given measures per qualified player, season and team."""
    qualifying_df = filter_qualifying_games(player_games, season)
    totals_df = aggregate_by(
        qualifying_df, PLAYER_SEASON_KEYS, games="count(*)", **measures
    )
    return totals_df.filter(totals_df.games >= min_games)


def aggregate_by_player_name(
    df: DataFrame,
    players: DataFrame,
    group_cols: Sequence[str],
    /,
    **measures: Expression,
) -> DataFrame:
    """Compute sums and counts by `group_cols` and current player name, dropping unmatched players.

    Rows are pre-aggregated by player id to reduce the input to the join with `players`.
    """
    joined_df = aggregate_by(df, [*group_cols, "player_id"], **measures).join(
        players, "player_id"
    )
    return aggregate_by(
        joined_df,
        [*group_cols, "player_name"],
        **{name: f"sum({name})" for name in measures},
    )


def top_performances(
    player_games: DataFrame, season: SeasonFilter = None, k: int = 5
) -> DataFrame:
    """Return the `k` highest-scoring player-games in each season."""
    id_cols = ["game_id", "player_id", "player_name", "team", "game_date"]
    stat_lines_df = filter_by_season(player_games, season).selectExpr(
        SEASON_COLUMN, *id_cols, "points", "assists", "total_rebounds"
    )
    tie_breakers = [
        "game_id",
        "player_id",
        "team",
        "player_name",
        "assists",
        "total_rebounds",
    ]
    return top_k(
        stat_lines_df, [SEASON_COLUMN], descending_by("points", *tie_breakers), k
    )


def player_leaderboard(
    player_games: DataFrame,
    season: SeasonFilter = None,
    min_games: int = MIN_QUALIFYING_GAMES,
) -> DataFrame:
    """Return per-game averages, impact metrics and double-double counts for qualified players."""
    return aggregate_qualified_players(
        player_games,
        season,
        min_games,
        ppg=mean("points"),
        apg=mean("assists"),
        rpg=mean("total_rebounds"),
        spg=mean("steals"),
        bpg=mean("blocks"),
        bpm=mean("box_plus_minus", 2),
        avg_usage=mean("usage_pct"),
        ts_pct=mean_percent("true_shooting_pct"),
        net_rtg=mean("net_rating"),
        double_doubles="count_if(is_double_double)",
        triple_doubles="count_if(is_triple_double)",
    )


def player_leaders(
    player_games: DataFrame,
    season: SeasonFilter = None,
    min_games: int = MIN_QUALIFYING_GAMES,
    k: int = 15,
) -> DataFrame:
    """Return each season's top `k` players by PPG and by BPM, with each statistic's range among them."""
    leaderboard_df = player_leaderboard(player_games, season, min_games)
    candidates_df = unpivot(
        leaderboard_df, {"ppg": "ppg", "bpm": "bpm"}, "ranked_by", "merit"
    )
    leaders_df = top_k(
        candidates_df.filter("merit IS NOT NULL"),
        [SEASON_COLUMN, "ranked_by"],
        descending_by("merit", "player_name", "team"),
        k,
    )
    window_clause = f"OVER (PARTITION BY {SEASON_COLUMN}, ranked_by, statistic)"
    return _unpivot_statistics(leaders_df, LEADER_STATISTICS).selectExpr(
        SEASON_COLUMN,
        "ranked_by",
        "place",
        "player_name",
        "team",
        "statistic",
        "stat_value",
        f"min(stat_value) {window_clause} AS range_min",
        f"max(stat_value) {window_clause} AS range_max",
    )


def player_comparison(
    player_games: DataFrame,
    season: SeasonFilter = None,
    names: list[str] | None = None,
    min_games: int = MIN_QUALIFYING_GAMES,
) -> DataFrame:
    """Return the named players' statistics, each with a league-wide scale maximum.

    If `names` is None, compare each season's top three qualified players by box plus-minus.
    """
    leaderboard_df = materialize(player_leaderboard(player_games, season, min_games))
    # Both broadcast tables have only a few rows per season.
    if names is None:
        sort_order = descending_by("bpm", "player_name", "team")
        top_df = top_k(
            leaderboard_df, [SEASON_COLUMN], sort_order, DEFAULT_COMPARISON_COUNT
        ).select(SEASON_COLUMN, "player_name")
        selected_df = leaderboard_df.join(
            F.broadcast(top_df), [SEASON_COLUMN, "player_name"], "left_semi"
        )
    else:
        selected_df = filter_by_params(leaderboard_df, player_name=names)
    scales_df = aggregate_by(
        _unpivot_statistics(leaderboard_df, COMPARISON_STATISTICS),
        [SEASON_COLUMN, "statistic"],
        scale_max=F.max("stat_value") * SCALE_HEADROOM,
    )
    return (
        _unpivot_statistics(selected_df, COMPARISON_STATISTICS)
        .join(F.broadcast(scales_df), [SEASON_COLUMN, "statistic"])
        .select(
            *PLAYER_SEASON_KEYS,
            "statistic",
            "stat_value",
            "scale_max",
            "games",
            "bpm",
            "net_rtg",
        )
    )


def _unpivot_statistics(df: DataFrame, statistics: Sequence[str]) -> DataFrame:
    return unpivot(df, {name: name for name in statistics}, "statistic", "stat_value")
