"""Adjusted plus-minus: each player's effect on margin per 48 minutes, controlling for other players.

A player's share of a game is their minutes divided by 48, negated for visitors. Each season's
ratings are the coefficients of a ridge regression of home margin on those shares. The solver is
matrix-free, since forming the normal equations would pair every two players who shared a game.

The design matrix is cached twice, partitioned by player and by game, with numeric surrogate keys
for both. Each solver iteration then shuffles only aggregates.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import Scratch, materialize
from hoopmart.operators.linear_systems import solve
from hoopmart.operators.projection import derive
from hoopmart.operators.sizing import (
    with_lookup_join_hint,
    broadcast_if_small,
    estimate_partition_count,
)

SEASON_COLUMN = "season_start_year"
PLAYER_SEASON_KEYS = [SEASON_COLUMN, "player_id"]
GAME_MINUTES = 48
ROW_ID_EXPR = "monotonically_increasing_id()"
# Applied after deduplication, so each window partition has one row per distinct player.
GAME_WINDOW = "OVER (PARTITION BY game_id)"


def player_adjusted_plus_minus(
    box_scores: DataFrame,
    games: DataFrame,
    penalty: float = 10,
    tolerance: float = 0.005,
    max_steps: int = 1000,
) -> DataFrame:
    """Compute each player's game count and rating per season. `penalty` shrinks ratings toward zero.

    At convergence, refitting any single player would change their rating by at most `tolerance`
    points.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty, the ratings need not be unique")
    with Scratch(games.sparkSession) as scratch:
        shares = scratch.write(_compute_minute_shares(box_scores, games))
        player_totals = aggregate_by(
            shares,
            PLAYER_SEASON_KEYS,
            games="count(*)",
            diagonal=F.expr("sum(share * share)") + penalty,
            target="sum(share * margin)",
        )
        players = scratch.write(derive(player_totals, player=ROW_ID_EXPR))
        game_index = scratch.write(
            derive(shares.select("game_id").distinct(), game=ROW_ID_EXPR)
        )
        indexed_shares = shares.join(with_lookup_join_hint(players), PLAYER_SEASON_KEYS)
        indexed_shares = indexed_shares.join(
            with_lookup_join_hint(game_index), "game_id"
        )
        design = scratch.write(
            indexed_shares.select(SEASON_COLUMN, "player", "game", "share")
        )

        equations = players.select(SEASON_COLUMN, "player", "diagonal", "target")
        solver_options = {"tolerance": tolerance, "max_steps": max_steps}
        with _normal_matrix_operator(design, penalty) as multiply:
            solution = solve(
                equations, SEASON_COLUMN, "player", multiply, scratch, **solver_options
            )
        ratings = players.join(
            with_lookup_join_hint(solution.select("player", "solution")), "player"
        )
        return materialize(
            ratings.selectExpr(*PLAYER_SEASON_KEYS, "games", "solution AS rating")
        )


@contextmanager
def _normal_matrix_operator(
    design: DataFrame, penalty: float
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that multiplies a vector of player values by the normal equations matrix."""
    num_partitions = estimate_partition_count(design)
    design_by_key = {
        key: design.repartition(num_partitions, key).persist()
        for key in ("player", "game")
    }

    def weighted_sum(
        vector: DataFrame, join_key: str, group_keys: list[str]
    ) -> DataFrame:
        copartitioned = (
            vector.select(join_key, "value")
            .repartition(num_partitions, join_key)
            .hint("shuffle_hash")
        )
        return aggregate_by(
            design_by_key[join_key].join(copartitioned, join_key),
            group_keys,
            value="sum(share * value)",
        )

    def multiply(players: DataFrame) -> DataFrame:
        gram_product = weighted_sum(
            weighted_sum(players, "player", ["game"]), "game", [SEASON_COLUMN, "player"]
        )
        penalty_terms = players.select(
            SEASON_COLUMN, "player", penalty * F.col("value")
        )
        return gram_product.union(penalty_terms).withColumnRenamed("value", "product")

    try:
        # Populate the caches: Spark only knows a cached table's partitioning once it is materialized.
        for cached_design in design_by_key.values():
            cached_design.count()
        yield multiply
    finally:
        for cached_design in design_by_key.values():
            cached_design.unpersist()


def _compute_minute_shares(box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Return each player's `share` and the game `margin`, for games where both teams have minutes."""
    game_margins = games.filter("home_team <> visitor_team").selectExpr(
        "game_id",
        SEASON_COLUMN,
        "home_team",
        "visitor_team",
        "home_points - visitor_points AS margin",
    )
    appearances = box_scores.filter("did_play AND minutes_played > 0")
    player_games = appearances.join(broadcast_if_small(game_margins), "game_id")
    minutes = aggregate_by(
        player_games.filter("team IN (home_team, visitor_team)"),
        ["game_id", "margin", *PLAYER_SEASON_KEYS],
        at_home="double(max(IF(team = home_team, minutes_played, 0)))",
        away="double(max(IF(team = visitor_team, minutes_played, 0)))",
    )
    shares = derive(
        minutes,
        share=f"(at_home - away) / {GAME_MINUTES}",
        has_both_sides=f"max(at_home) {GAME_WINDOW} > 0 AND max(away) {GAME_WINDOW} > 0",
    )
    return shares.filter("has_both_sides").select(
        "game_id", "margin", *PLAYER_SEASON_KEYS, "share"
    )
