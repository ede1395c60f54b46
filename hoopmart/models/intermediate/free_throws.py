"""Free throws derived from box score counts, and the ledgers that keep their ids unique."""

from pyspark.sql import DataFrame

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.generation import explode_counts
from hoopmart.operators.identifiers import (
    find_collision_candidates,
    resolve_hash_collisions,
)
from hoopmart.operators.projection import derive

PLAYER_GAME_KEY = ["game_id", "player_id"]
FREE_THROW_KEY = [*PLAYER_GAME_KEY, "is_made", "ft_number"]


def free_throw_counts(box_scores: DataFrame) -> DataFrame:
    """Return `made` and `missed` counts for each player who played and attempted a free throw."""
    return box_scores.filter("did_play AND free_throws_attempted > 0").selectExpr(
        *PLAYER_GAME_KEY,
        "greatest(free_throws_made, 0) AS made",
        "greatest(free_throws_attempted - free_throws_made, 0) AS missed",
    )


def explode_free_throws(counts_df: DataFrame) -> DataFrame:
    """Explode `made` and `missed` into rows with `is_made` and a 1-based `ft_number` per outcome."""
    outcomes_df = counts_df.selectExpr(
        "*", "stack(2, true, made, false, missed) AS (is_made, throws)"
    )
    return explode_counts(outcomes_df, "throws", "ft_number")


def issued_free_throws(box_scores: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """High-water marks of free throws assigned an id per player-game, before and after this build.

    Counts never decrease, because fact tables retain free throws that a later correction removes.
    """
    counts_df = derive(
        free_throw_counts(box_scores), made_before="0L", missed_before="0L"
    )
    if earlier is not None:
        counts_df = counts_df.unionByName(
            derive(earlier, made_before="made", missed_before="missed")
        )
    max_aggregates = {
        name: f"max({name})"
        for name in counts_df.columns
        if name not in PLAYER_GAME_KEY
    }
    return aggregate_by(counts_df, PLAYER_GAME_KEY, **max_aggregates)


def reassigned_free_throws(issued: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Free throws whose hashed id collides with another, each with a unique replacement id."""
    return resolve_hash_collisions(_free_throw_keys(issued), FREE_THROW_KEY, earlier)


def reassigned_after_screening(
    issued: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Build `reassigned_free_throws`, eagerly prefiltering on hashes alone in the initial build."""
    keys_df = _free_throw_keys(issued)
    if earlier is None:
        keys_df = find_collision_candidates(keys_df, FREE_THROW_KEY)
    return resolve_hash_collisions(keys_df, FREE_THROW_KEY, earlier)


def _free_throw_keys(issued: DataFrame) -> DataFrame:
    is_new_expr = "ft_number > IF(is_made, made_before, missed_before) AS is_new"
    return explode_free_throws(issued).selectExpr(*FREE_THROW_KEY, is_new_expr)
