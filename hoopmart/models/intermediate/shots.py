"""Charted shots matched to games and unioned with free throws generated from box scores."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.keys import surrogate_key
from hoopmart.models.intermediate.free_throws import (
    FREE_THROW_KEY,
    PLAYER_GAME_KEY,
    free_throw_counts,
    explode_free_throws,
)
from hoopmart.models.staging.shots import SHOT_ATTRIBUTES, SHOT_DATES, with_game_date
from hoopmart.models.zones import FREE_THROW_ZONE
from hoopmart.operators.identifiers import with_ids
from hoopmart.operators.joins import lookup_join, unordered_pair_join
from hoopmart.operators.packing import transform_packed
from hoopmart.operators.projection import derive
from hoopmart.operators.sizing import with_lookup_join_hint, is_broadcastable

# The values of `shot_source`.
SHOT_CHART_SOURCE = "shot_chart"
FREE_THROW_SOURCE = "box_score_ft"

# Natural key of a shot chart (one player in one game), before `game_id` is resolved.
CHART_COLUMNS = ("player_id", "team", "opponent", "date_text")

# Shooter and game context columns of a matched shot.
MATCH_COLUMNS = """
    game_id player_id team opponent game_date season_start_year is_playoff game_had_overtime
    team_location game_result has_game_match
""".split()

ATTEMPT_COLUMNS = [
    *("shot_id", "shot_source", "ft_number"),
    *MATCH_COLUMNS,
    *SHOT_ATTRIBUTES,
    "is_free_throw",
]

# Internal column of the stored attempts: the shooter's player dimension key, or null.
SHOOTER_KEY_COLUMN = "_player_key"
# Whether the shooter is in the player dimension. Shuffling this flag is enough to derive the key.
IS_KNOWN_PLAYER_COLUMN = "_is_listed"

# Bit widths for packing typical attribute values during a shuffle, and attributes recomputed after it.
ATTRIBUTE_BIT_WIDTHS = {
    "quarter_number": 3,
    "seconds_remaining_in_quarter": 10,
    "shot_x_coordinate": 10,
    "shot_y_coordinate": 10,
    "distance_ft": 7,
    "team_score_at_shot": 8,
    "opponent_score_at_shot": 8,
    "is_overtime_shot": 2,
    "is_made": 2,
    "team_had_lead": 2,
}
DERIVED_ATTRIBUTES = """
    shot_point_value is_three_pointer shot_distance_zone points_generated score_margin_at_shot
    is_clutch_shot
""".split()

# Constant attributes of generated free throws. Clock, position and score are unknown.
FREE_THROW_ATTRIBUTES = {
    "shot_source": FREE_THROW_SOURCE,
    "shot_type": "free-throw",
    "quarter_number": 0,
    "shot_point_value": 1,
    "distance_ft": FREE_THROW_ZONE.max_distance_ft,
    "shot_distance_zone": FREE_THROW_ZONE.shot_distance_zone,
    "is_free_throw": True,
    "is_three_pointer": False,
    "is_overtime_shot": False,
    "is_clutch_shot": False,
}


def match_shots_to_games(shots: DataFrame, games: DataFrame) -> DataFrame:
    """Join each shot to every game with its date and team pair; unmatched shots are kept once."""
    return with_game_context(shots, games, "left").selectExpr("shot_id", *MATCH_COLUMNS)


def int_player_shots_enriched(
    shots: DataFrame, games: DataFrame, box_scores: DataFrame, reassigned: DataFrame
) -> DataFrame:
    """Return all attempts: the charted shots plus one generated row per free throw."""
    shots_df = with_game_context(shots, games, "left")
    charts_df = get_charts_with_games(shots, games, "inner")
    return union_free_throws(shots_df, charts_df, box_scores, reassigned).select(
        *ATTEMPT_COLUMNS
    )


def attempts_with_shooters(
    shots: DataFrame,
    games: DataFrame,
    box_scores: DataFrame,
    reassigned: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Return `int_player_shots_enriched` as stored, with the shooter key for the shot fact table.

    Shots are shuffled at most once, for the game join. The few charts whose shooter is missing
    from the player dimension are then joined on that same partitioning.
    """
    unknown_charts_df = with_game_date(
        _flag_known_shooters(shots, players).filter(f"{IS_KNOWN_PLAYER_COLUMN} IS NULL")
    )
    aliases = {
        name: f"_unlisted_{name}"
        for name in ("game_date", "team", "opponent", "player_id")
    }
    lookup_df = with_lookup_join_hint(
        unknown_charts_df.select(*aliases).distinct().withColumnsRenamed(aliases)
    )

    def join_fn(df: DataFrame) -> DataFrame:
        return with_game_context(df.drop("date_text"), games, "left").join(
            lookup_df, _null_safe_join_condition(aliases), "left"
        )

    shots_df = derive(
        _join_packed(shots, lookup_df, join_fn),
        **{IS_KNOWN_PLAYER_COLUMN: f"{aliases['player_id']} IS NULL"},
    )
    charts_df = get_charts_with_shooters(shots, games, players)
    attempts_df = union_free_throws(shots_df, charts_df, box_scores, reassigned)
    return attempts_df.select(*ATTEMPT_COLUMNS, shooter_key().alias(SHOOTER_KEY_COLUMN))


def get_charts_with_games(shots: DataFrame, games: DataFrame, how: str) -> DataFrame:
    """Join distinct charts to their games, giving about a tenth as many rows as `shots`."""
    return with_game_context(
        with_game_date(shots.select(*CHART_COLUMNS).distinct()), games, how
    )


def get_charts_with_shooters(
    shots: DataFrame, games: DataFrame, players: DataFrame
) -> DataFrame:
    """Inner join distinct charts to their games, with the flag that `shooter_key` requires."""
    return with_game_context(
        with_game_date(_flag_known_shooters(shots, players)), games, "inner"
    )


def shooter_key() -> Column:
    """Return the shooter's surrogate key, or null if they are not in the player dimension."""
    return F.when(F.col(IS_KNOWN_PLAYER_COLUMN), surrogate_key("player_id"))


def join_charts(shots: DataFrame, charts_df: DataFrame) -> DataFrame:
    """Join each shot to its chart rows. The join is null-safe, so null opponents match."""
    aliases = {name: f"_chart_{name}" for name in CHART_COLUMNS}
    lookup_df = with_lookup_join_hint(charts_df.withColumnsRenamed(aliases))

    def join_fn(df: DataFrame) -> DataFrame:
        return (
            df.drop(*SHOT_DATES)
            .join(lookup_df, _null_safe_join_condition(aliases))
            .drop(*aliases.values())
        )

    return _join_packed(shots, lookup_df, join_fn)


def union_free_throws(
    shots_df: DataFrame,
    charts_df: DataFrame,
    box_scores: DataFrame,
    reassigned: DataFrame,
) -> DataFrame:
    """Union charted shots with generated free throws, which inherit the columns of `charts_df`.

    Player-games without a chart get no free throws, so no game consists of free throws only.
    """
    exploded_df = explode_free_throws(
        charts_df.join(free_throw_counts(box_scores), PLAYER_GAME_KEY)
    )
    free_throws_df = derive(
        with_ids(exploded_df, FREE_THROW_KEY, reassigned, "shot_id"),
        points_generated="int(is_made)",
        **{name: F.lit(value) for name, value in FREE_THROW_ATTRIBUTES.items()},
    )
    field_goals_df = derive(
        shots_df, shot_source=F.lit(SHOT_CHART_SOURCE), is_free_throw=F.lit(False)
    )
    return field_goals_df.unionByName(free_throws_df, allowMissingColumns=True)


def join_on_matchup(shots: DataFrame, games: DataFrame, how: str) -> DataFrame:
    """Join shots to games on date and unordered team pair, since shot charts have no game ID."""
    return unordered_pair_join(
        shots,
        games,
        on={"game_date": "game_date"},
        pair=("team", "opponent"),
        event_pair=("home_team", "visitor_team"),
        how=how,
    )


def with_game_context(shots: DataFrame, games: DataFrame, how: str) -> DataFrame:
    """Add the game, home/away location and result to individual or aggregated shots."""
    team_columns = ["home_team", "visitor_team", "winning_team"]
    game_context_df = games.selectExpr(
        "game_id",
        "game_date",
        *team_columns,
        "is_playoff",
        "is_overtime AS game_had_overtime",
    )
    return derive(
        join_on_matchup(shots, game_context_df, how),
        has_game_match="game_id IS NOT NULL",
        team_location="IF(has_game_match, IF(team = home_team, 'HOME', 'AWAY'), NULL)",
        game_result="IF(team = winning_team, 'W', 'L')",
    )


def _flag_known_shooters(shots: DataFrame, players: DataFrame) -> DataFrame:
    """Return distinct charts with `IS_KNOWN_PLAYER_COLUMN`, joined while rows are still narrow."""
    known_players_df = players.selectExpr(
        "player_id", f"true AS {IS_KNOWN_PLAYER_COLUMN}"
    )
    return lookup_join(
        shots.select(*CHART_COLUMNS).distinct(), known_players_df, "player_id"
    )


def _join_packed(
    shots: DataFrame, lookup_df: DataFrame, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `join_fn`; if it shuffles, bit-pack the shots and recompute derived attributes after."""
    if is_broadcastable(lookup_df):
        return join_fn(shots)
    joined_df = transform_packed(
        shots.drop(*DERIVED_ATTRIBUTES), ATTRIBUTE_BIT_WIDTHS, join_fn
    )
    return derive(
        joined_df, **{name: SHOT_ATTRIBUTES[name] for name in DERIVED_ATTRIBUTES}
    )


def _null_safe_join_condition(aliases: Mapping[str, str]) -> Column:
    return F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
