"""The six facts of the star schema.

A dimension key is a hash of the natural key, so a fact computes it in place wherever the member is
certain to exist. Only keys that can miss (arenas, shooters, line-score teams, a player's season)
cost a join, and a miss gives a null key without dropping the row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.dates import date_key
from hoopmart.functions.keys import null_safe_key, surrogate_key
from hoopmart.functions.numeric import safe_divide
from hoopmart.models.intermediate.free_throws import PLAYER_GAME_KEY, free_throw_counts
from hoopmart.models.intermediate.games import competitiveness_tier
from hoopmart.models.intermediate.performance import (
    ARCHETYPE_COLUMNS,
    int_player_performance,
)
from hoopmart.models.intermediate.shots import (
    CHART_COLUMNS,
    IS_KNOWN_PLAYER_COLUMN,
    MATCH_COLUMNS,
    SHOOTER_KEY_COLUMN,
    get_charts_with_shooters,
    shooter_key,
    join_charts,
    union_free_throws,
    with_game_context,
)
from hoopmart.models.staging.games import PERIOD_COLUMNS
from hoopmart.models.staging.shots import SHOT_ATTRIBUTES, with_game_date
from hoopmart.models.zones import AT_RIM, MID_RANGE, classify_shot_profile
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.joins import opponent_self_join, lookup_join
from hoopmart.operators.projection import derive, passthrough
from hoopmart.operators.sizing import with_lookup_join_hint, broadcast_if_small

# An internal column of the stored player-games: their game's keys in the arena dimension, joined by
# commas. An arena that the dimension lacks has an empty key.
ARENA_KEYS_COLUMN = "_arena_keys"

GAME_RESULT_COLUMNS = """
    game_key date_key season_key arena_key home_team_key visitor_team_key winning_team_key game_id
    home_points visitor_points point_differential total_points is_playoff is_overtime
    is_home_team_winner home_net_rating visitor_net_rating matchup_pace game_competitiveness_tier
    game_date
""".split()

TEAM_GAME_COLUMNS = """
    team_game_key team_key date_key season_key arena_key opponent_key game_id is_home_team points
    offensive_rating defensive_rating net_rating pace effective_fg_pct turnover_rate
    offensive_tier defensive_tier game_date
""".split()

PLAYER_GAME_COLUMNS = """
    player_game_key player_key team_key date_key season_key arena_key archetype_key game_id
    minutes_played points assists total_rebounds steals blocks turnovers plus_minus net_rating
    box_plus_minus field_goals_made field_goals_attempted three_pointers_made
    three_pointers_attempted true_shooting_pct effective_fg_pct usage_pct offensive_rating
    defensive_rating game_date
""".split()

QUARTER_COLUMNS = """
    quarter_scoring_key date_key season_key team_key opponent_key game_id period points_scored
    opponent_points_scored period_point_differential game_date
""".split()

SHOOTER_KEYS = (
    "player_key",
    "team_key",
    "opponent_key",
    "date_key",
    "season_key",
    "game_id",
)
SHOOTER_OUTCOME_COLUMNS = ("is_playoff", "team_location", "game_result")

SHOOTING_MEASURES = """
    total_points total_shot_attempts total_shots_made fg_attempts fg_makes fg_pct fg_points
    ft_attempts ft_makes ft_pct ft_points true_shooting_pct
    two_point_attempts two_point_makes two_point_fg_pct
    three_point_attempts three_point_makes three_point_fg_pct
    at_rim_attempts at_rim_makes at_rim_fg_pct clutch_fg_attempts clutch_fg_makes clutch_fg_pct
    three_point_rate at_rim_rate mid_range_rate avg_fg_distance_ft shot_profile_type
""".split()

# Kinds of charted shot, by column prefix: which shots, and the name of their accuracy column.
SHOT_CATEGORIES = {
    "fg": ("true", "fg_pct"),
    "two_point": ("NOT is_three_pointer", "two_point_fg_pct"),
    "three_point": ("is_three_pointer", "three_point_fg_pct"),
    "at_rim": (AT_RIM, "at_rim_fg_pct"),
    "clutch_fg": ("is_clutch_shot", "clutch_fg_pct"),
}


def fct_game_results(games: DataFrame, arenas: DataFrame) -> DataFrame:
    """One row per game: scores, flags, net ratings, pace and competitiveness."""
    keyed = derive(
        _with_arena_key(games, arenas),
        game_key=surrogate_key("game_id"),
        **_time_keys(),
        home_team_key=surrogate_key("home_team"),
        visitor_team_key=surrogate_key("visitor_team"),
        winning_team_key=surrogate_key("winning_team"),
        is_home_team_winner="home_points > visitor_points",
        game_competitiveness_tier=competitiveness_tier(),
    )
    return keyed.selectExpr(*GAME_RESULT_COLUMNS)


def fct_team_game_stats(
    team_games: DataFrame, games: DataFrame, arenas: DataFrame
) -> DataFrame:
    """One row per team-game: points, ratings, pace and tiers."""
    venues = _with_arena_key(games, arenas).select("game_id", "arena_key", "home_team")
    keyed = derive(
        team_games.join(broadcast_if_small(venues), "game_id", "left"),
        team_game_key=surrogate_key("game_id", "team"),
        team_key=surrogate_key("team"),
        opponent_key=surrogate_key("opponent_team"),
        **_time_keys(),
        is_home_team="team = home_team",
    )
    return keyed.selectExpr(*TEAM_GAME_COLUMNS)


def fct_player_game_stats(
    player_games: DataFrame, games: DataFrame, arenas: DataFrame, seasons: DataFrame
) -> DataFrame:
    """One row per player-game. The archetype key is null if any of its nine parts is."""
    venues = with_lookup_join_hint(
        _with_arena_key(games, arenas).select("game_id", "arena_key")
    )
    return _build_player_game_fact(
        player_games.join(venues, "game_id", "left"), seasons
    )


def player_games_with_arenas(
    games: DataFrame, arenas: DataFrame, *sources: DataFrame
) -> DataFrame:
    """`int_player_performance` as it is stored: with its game's arena keys, for the fact.

    They are added while the rows still lie by game. A repeated game lists one key for each copy.
    """
    keys = {
        ARENA_KEYS_COLUMN: "array_join(array_sort(collect_list(coalesce(arena_key, ''))), ',')"
    }
    venues = aggregate_by(_with_arena_key(games, arenas), ["game_id"], **keys)
    # Left as they were grouped, the venues could make the player-games move to them instead.
    lookup = with_lookup_join_hint(venues.hint("rebalance"))
    return int_player_performance(*sources).join(lookup, "game_id", "left")


def player_game_stats_from_keys(
    player_games: DataFrame, seasons: DataFrame
) -> DataFrame:
    """`fct_player_game_stats` from player-games that hold their arena keys, without a shuffle."""
    listed = player_games.selectExpr(
        "*", f"explode_outer(split({ARENA_KEYS_COLUMN}, ',')) AS arena_key"
    )
    return _build_player_game_fact(
        derive(listed, arena_key="nullif(arena_key, '')"), seasons
    )


def fct_quarter_scoring(
    line_scores: DataFrame, games: DataFrame, teams: DataFrame
) -> DataFrame:
    """Seven rows per team-game, played or not: each period's points beside the opponent's.

    Sides are paired and keyed while a line score is still one row, and unpivoted last.
    """
    scores = line_scores.select("game_id", "team", *PERIOD_COLUMNS.values())
    keyed = lookup_join(
        scores, teams.select("team_abbr", "team_key"), {"team": "team_abbr"}
    )
    paired = opponent_self_join(
        keyed,
        event="game_id",
        side="team",
        values=["team_key", *PERIOD_COLUMNS.values()],
        prefix="opponent_",
    )
    dates = broadcast_if_small(
        games.select("game_id", "game_date", "season_start_year")
    )
    dated = derive(
        paired.join(dates, "game_id"), opponent_key="opponent_team_key", **_time_keys()
    )
    cells = ", ".join(
        f"'{name}', {own}, opponent_{own}" for name, own in PERIOD_COLUMNS.items()
    )
    periods = dated.selectExpr(
        "*",
        f"stack({len(PERIOD_COLUMNS)}, {cells}) AS (period, points_scored, opponent_points_scored)",
    )
    return derive(
        periods,
        quarter_scoring_key=null_safe_key("game_id", "team_key", "period"),
        period_point_differential="points_scored - opponent_points_scored",
    ).selectExpr(*QUARTER_COLUMNS)


def fct_player_shots(attempts: DataFrame) -> DataFrame:
    """One row per field-goal attempt or free throw of a known game.

    The stored attempts already hold their shooters' keys, so this is a mere projection.
    """
    matched = attempts.filter("has_game_match")
    return _build_shot_fact(
        derive(matched, player_key=SHOOTER_KEY_COLUMN, **_matchup_keys())
    )


def player_shots_from_staging(
    shots: DataFrame,
    games: DataFrame,
    box_scores: DataFrame,
    reassigned: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """`fct_player_shots` without the table of all attempts in between.

    Dates, games and shooters are resolved once per chart, so the shots themselves move only once.
    The keys are long, and so are computed after the last shuffle.
    """
    charts = get_charts_with_shooters(shots, games, players)
    attempts = union_free_throws(
        join_charts(shots, charts), charts, box_scores, reassigned
    )
    return _build_shot_fact(
        derive(attempts, player_key=shooter_key(), **_matchup_keys())
    )


def fct_player_game_shooting(attempts: DataFrame, players: DataFrame) -> DataFrame:
    """One row per player, game and team: attempts and makes by kind, shot mix and profile.

    A kind of shot that the player did not try has 0 attempts and 0 accuracy, but null makes.
    """
    return _build_shooting_fact(
        _with_player_key(_aggregate_attempts(attempts), players)
    )


def player_game_shooting_from_keys(attempts: DataFrame) -> DataFrame:
    """`fct_player_game_shooting` from attempts that hold their shooters' keys, without a join."""
    totals = _aggregate_attempts(
        attempts,
        **{IS_KNOWN_PLAYER_COLUMN: f"bool_or({SHOOTER_KEY_COLUMN} IS NOT NULL)"},
    )
    return _build_shooting_fact(derive(totals, player_key=shooter_key()))


def player_game_shooting_from_staging(
    shots: DataFrame, games: DataFrame, box_scores: DataFrame, players: DataFrame
) -> DataFrame:
    """`fct_player_game_shooting` without the table of all attempts in between.

    Shots are summed per chart before dates are parsed and games matched, which leaves a tenth of
    the rows for those steps, and free throws join as counts.
    """
    charts = with_game_context(
        with_game_date(
            aggregate_by(shots, CHART_COLUMNS, **_additive_shot_aggregates())
        ),
        games,
        "inner",
    )
    throws = aggregate_by(
        free_throw_counts(box_scores),
        PLAYER_GAME_KEY,
        made="sum(made)",
        missed="sum(missed)",
    )
    totals = aggregate_by(
        charts.join(throws, PLAYER_GAME_KEY, "left"),
        MATCH_COLUMNS,
        **{name: f"sum({name})" for name in _additive_shot_aggregates()},
        ft_attempts="coalesce(sum(made + missed), 0)",
        ft_makes="sum(made)",
    )
    return _build_shooting_fact(_with_player_key(totals, players))


def _build_player_game_fact(located: DataFrame, seasons: DataFrame) -> DataFrame:
    # One row per season, so the calendar bounds this broadcast.
    season_keys = F.broadcast(seasons.select("season_start_year", "season_key"))
    keyed = derive(
        located.join(season_keys, "season_start_year", "left"),
        player_game_key=surrogate_key("game_id", "player_id"),
        player_key=surrogate_key("player_id"),
        team_key=surrogate_key("team"),
        date_key=date_key("game_date"),
        archetype_key=surrogate_key(*ARCHETYPE_COLUMNS),
    )
    return keyed.selectExpr(*PLAYER_GAME_COLUMNS)


def _aggregate_attempts(attempts: DataFrame, **more: str) -> DataFrame:
    return aggregate_by(
        attempts.filter("has_game_match"),
        MATCH_COLUMNS,
        **{
            name: f"{total} FILTER (WHERE NOT is_free_throw)"
            for name, total in _additive_shot_aggregates().items()
        },
        ft_attempts="count_if(is_free_throw)",
        ft_makes="sum(int(is_made)) FILTER (WHERE is_free_throw)",
        **more,
    )


def _build_shot_fact(keyed_attempts: DataFrame) -> DataFrame:
    return derive(
        keyed_attempts, shot_key=surrogate_key("shot_id", "shot_source")
    ).selectExpr(
        "shot_key",
        *SHOOTER_KEYS,
        "shot_id",
        "shot_source",
        "ft_number",
        *SHOOTER_OUTCOME_COLUMNS,
        *SHOT_ATTRIBUTES,
        "is_free_throw",
        "int(is_made) AS shot_made_flag",
        "int(NOT is_made) AS shot_missed_flag",
        "game_date",
    )


def _build_shooting_fact(totals: DataFrame) -> DataFrame:
    described = derive(
        totals,
        **_matchup_keys(),
        player_game_shooting_key=surrogate_key("game_id", "player_id"),
        total_points="fg_points + coalesce(ft_makes, 0)",
        total_shot_attempts="fg_attempts + ft_attempts",
        total_shots_made="fg_makes + coalesce(ft_makes, 0)",
        ft_points="ft_makes",
        ft_pct=safe_divide("ft_makes", "ft_attempts"),
        **{
            accuracy: safe_divide(f"{prefix}_makes", f"{prefix}_attempts")
            for prefix, (_, accuracy) in SHOT_CATEGORIES.items()
        },
        true_shooting_pct=safe_divide(
            "total_points", "2 * fg_attempts + 0.88D * ft_attempts"
        ),
        three_point_rate=safe_divide("three_point_attempts", "fg_attempts"),
        at_rim_rate=safe_divide("at_rim_attempts", "fg_attempts"),
        mid_range_rate=safe_divide("mid_range_attempts", "fg_attempts"),
        avg_fg_distance_ft=safe_divide("total_distance_ft", "fg_attempts"),
        shot_profile_type=classify_shot_profile(
            "three_point_rate", "at_rim_rate", "mid_range_rate"
        ),
    )
    return described.selectExpr(
        "player_game_shooting_key",
        *SHOOTER_KEYS,
        *SHOOTER_OUTCOME_COLUMNS,
        *SHOOTING_MEASURES,
        "game_date",
    )


def _additive_shot_aggregates() -> dict[str, str]:
    """Aggregates of charted shots that can be added up further."""
    sums = {
        "fg_points": "sum(points_generated)",
        "total_distance_ft": "sum(distance_ft)",
        "mid_range_attempts": f"count_if({MID_RANGE})",
    }
    for prefix, (kind, _) in SHOT_CATEGORIES.items():
        sums[f"{prefix}_attempts"] = f"count_if({kind})"
        sums[f"{prefix}_makes"] = f"sum(IF({kind}, int(is_made), NULL))"
    return sums


def _time_keys() -> dict[str, Column]:
    return {
        "date_key": date_key("game_date"),
        "season_key": surrogate_key("season_start_year"),
    }


def _with_arena_key(games: DataFrame, arenas: DataFrame) -> DataFrame:
    keys = arenas.select("arena_key", "arena_name", "arena_city")
    return lookup_join(games, keys, {"arena": "arena_name", "arena_city": "arena_city"})


def _with_player_key(shots: DataFrame, players: DataFrame) -> DataFrame:
    return lookup_join(shots, players.select("player_id", "player_key"), "player_id")


def _matchup_keys() -> dict[str, Column]:
    sides = {
        "team_key": surrogate_key("team"),
        "opponent_key": surrogate_key("opponent"),
    }
    return sides | _time_keys()
