"""Mid-season projections of expected wins and the probability of a top finish.

A Monte Carlo simulation decides each remaining game using the Elo ratings as of the cutoff date.
The random draw is a deterministic hash of the game id and the trial, so both teams get the same
outcome even when different tasks count their wins, and reruns or executor loss do not affect it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.analytics.common import SEASON_COLUMN
from hoopmart.functions.dates import SEASON_START_MONTH
from hoopmart.learning.elo import INITIAL_RATING, ELO_SCALE, team_elo_ratings
from hoopmart.models.intermediate.games import unpivot_game_teams
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.lineage import materialize
from hoopmart.operators.projection import derive
from hoopmart.operators.ranking import descending_by, top_k

TEAM_SEASON_KEYS = [SEASON_COLUMN, "team"]
# A team's games are shuffled once per batch of trials, and each batch can run in a different task.
TRIALS_PER_BATCH = 128


def season_outlook(
    games: DataFrame, cut_month: int = 2, places: int = 8, batches: int = 32
) -> DataFrame:
    """Return each team's record before the start of `cut_month` and its end-of-season projection.

    Teams are ranked by win rate, with ties broken by team code. `top_eight_probability` is the
    fraction of trials in which a team finishes in the top `places`. With the default of 4,096
    trials, its standard error is at most 0.008.
    """
    if not 1 <= cut_month <= 12 or min(places, batches) < 1:
        raise ValueError(
            "The month must be from 1 to 12, and the places and batches positive"
        )
    cutoff_date = f"make_date({SEASON_COLUMN} + {int(cut_month < SEASON_START_MONTH)}, {cut_month}, 1)"
    valid_games = materialize(
        games.filter("home_team <> visitor_team").drop("is_overtime")
    )
    team_games = derive(
        unpivot_game_teams(valid_games), is_left=f"game_date >= {cutoff_date}"
    )
    team_records = aggregate_by(
        team_games,
        TEAM_SEASON_KEYS,
        games_played="count_if(NOT is_left)",
        wins="count_if(NOT is_left AND points_for > points_against)",
        games_left="count_if(is_left)",
    )
    teams = materialize(
        _with_rating_as_of(team_records, team_elo_ratings(valid_games), cutoff_date)
    )
    remaining_games = materialize(
        _with_win_probabilities(team_games.filter("is_left"), teams)
    )

    win_probability_sum = "sum(IF(is_home, home_chance, 1 - home_chance))"
    remaining_wins = aggregate_by(
        remaining_games, TEAM_SEASON_KEYS, wins_to_come=win_probability_sum
    )
    top_finishes = _simulate_top_finishes(
        _filter_contenders(teams, places), remaining_games, places, batches
    )
    outlook = teams.join(remaining_wins, TEAM_SEASON_KEYS, "left").join(
        top_finishes, TEAM_SEASON_KEYS, "left"
    )
    return outlook.selectExpr(
        *team_records.columns,
        "wins + coalesce(wins_to_come, 0) AS expected_wins",
        f"coalesce(finishes, 0) / {batches * TRIALS_PER_BATCH} AS top_eight_probability",
    )


def _with_rating_as_of(
    team_records: DataFrame, monthly_ratings: DataFrame, cutoff_date: str
) -> DataFrame:
    """Add each team's latest rating before the cutoff. Join fan-out is seasons x months per team."""
    joined = team_records.join(
        monthly_ratings.select("team", "month_start", "rating_after"), "team", "left"
    )
    latest_rating = (
        f"max_by(rating_after, month_start) FILTER (WHERE month_start < {cutoff_date})"
    )
    return aggregate_by(
        joined,
        team_records.columns,
        rating=f"coalesce({latest_rating}, {INITIAL_RATING})",
    )


def _with_win_probabilities(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    for side in ("home", "visitor"):
        ratings = teams.selectExpr(*TEAM_SEASON_KEYS, f"rating AS {side}_rating")
        team_games = lookup_join(
            team_games, ratings, {SEASON_COLUMN: SEASON_COLUMN, f"{side}_team": "team"}
        )
    return team_games.selectExpr(
        *TEAM_SEASON_KEYS,
        "xxhash64(game_id) AS seed",
        "team_location = 'HOME' AS is_home",
        f"1 / (1 + pow(10, (visitor_rating - home_rating) / {ELO_SCALE})) AS home_chance",
    )


def _filter_contenders(teams: DataFrame, places: int) -> DataFrame:
    """Drop teams that cannot reach the top `places` even by winning every remaining game."""
    win_rate_bounds = derive(
        teams,
        games="games_played + games_left",
        worst="wins / games",
        best="(wins + games_left) / games",
    )
    worst_case_leaders = top_k(
        win_rate_bounds, [SEASON_COLUMN], descending_by("worst", "team"), places
    )
    # Safe to broadcast: one row per season.
    thresholds = F.broadcast(
        aggregate_by(worst_case_leaders, [SEASON_COLUMN], bar="min(worst)")
    )
    return (
        win_rate_bounds.join(thresholds, SEASON_COLUMN)
        .filter("best >= bar")
        .select(*TEAM_SEASON_KEYS, "wins", "games")
    )


def _simulate_top_finishes(
    teams: DataFrame, remaining_games: DataFrame, places: int, batches: int
) -> DataFrame:
    """Count the trials in which each team finishes in the top `places`.

    Trials are exploded only after the repartition, then aggregated and reduced to the top `places`
    before the next shuffle, so rows are never shuffled at the game-and-trial grain.
    """
    batched = derive(
        teams.join(remaining_games, TEAM_SEASON_KEYS, "left"),
        batch=f"explode(sequence(0, {batches - 1}))",
    )
    # Set the partition count explicitly, as AQE would size partitions from the pre-explode rows.
    num_partitions = int(teams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trials = derive(
        batched.repartition(num_partitions, *TEAM_SEASON_KEYS, "batch"),
        trial=f"explode(sequence(1, {TRIALS_PER_BATCH}))",
    )
    uniform_draw = f"shiftrightunsigned(xxhash64(seed, batch, trial), 11) / {2**53}"
    win_rates = aggregate_by(
        trials,
        [*TEAM_SEASON_KEYS, "batch", "trial"],
        share=f"(max(wins) + count_if(({uniform_draw} < home_chance) = is_home)) / max(games)",
    )
    leaders = top_k(
        win_rates,
        [SEASON_COLUMN, "batch", "trial"],
        descending_by("share", "team"),
        places,
    )
    return aggregate_by(leaders, TEAM_SEASON_KEYS, finishes="count(*)")
