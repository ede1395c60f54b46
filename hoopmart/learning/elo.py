"""Monthly Elo ratings.

All games in a month use the ratings from the start of that month. Each month is therefore one
distributed step regardless of its game count, and the number of steps is the number of months.
"""

from functools import reduce

from pyspark.sql import DataFrame

from hoopmart.learning.schedule import aggregate_matchups
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import materialize
from hoopmart.operators.projection import derive, filter_by_params
from hoopmart.operators.sizing import broadcast_if_small

INITIAL_RATING = 1500
# A rating advantage of this many points gives 10:1 odds of winning.
ELO_SCALE = 400
# The monthly rating change is this factor times (wins - expected wins) / games.
MONTHLY_K_FACTOR = 100


def team_elo_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's results, expected wins and rating for every month in which it played."""
    games_with_month = derive(games, month_start="trunc(game_date, 'month')")
    matchups = materialize(
        aggregate_matchups(games_with_month, "month_start"), partition_by="month_start"
    )
    months = matchups.selectExpr("sort_array(collect_set(month_start))").first()[0]

    initial_ratings = matchups.selectExpr("team", f"{INITIAL_RATING}D AS rating_after")
    ratings = materialize(_update_monthly_ratings(initial_ratings, matchups.limit(0)))
    history = [ratings]
    for month in months:
        ratings = materialize(
            _update_monthly_ratings(
                ratings, filter_by_params(matchups, month_start=month)
            )
        )
        history.append(ratings)
    return reduce(DataFrame.union, history).filter("games > 0")


def _update_monthly_ratings(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Return one updated row per team. Teams that did not play keep their rating, with null games."""
    prior_ratings = ratings.selectExpr("team", "rating_after AS rating")
    lookup = broadcast_if_small(prior_ratings)
    rated_matchups = matchups.join(lookup.toDF("opponent", "other"), "opponent").join(
        lookup, "team"
    )
    rating_delta = f"{MONTHLY_K_FACTOR} * (sum(wins) - expected_wins) / sum(games)"
    return aggregate_by(
        rated_matchups.unionByName(prior_ratings, allowMissingColumns=True),
        ["team"],
        month_start="max(month_start)",
        games="sum(games)",
        wins="sum(wins)",
        expected_wins=f"sum(games / (1 + pow(10, (other - rating) / {ELO_SCALE})))",
        rating_before="max(rating)",
        rating_after=f"rating_before + coalesce({rating_delta}, 0)",
    )
