"""Test the season outlook against an exhaustive enumeration of a small season's outcomes."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from hoopmart.learning.outlook import season_outlook
from tests.support.league import game, create_tables, team, values

TEAM_CODES = "ABCDEF"
# Winner first. One month each: in an earlier season, before the cutoff, and after the cutoff.
EARLIER_MATCHUPS = ["AB", "AC", "AD", "BD"]
MATCHUPS_BEFORE_CUTOFF = ["AB", "CB", "AF", "BF", "CF", "DF", "DA"]
MATCHUPS_AFTER_CUTOFF = ["BA", "CD", "DB", "EA", "EC", "DC", "FB", "BC"]


def chance(ratings: dict, team_code: str, opponent_code: str) -> float:
    return 1 / (1 + 10 ** ((ratings[opponent_code] - ratings[team_code]) / 400))


def compute_ratings_at_cutoff() -> dict[str, float]:
    ratings = defaultdict(lambda: 1500.0)
    for matchups in (EARLIER_MATCHUPS, MATCHUPS_BEFORE_CUTOFF):
        residuals = defaultdict(list)
        for winner, loser in matchups:
            residuals[winner].append(1 - chance(ratings, winner, loser))
            residuals[loser].append(-chance(ratings, loser, winner))
        for code, team_residuals in residuals.items():
            ratings[code] += 100 * sum(team_residuals) / len(team_residuals)
    return ratings


def test_probabilities_match_exhaustive_enumeration(spark):
    schedule = {
        "2023-05-01": EARLIER_MATCHUPS,
        "2024-01-31": MATCHUPS_BEFORE_CUTOFF,
        "2024-02-01": [*MATCHUPS_AFTER_CUTOFF, "AA"],
    }
    games = [
        game(day + pair, day, *pair)
        for day, pairs in schedule.items()
        for pair in pairs
    ]
    tables = create_tables(
        spark, games=games, team_maps=[team(code, code) for code in TEAM_CODES]
    )
    actual = values(season_outlook(tables["conformed_games"], places=2))

    ratings = compute_ratings_at_cutoff()
    game_counts = Counter("".join(MATCHUPS_BEFORE_CUTOFF + MATCHUPS_AFTER_CUTOFF))
    top_two_probs = Counter()
    expected_wins = Counter()
    for results in product(*((pair, pair[::-1]) for pair in MATCHUPS_AFTER_CUTOFF)):
        probability = math.prod(chance(ratings, *result) for result in results)
        wins = Counter(winner for winner, _ in (*MATCHUPS_BEFORE_CUTOFF, *results))
        expected_wins.update(
            {code: probability * win_count for code, win_count in wins.items()}
        )
        standings = sorted(TEAM_CODES, key=lambda code: -wins[code] / game_counts[code])
        top_two_probs.update(dict.fromkeys(standings[:2], probability))

    latest_season_rows = [row[1:] for row in actual if row[0] == 2023]
    assert [row[0] for row in latest_season_rows] == list(TEAM_CODES)
    for code, played, wins, remaining, projected_wins, estimate in latest_season_rows:
        assert (played, remaining) == (
            "".join(MATCHUPS_BEFORE_CUTOFF).count(code),
            "".join(MATCHUPS_AFTER_CUTOFF).count(code),
        )
        assert wins == sum(winner == code for winner, _ in MATCHUPS_BEFORE_CUTOFF)
        assert projected_wins == pytest.approx(expected_wins[code])
        exact = top_two_probs[code]
        assert estimate == pytest.approx(
            exact, abs=0.005 + 0.1 * math.sqrt(exact * (1 - exact))
        )

    # The earlier season starts after its cutoff, so no team has a rating yet.
    assert [row[2:6] for row in actual[:2]] == [(0, 0, 3, 1.5), (0, 0, 2, 1.0)]
    for season in (2022, 2023):
        assert sum(row[-1] for row in actual if row[0] == season) == pytest.approx(2)


def test_all_teams_qualify_when_fewer_teams_than_places(spark):
    games_df = create_tables(spark, games=[game("g", "2023-11-01")])["conformed_games"]
    expected = [(2023, "ANT", 1, 1, 0, 1.0, 1.0), (2023, "BEE", 1, 0, 0, 0.0, 1.0)]
    assert values(season_outlook(games_df)) == expected
