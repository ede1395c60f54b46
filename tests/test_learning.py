"""Test ratings and fitted models against reference implementations and holdout baselines."""

import random
from collections import defaultdict

import numpy as np
import pytest

from hoopmart import sql_specs
from hoopmart.learning import queries
from hoopmart.learning.adjusted_ratings import schedule_adjusted_ratings
from hoopmart.learning.elo import team_elo_ratings
from hoopmart.learning.factor_weights import WEIGHTED_FACTORS
from hoopmart.learning.game_winner import game_winner_model
from hoopmart.learning.plus_minus import player_adjusted_plus_minus
from hoopmart.learning.shot_clusters import RATE_COLUMNS
from hoopmart.learning.shot_quality import shot_make_model
from hoopmart.models.zones import classify_shot_profile
from tests.support.compare import connect_duckdb
from tests.support.league import box_score, game, shot, create_tables, team, values

SEASON_COLUMN = "season_start_year"
TEAM_CODES = ("A", "B", "C", "D", "X", "Y")


def generate_games() -> list[dict]:
    """Generate two seasons for two disconnected team groups, plus games that must be excluded."""
    rng = random.Random(5)
    games = [
        game("self", home="A", visitor="A"),
        game("tied", home="A", visitor="B", score=(1, 1)),
    ]
    for n in range(70):
        home, visitor = rng.sample(TEAM_CODES[:4] if n % 9 else TEAM_CODES[4:], 2)
        month = rng.choice(["2022-11", "2023-02", "2023-09", "2023-10", "2024-03"])
        score = (2 * rng.randrange(40, 60), 2 * rng.randrange(40, 60) + 1)
        games.append(
            game(str(n), f"{month}-{rng.randrange(10, 15)}", home, visitor, score)
        )
    return games


def build_conformed_games(spark, games: list[dict]):
    team_maps = [team(code, code) for code in TEAM_CODES]
    return create_tables(spark, games=games, team_maps=team_maps)["conformed_games"]


def to_team_game_rows(games_df) -> list[tuple]:
    """(game, team, opponent, margin) for both sides of every game between two different teams."""
    team_games = []
    for row in games_df.where("home_team <> visitor_team").collect():
        margin = row.home_points - row.visitor_points
        team_games.append((row, row.home_team, row.visitor_team, margin))
        team_games.append((row, row.visitor_team, row.home_team, -margin))
    return team_games


def log_loss(outcomes, probabilities) -> float:
    return -np.log(np.where(outcomes, probabilities, 1 - probabilities)).mean()


def test_adjusted_ratings_match_direct_solution(spark):
    games_df = build_conformed_games(spark, generate_games())
    ratings = schedule_adjusted_ratings(games_df, tolerance=1e-9).collect()
    index = {(row[SEASON_COLUMN], row.team): n for n, row in enumerate(ratings)}
    matchups = np.zeros((len(index), len(index)))
    margins = np.zeros(len(index))
    for row, code, opponent, margin in to_team_game_rows(games_df):
        matchups[
            index[row[SEASON_COLUMN], code], index[row[SEASON_COLUMN], opponent]
        ] += 1
        margins[index[row[SEASON_COLUMN], code]] += margin

    games_played = matchups.sum(axis=1)
    solution = np.linalg.solve(np.diag(games_played + 1) - matchups, margins)
    expected = np.c_[
        games_played, margins, solution, matchups @ solution / games_played
    ]
    assert np.array([row[2:] for row in ratings]) == pytest.approx(expected, abs=1e-6)


def test_adjusted_ratings_raise_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not within"):
        schedule_adjusted_ratings(
            build_conformed_games(spark, generate_games()), max_steps=1
        )


def test_plus_minus_matches_closed_form_ridge_regression(spark):
    rng = random.Random(8)
    games_df = build_conformed_games(spark, generate_games())
    rows = [box_score("self", "ann", "A")]
    shares = defaultdict(dict)
    margins = {}
    for row, code, _, _ in to_team_game_rows(games_df):
        sign = 1 if code == row.home_team else -1
        for player in rng.sample(["ann", "bob", "cy", "di", "ed", "flo"], 3):
            minutes, key = rng.randint(2, 48), (row[SEASON_COLUMN], player)
            if row.game_id != "0" or sign == 1:
                rows += [
                    box_score(row.game_id, player, code, str(m)) for m in (minutes, 1)
                ]
            if row.game_id != "0":
                shares[row.game_id][key] = (
                    shares[row.game_id].get(key, 0) + sign * minutes / 48
                )
                margins[row.game_id] = row.home_points - row.visitor_points
        rows += [
            box_score(row.game_id, "idle", code, "0"),
            box_score(row.game_id, "lost", "ZZZ"),
        ]
        rows.append(box_score(row.game_id, "hurt", code, status="Injured"))

    box_scores_df = create_tables(spark, player_game_basic_stats=rows)[
        "stg_player_game_basic_stats"
    ]
    actual = values(player_adjusted_plus_minus(box_scores_df, games_df, tolerance=1e-8))
    players = sorted({key for game_shares in shares.values() for key in game_shares})
    design = np.array(
        [[shares[game_id].get(key, 0) for key in players] for game_id in margins]
    )
    normal_matrix = design.T @ design + 10 * np.eye(len(players))
    ratings = np.linalg.solve(normal_matrix, design.T @ list(margins.values()))
    games_played = [
        sum(key in game_shares for game_shares in shares.values()) for key in players
    ]
    assert [row[:3] for row in actual] == [
        (*key, n) for key, n in zip(players, games_played)
    ]
    assert [row[3] for row in actual] == pytest.approx(ratings, abs=1e-6)


@pytest.mark.parametrize(
    "played",
    ["true", "pmod(hash(home_team, visitor_team, month(game_date)), 12) = 0", "false"],
    ids=["all games", "idle months", "no games"],
)
def test_elo_matches_sequential_monthly_updates(spark, played):
    games_df = build_conformed_games(spark, generate_games()).where(played)
    results_by_month = defaultdict(lambda: defaultdict(list))
    for row, code, opponent, margin in to_team_game_rows(games_df):
        results_by_month[row.game_date.replace(day=1)][code].append(
            (opponent, margin > 0)
        )

    ratings = dict.fromkeys(TEAM_CODES, 1500.0)
    expected = {}
    for month in sorted(results_by_month):
        prior = dict(ratings)
        for code, results in results_by_month[month].items():
            wins = sum(won for _, won in results)
            expected_wins = sum(
                1 / (1 + 10 ** ((prior[opp] - prior[code]) / 400)) for opp, _ in results
            )
            ratings[code] += 100 * (wins - expected_wins) / len(results)
            metrics = [len(results), wins, expected_wins, prior[code], ratings[code]]
            expected[code, month] = pytest.approx(metrics, rel=1e-12)
    actual = team_elo_ratings(games_df).collect()
    assert len(actual) == len(expected)
    assert {(code, month): metrics for code, month, *metrics in actual} == expected


def test_factor_weights_match_numpy_lstsq(spark, warehouse, dirty_sql):
    factors = list(WEIGHTED_FACTORS.values())
    box_scores = dirty_sql(sql_specs.get_spec_sql("stg_team_game_basic_stats")).df()
    team_factors = box_scores.groupby(["game_id", "team"])[factors].mean()
    expected = []
    for season, games in (
        dirty_sql(sql_specs.get_spec_sql("conformed_games")).df().groupby(SEASON_COLUMN)
    ):
        home, visitor = (
            team_factors.reindex(zip(games.game_id, games[team_column])).to_numpy()
            for team_column in ("home_team", "visitor_team")
        )
        is_complete = ~np.isnan(home + visitor).any(axis=1)
        x = np.c_[np.ones(len(games)), home - visitor][is_complete]
        y = (games.home_points - games.visitor_points).to_numpy(float)[is_complete]
        weights, [residual], *_ = np.linalg.lstsq(x, y)
        if len(y) >= 20:
            r_squared = 1 - residual / y.var() / len(y)
            expected.append(pytest.approx((season, len(y), *weights, r_squared)))
    assert (
        expected and values(queries.four_factor_weights(spark, warehouse)) == expected
    )


def test_clusters_converge_with_lower_inertia_than_fixed_profiles(spark, warehouse):
    clustered_df = queries.shot_profile_clusters(spark, warehouse)
    pdf = clustered_df.selectExpr(
        "*", f"{classify_shot_profile(*RATE_COLUMNS)} AS profile"
    ).toPandas()
    rates = list(RATE_COLUMNS)
    centroid_columns = ["centre_three", "centre_rim", "centre_mid"]
    centroids = pdf.groupby("cluster")[centroid_columns].first()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert pdf.attempts.min() >= 50 and pdf[SEASON_COLUMN].notna().all()
    means = pdf.groupby("cluster")[rates].mean()
    assert np.abs(means.to_numpy() - centroids.to_numpy()).max() < 0.01

    sq_distances = ((pdf[rates].to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == pdf.cluster).all()
    profile_sq_errors = (
        pdf[rates] - pdf.groupby("profile")[rates].transform("mean")
    ) ** 2
    assert sq_distances.min(axis=1).sum() < profile_sq_errors.to_numpy().sum()


def test_winner_model_beats_home_win_rate_on_holdout_season(spark, samples):
    data_dir = str(samples / "sf0.1")
    games = connect_duckdb(data_dir).sql(sql_specs.get_spec_sql("conformed_games")).df()
    is_latest = games[SEASON_COLUMN] == games[SEASON_COLUMN].max()
    scored = queries.game_winner_model(spark, data_dir).toPandas()
    assert sorted(scored.game_id) == sorted(games.game_id[is_latest])
    baseline = log_loss(
        scored.is_home_team_winner, games.is_home_team_winner[~is_latest].mean()
    )
    assert (
        log_loss(scored.is_home_team_winner, scored.home_win_probability)
        < 0.97 * baseline
    )


def test_game_result_only_affects_later_predictions(spark):
    games = generate_games()
    variants = [
        game("upset", "2023-10-12", "A", "B", score) for score in [(150, 50), (50, 150)]
    ]
    win_df, loss_df = (
        game_winner_model(build_conformed_games(spark, [*games, result]))
        for result in variants
    )
    joined_df = win_df.join(
        loss_df.selectExpr("game_id", "home_win_probability AS other"), "game_id"
    )
    changed_dates = values(
        joined_df.where("abs(home_win_probability - other) > 1e-9"), "string(game_date)"
    )
    assert changed_dates and min(changed_dates) > "2023-10-12"


def test_winner_model_handles_empty_or_single_class_training_data(spark):
    latest = game("latest", "2024-01-01", "C", "D")
    assert values(
        game_winner_model(build_conformed_games(spark, [latest])),
        "home_win_probability",
    ) == [0.5]
    single_class_df = build_conformed_games(
        spark, [latest, game("old", "2020-01-01", "A", "B")]
    )
    [probability] = values(game_winner_model(single_class_df), "home_win_probability")
    assert 0.5 < probability < 1


def test_shot_model_beats_zone_averages_on_holdout_season(spark, samples):
    data_dir = str(samples / "sf0.1")
    shots = (
        connect_duckdb(data_dir)
        .sql(sql_specs.get_spec_sql("stg_player_shot_charts"))
        .df()
    )
    shots = shots.dropna(subset=[SEASON_COLUMN, "shot_point_value"])
    is_latest = shots[SEASON_COLUMN] == shots[SEASON_COLUMN].max()
    zones = shots[~is_latest].groupby("shot_distance_zone").is_made
    zone_rates = shots.shot_distance_zone[is_latest].map(
        (zones.sum() + 1) / (zones.count() + 2)
    )

    scored = queries.shot_make_model(spark, data_dir).toArrow().to_pandas()
    assert sorted(scored.shot_id) == sorted(shots.shot_id[is_latest])
    assert (
        scored.expected_points == scored.make_probability * scored.shot_point_value
    ).all()
    baseline = log_loss(shots.is_made[is_latest], zone_rates)
    assert log_loss(scored.is_made, scored.make_probability) < baseline


def test_shot_model_ignores_holdout_labels_and_scores_every_shot(spark):
    def predict(history: list[dict], made: bool) -> list[float]:
        latest = [
            shot(1, shot_result=made),
            shot(2, "newcomer", distance_ft=70, shot_result=made),
        ]
        shots_df = create_tables(spark, player_shot_charts=history + latest)[
            "stg_player_shot_charts"
        ]
        return [
            p
            for _, p in values(shot_make_model(shots_df), "shot_id", "make_probability")
        ]

    history = [
        shot(10 + n, date_text="Jan 1,2020", shot_result=n > 0) for n in range(8)
    ]
    rim_prob, unseen_prob = predict(history, made=True)
    assert [rim_prob, unseen_prob] == predict(history, made=False)
    assert 0.8 < rim_prob < 0.875 and unseen_prob == 0.5
    assert predict([], made=True) == [0.5, 0.5]
