"""Test DataFrame operators against hand-computed cases and brute-force implementations."""

import json
import math
import random
from datetime import date

import numpy as np
import pytest

from hoopmart.operators import assertions
from hoopmart.operators.aggregation import get_latest_period, most_frequent_combination
from hoopmart.operators.clustering import k_means
from hoopmart.operators.generation import date_spine, explode_counts, inline_table
from hoopmart.operators.joins import (
    opponent_self_join,
    effective_date_join,
    effective_date_lookup,
    lookup_join,
    unordered_pair_join,
)
from hoopmart.operators.neighbours import nearest_neighbours
from hoopmart.operators.percentiles import group_percentiles
from hoopmart.operators.projection import filter_by_params, filter_by_pair
from hoopmart.operators.ranking import (
    WINDOW_GROUP_LIMIT_CONF,
    descending_by,
    number_rows,
    rolling_means,
    top_k,
)
from hoopmart.operators.regression import grouped_least_squares
from tests.support.league import create_df, values
from tests.support.session import get_physical_plan, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
ERAS_SCHEMA = "name string, code string, since int, until int"
VALIDITY_COLUMNS = ("since", "until")


def test_filter_params_are_optional_and_treated_as_literals(spark):
    df = create_df(spark, "name string, n int", [("O'Neil", 1), ("x", 2), (None, 3)])
    assert values(filter_by_params(df, name=None), "n") == [1, 2, 3]
    assert values(filter_by_params(df, name="O'Neil"), "n") == [1]
    # Simulated SQL injection attempt.
    assert values(filter_by_params(df, name="' OR true --"), "n") == []
    assert values(filter_by_params(df, name=["x", "y"], n=2), "n") == [2]
    assert values(filter_by_params(df, name=[]), "n") == []


def test_filter_by_pair_matches_either_order(spark):
    df = create_df(
        spark, "a string, b string", [("x", "y"), ("y", "x"), ("x", "x"), ("x", "z")]
    )
    assert values(filter_by_pair(df, ("a", "b"), ["y", "x"])) == [
        ("x", "y"),
        ("y", "x"),
    ]
    with pytest.raises(ValueError, match="two different"):
        filter_by_pair(df, ("a", "b"), ["x", "x"])


def test_lookup_join_does_not_match_null_keys(spark):
    df = create_df(spark, "k string", [("a",), ("",), (None,)])
    lookup_df = create_df(spark, "k string, v int", [("a", 1), (None, 2)])
    assert values(lookup_join(df, lookup_df, "k")) == [
        (None, None),
        ("", None),
        ("a", 1),
    ]


def test_effective_date_join_includes_start_and_excludes_end(spark):
    years = [2003, 2004, 2013, 2014, None]
    df = create_df(spark, "c string, year int", [("A", year) for year in years])
    eras_df = create_df(spark, ERAS_SCHEMA, [("Ants", "A", 2004, 2014)])
    matched_df = effective_date_join(
        df, eras_df, on={"c": "code"}, at="year", span=VALIDITY_COLUMNS
    )
    assert values(matched_df, "year") == [2004, 2013]


def test_effective_date_lookup_resolves_overlaps_to_single_min_value(spark):
    df = create_df(
        spark,
        "team string, year int",
        [("Ants", year) for year in range(5)] + [("?", 5)],
    )
    eras_df = create_df(
        spark,
        ERAS_SCHEMA,
        [("Ants", "C", 1, 4), ("Ants", "B", 2, 3), ("Ants", "A", 2, 3)],
    )
    mapped_df = effective_date_lookup(
        df,
        ["team"],
        eras_df,
        key="name",
        value="code",
        at="year",
        span=VALIDITY_COLUMNS,
    )
    assert values(mapped_df, "year", "team") == list(
        enumerate([None, "C", "A", "C", None, None])
    )


def test_unordered_pair_join(spark):
    events = [
        (1, "x", "y", 10),
        (1, "y", "x", 11),
        (1, "z", "z", 12),
        (2, "x", "y", 13),
    ]
    rows = [(1, "y", "x"), (1, "z", "z"), (1, "z", None), (None, "x", "y")]
    joined_df = unordered_pair_join(
        create_df(spark, "day int, a string, b string", rows),
        create_df(spark, "day int, home string, away string, id int", events),
        on={"day": "day"},
        pair=("a", "b"),
        event_pair=("home", "away"),
    )
    assert values(joined_df, "a", "b", "id") == [
        ("x", "y", None),
        ("y", "x", 10),
        ("y", "x", 11),
        ("z", None, None),
        ("z", "z", 12),
    ]


def test_opponent_self_join_fans_out_duplicates_and_drops_unmatched_rows(spark):
    scores = [(1, "a", 5), (1, "a", 6), (1, "b", 7), (2, "a", 8)]
    df = create_df(spark, "game int, side string, v int", scores)
    paired_df = opponent_self_join(
        df, event="game", side="side", values=["v"], prefix="other_"
    )
    assert values(paired_df, "v", "other_v") == [(5, 7), (6, 7), (7, 5), (7, 6)]


def test_explode_counts_expands_only_positive_counts(spark):
    df = create_df(spark, "n bigint", [(2,), (1,), (0,), (-3,), (None,)])
    assert values(explode_counts(df, "n", "i")) == [(1, 1), (2, 1), (2, 2)]


def test_date_spine(spark):
    df = create_df(
        spark, "d date", [(date(2024, 3, 1),), (None,), (date(2024, 2, 28),)]
    )
    assert values(date_spine(df, "d", "day"), "day(day)") == [1, 28, 29]
    assert date_spine(df.limit(0), "d", "day").isEmpty()


def test_inline_table(spark):
    rows = [{"a": "it's", "d": date(2024, 1, 2)}, {"a": None}]
    df = inline_table(spark, rows, "a string, d date")
    assert values(df) == [(None, None), ("it's", date(2024, 1, 2))]


def test_get_latest_period(spark):
    df = create_df(
        spark, "year int, n int", [(2023, 1), (2024, 2), (2024, 3), (None, 4)]
    )
    queried_years = []

    def filter_by_year(year):
        queried_years.append(year)
        return df.filter(df.year == year)

    assert values(get_latest_period(filter_by_year, [2023, 2025, 2024]), "n") == [2, 3]
    assert queried_years == [2025, 2024]
    assert get_latest_period(filter_by_year, [1999]).isEmpty()


def test_most_frequent_combination_breaks_ties_by_smallest_value(spark):
    rows = [(1, "b", "x")] * 2 + [(1, "a", "z")] * 2 + [(1, "a", "a"), (None, "c", "c")]
    df = create_df(spark, "k int, p string, q string", rows)
    modes_df = most_frequent_combination(df, ["k"], ["p", "q"], "n")
    assert values(modes_df) == [(None, "c", "c", 1), (1, "a", "z", 2)]


@pytest.mark.parametrize("small_bytes", ["10MB", "-1"], ids=["broadcast", "shuffled"])
def test_percentiles_match_numpy(spark, small_bytes):
    rng = np.random.default_rng(1)
    groups = {
        "by hand": [1, 2, 4, 9],
        "single": [-3.5],
        "ties": rng.integers(-2, 3, 500),
        "float twins": [0.1 + 0.2, 0.3] * 2,
        "continuous": rng.normal(0, 100, 2000),
        "one band": 1000 + rng.random(300) / 1e4,
        "extremes": [-1e300, -1e-300, -0.0, 0.0, 1e-300, 1e300],
    }
    rows = [(name, float(x)) for name, xs in groups.items() for x in xs]
    rows += [("ties", None), ("only nulls", None), (None, 1.0)]
    percents = [0, 5, 25, 50, 90, 100]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": small_bytes}):
        result_df = group_percentiles(
            create_df(spark, "g string, x double", rows),
            ["g"],
            {"x": "x", "negated": "-x"},
            {f"p{percent}": percent for percent in percents},
        )
    assert "band#" in get_physical_plan(result_df)
    actual = {name: percentiles for name, *percentiles in result_df.collect()}
    assert actual.keys() == groups.keys()
    assert actual["by hand"][2:5] == pytest.approx([1.75, 3, 7.5])
    for name, xs in groups.items():
        expected = [
            *np.percentile(xs, percents),
            *np.percentile(np.negative(xs), percents),
        ]
        assert actual[name] == pytest.approx(expected, rel=1e-13), name
        assert actual[name][:6] == sorted(actual[name][:6])


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame with one hot key and nulls in both the group and score columns."""
    rng = random.Random(2)
    groups = ["hot"] * 12 + ["a", "b", None]
    rows = [(rng.choice(groups), rng.choice([None, *range(9)]), n) for n in range(600)]
    return create_df(spark, "g string, score int, id int", rows)


REFERENCE_WINDOW_SQL = "OVER (PARTITION BY g ORDER BY score DESC NULLS LAST, id"


def test_row_numbers_across_partitions_match_single_window(spark, lopsided):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(lopsided, ["g"], descending_by("score", "id"), "n")
        assert len(numbered_df.inputFiles()) == 8
        assert values(numbered_df, "id", "n") == values(
            lopsided, "id", f"row_number() {REFERENCE_WINDOW_SQL})"
        )


@pytest.mark.parametrize("group_limit", [1000, 2])
def test_top_k_below_and_above_window_group_limit(spark, lopsided, group_limit):
    ranks = values(lopsided, "id", f"row_number() {REFERENCE_WINDOW_SQL})")
    with settings(spark, {WINDOW_GROUP_LIMIT_CONF: group_limit}):
        top_df = top_k(lopsided, ["g"], descending_by("score", "id"), 3)
        assert top_df.columns == ["g", "place", "score", "id"]
        assert values(top_df, "id", "place") == [row for row in ranks if row[1] <= 3]
        assert values(top_k(lopsided, [], descending_by("id"), 3), "place", "id")[
            -1
        ] == (3, 597)


@pytest.mark.parametrize("chunk_rows", [3, 25, 100_000])
def test_rolling_means_across_chunks_match_single_window(lopsided, chunk_rows):
    numbered_df = lopsided.selectExpr("*", f"row_number() {REFERENCE_WINDOW_SQL}) AS n")
    rolling_df = rolling_means(
        numbered_df, ["g"], "n", {"mean": "score"}, 10, chunk_rows
    )
    expected = values(
        lopsided, "id", f"avg(score) {REFERENCE_WINDOW_SQL} ROWS 9 PRECEDING)"
    )
    assert values(rolling_df, "id", "mean") == expected


@pytest.mark.parametrize("cell_size", [12, 2048])
def test_nearest_neighbours_match_brute_force(spark, cell_size):
    rng = random.Random(3)
    groups = {
        "cloud": [[rng.gauss(0, 1) for _ in range(3)] for _ in range(150)]
        + [[90.0, 0.0, 0.0]],
        "grid with ties": [
            [float(rng.randrange(3)) for _ in range(3)] for _ in range(80)
        ],
        "mostly copies": [[1.0, 1.0, 1.0]] * 40 + [[2.0, 1.0, 1.0]],
        "two": [[0.0, 0.0, 0.0], [3.0, 4.0, 0.0]],
        "alone": [[0.0, 0.0, 0.0]],
    }
    rows = [
        (name, n, *point)
        for name, points in groups.items()
        for n, point in enumerate(points)
    ]
    points_df = create_df(spark, "g string, id int, x double, y double, z double", rows)
    neighbours_df = nearest_neighbours(
        points_df, ["g"], ["id"], ["x", "y", "z"], 4, cell_size
    )

    expected = []
    for name, n, *point in sorted(rows):
        distances = [
            (round(math.dist(point, q), 12), m)
            for m, q in enumerate(groups[name])
            if m != n
        ]
        nearest = enumerate(sorted(distances)[:4], 1)
        expected += [(name, n, rank, m, pytest.approx(d)) for rank, (d, m) in nearest]
    assert (
        values(neighbours_df, "g", "id", "place", "neighbour.id", "distance")
        == expected
    )


def test_least_squares_matches_numpy_and_is_null_when_rank_deficient(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(5, 1, (40, 3))
    y = x @ [2, -1, 0.5] + rng.normal(3, 1, 40)
    groups = {
        "plain": np.c_[x, y],
        "collinear": np.c_[x[:, :2], 0.1 * x[:, 0] + 0.7 * x[:, 1], y],
        "constant feature": np.c_[np.full(40, 0.1), x[:, 1:], y],
        "too few": np.c_[x, y][:3],
        "constant target": np.c_[x, np.full(40, 7.0)],
    }
    rows = [(name, *row) for name, matrix in groups.items() for row in matrix.tolist()]
    df = create_df(spark, "g string, a double, b double, c double, y double", rows)
    result_df = grouped_least_squares(df, ["g"], {"wa": "a", "wb": "b", "wc": "c"}, "y")
    fits = {name: fit for name, _, *fit in result_df.collect()}

    weights, residual, *_ = np.linalg.lstsq(np.c_[np.ones(40), x], y)
    assert fits["plain"] == pytest.approx([*weights, 1 - residual[0] / (40 * y.var())])
    assert (
        fits["collinear"] == fits["constant feature"] == fits["too few"] == [None] * 5
    )
    assert fits["constant target"] == pytest.approx([7, 0, 0, 0, None], abs=1e-9)


@pytest.mark.parametrize(
    ("xs", "start", "centres"),
    [
        ([0, 1, 10, 11, 20, 21], [[0.0]], [0.5, 10.5, 20.5]),
        ([0, 1, 10, 11, 20, 21], [[5.0], [20.0], [900.0]], [0.5, 10.5, 20.5]),
        ([0.1, 0.1, 0.1, 0.7], [], [0.1, 0.7]),
        ([], [], []),
    ],
    ids=["too few centres", "an empty cluster", "too few points", "no points"],
)
def test_k_means(spark, xs, start, centres):
    points_df = create_df(spark, "x double", [(float(x),) for x in xs])
    clustered_df = k_means(points_df, ["x"], 3, start, tolerance=1e-9)
    assert sorted(set(values(clustered_df, "centre[0]"))) == pytest.approx(centres)
    assert set(values(clustered_df, "cluster")) == set(range(len(centres)))


def test_assertions_report_failing_values(spark):
    df = create_df(
        spark, "a string, b int", [("x", 1), ("x", 2), ("y", 3)] + [(None, None)] * 2
    )
    checks = [
        assertions.not_null("a"),
        assertions.not_null("b"),
        assertions.unique("a"),
        assertions.unique("b"),
        assertions.unique_combination("a", "b"),
        assertions.accepted_values("a", "y"),
    ]
    failures = values(assertions.find_failures(df, checks))
    null_row = {"a": None, "b": None}
    assert [
        (check, column, json.loads(failing), n)
        for check, column, failing, n in failures
    ] == [
        ("accepted_values", "a", {"a": "x"}, 2),
        *[("not_null", "a", null_row, 1)] * 2,
        *[("not_null", "b", null_row, 1)] * 2,
        ("unique", "a", {"a": "x"}, 2),
        ("unique_combination", "a,b", null_row, 2),
    ]
