"""Tests for column functions against hand-computed expected values."""

import hashlib
import random
from contextlib import suppress
from datetime import date, datetime

import pytest

from hoopmart.functions.dates import (
    date_key,
    season_label,
    season_year_expr,
    week_start,
)
from hoopmart.functions.expressions import to_column
from hoopmart.functions.keys import null_safe_key, surrogate_key, synthetic_id
from hoopmart.functions.labels import at_least_n_reach, case_when
from hoopmart.functions.numeric import (
    to_millionths,
    log_odds_to_probability,
    safe_divide,
    round_half_up,
)
from hoopmart.functions.parsing import parse_date, parse_minutes, parse_seconds
from tests.support.league import create_df
from tests.support.session import settings


def evaluate(spark, column, schema: str, rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_df(spark, schema, rows).select(to_column(column)).collect()
    ]


def assert_maps(spark, column, schema: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, column, schema, cases), strict=True)) == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parse_minutes(any_mode):
    valid = {"34:30": 34.5, "0:90": 1.5, "25": 25, "25.5": 25.5, "25.": 25, ".5": 0.5}
    invalid = [
        "",
        None,
        "Did Not Play",
        "--:--",
        " 25",
        "25\n",
        "-3",
        "1e2",
        "٣",
        "9" * 9,
        "9" * 400,
    ]
    assert_maps(
        any_mode, parse_minutes("t"), "t string", valid | dict.fromkeys(invalid, 0)
    )


def test_parse_seconds(any_mode):
    invalid = ["", None, "45", "--:--", "4:5.5", "+4:00", "1:2:3", "35791395:00"]
    cases = {"5:00": 300, "0:07": 7, "11:59": 719} | dict.fromkeys(invalid)
    assert_maps(any_mode, parse_seconds("t"), "t string", cases)


def test_parse_date(any_mode):
    valid = ["Mar 4,2019", "Mar 04,2019", "  MAR 4,2019 ", "mar 4,2019"]
    invalid = [
        "",
        None,
        "2019-03-04",
        "Feb 29,2019",
        "Mar 0,2019",
        "Mar 4, 2019",
        "Arc 4,2019",
    ]
    cases = dict.fromkeys(valid, date(2019, 3, 4)) | dict.fromkeys(invalid)
    assert_maps(
        any_mode,
        parse_date("t"),
        "t string",
        cases | {"Feb 29,2020": date(2020, 2, 29)},
    )


def mutate_texts(originals: list[str], count: int = 3000) -> list[str]:
    """Generate fuzz inputs by randomly inserting, replacing or deleting characters."""
    rng, texts = random.Random(6), set()
    while len(texts) < count:
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            char = rng.choice(["", *"0123456789:., -+eAYn\n٣"])
            text = text[:pos] + char + text[pos + rng.randint(0, 1) :]
        texts.add(text)
    return sorted(texts)


def test_parse_minutes_matches_python_reference_on_fuzzed_input(spark):
    def expected_minutes(text: str) -> float:
        parts = text.split(":")
        if text.isascii() and len(parts) == 2 and all(part.isdigit() for part in parts):
            return int(parts[0]) + int(parts[1]) / 60
        return (
            float(text) if text.isascii() and text.replace(".", "", 1).isdigit() else 0
        )

    cases = {
        text: expected_minutes(text)
        for text in mutate_texts(["34:30", "7:05", "25.5", "8"])
    }
    assert_maps(spark, parse_minutes("t"), "t string", cases)


def test_parse_date_matches_python_reference_on_fuzzed_input(spark):
    def expected_date(text: str) -> date | None:
        text = text.strip(" ")
        with suppress(ValueError):
            if text.isascii() and text.count(" ") == 1 and "\n" not in text:
                return datetime.strptime(text, "%b %d,%Y").date()
        return None

    cases = {
        text: expected_date(text)
        for text in mutate_texts(["Mar 4,2019", "Feb 29,2024", "Jul 31,1582"])
    }
    assert len(set(cases.values())) > 100
    assert_maps(spark, parse_date("t"), "t string", cases)


def test_season_starts_on_october_first(spark):
    assert_maps(
        spark,
        season_year_expr("d"),
        "d date",
        {date(1999, 9, 30): 1998, date(1999, 10, 1): 1999},
    )
    assert_maps(
        spark, season_label("year"), "year int", {1998: "1998-99", 1999: "1999-00"}
    )


def test_date_key_and_week_start(spark):
    assert_maps(
        spark, date_key("d"), "d date", {date(2021, 1, 3): 20210103, None: None}
    )
    week_starts = {date(2021, 1, 3): "2020-12-28", date(2021, 1, 4): "2021-01-04"}
    assert_maps(spark, week_start("d"), "d date", week_starts)


def test_safe_divide_returns_zero_unless_denominator_is_positive(spark):
    cases = {(1, 4): 0.25, (1, 0): 0, (1, -2): 0, (1, None): 0}
    assert_maps(spark, safe_divide("a", "b"), "a int, b int", cases)


def test_round_half_up_rounds_ties_away_from_zero_despite_float_error(spark):
    cases = {0.25: 0.3, -0.25: -0.3, 0.25 - 1e-12: 0.3, 0.2499: 0.2, None: None}
    assert_maps(spark, round_half_up("x"), "x double", cases)
    assert str(evaluate(spark, round_half_up("x"), "x double", [-0.04])[0]) == "0.0"


def test_to_millionths_ignores_float_error_at_threshold(spark):
    near_threshold = [0.1 + 0.2, 0.3, 0.300001]
    noisy, exact, next_step = evaluate(
        spark, to_millionths("x"), "x double", near_threshold
    )
    assert noisy == exact < next_step


def test_probability_is_strictly_between_zero_and_one(spark):
    low, mid, high = evaluate(
        spark, log_odds_to_probability("x"), "x double", [float("-inf"), 0.0, 1e9]
    )
    assert 0 < low < mid == 0.5 < high < 1


def test_surrogate_key_and_null_safe_key(spark):
    schema = "a string, b boolean"
    rows = [("é", True), ("é", None)]
    digest = hashlib.md5("é-true".encode()).hexdigest()
    assert evaluate(spark, surrogate_key("a", "b"), schema, rows) == [digest, None]
    full_key, partial_key = evaluate(spark, null_safe_key("a", "b"), schema, rows)
    assert full_key == digest and partial_key not in (None, digest)


def test_synthetic_ids_are_negative_and_respect_column_boundaries(spark):
    rows = [("a-b", "c"), ("a", "b-c"), *((str(n), "") for n in range(200))]
    ids = evaluate(spark, synthetic_id("a", "b"), "a string, b string", rows)
    assert len(set(ids)) == len(rows) and max(ids) < 0


def test_case_when_returns_first_match_and_default_for_null(spark):
    label = case_when({"high": "x >= 10", "some": "x >= 1"}, "none")
    assert_maps(spark, label, "x int", {10: "high", 1: "some", 0: "none", None: "none"})


def test_at_least_n_reach(spark):
    cases = {(10, 11, 0): True, (10, 9, 9): False, (None, 10, 10): True}
    assert_maps(
        spark,
        at_least_n_reach(2, ["a", "b", "c"], reach=10),
        "a int, b int, c int",
        cases,
    )
