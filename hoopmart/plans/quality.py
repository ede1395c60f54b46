"""Data quality assertions for the warehouse. Failures are stored and logged but are non-blocking."""

import logging
from functools import partial
from typing import NamedTuple

from hoopmart.models.intermediate.shots import SHOT_CHART_SOURCE, FREE_THROW_SOURCE
from hoopmart.models.tables import Tables
from hoopmart.operators.assertions import (
    AssertionObserver,
    accepted_values,
    count_failures,
    find_failures,
    not_null,
    is_guaranteed_by_plan,
    unique,
    unique_combination,
)
from hoopmart.operators.lineage import scratch_scope
from hoopmart.plans.concurrency import run_concurrently
from hoopmart.sources.store import Store

log = logging.getLogger(__name__)

FAILURES_PREFIX = "failures_"

_GAME_CHECKS = [not_null("game_id")]
_UNIQUE_GAME_CHECKS = [*_GAME_CHECKS, unique("game_id")]
_TEAM_GAME_CHECKS = [*_GAME_CHECKS, not_null("team")]
_PLAYER_GAME_CHECKS = [*_GAME_CHECKS, not_null("player_id")]

# Raw tables are checked in full, including soft-deleted rows.
ASSERTIONS = {
    "games": _UNIQUE_GAME_CHECKS,
    "line_scores": _GAME_CHECKS,
    "team_game_basic_stats": _TEAM_GAME_CHECKS,
    "team_game_adv_stats": _TEAM_GAME_CHECKS,
    "player_game_basic_stats": _PLAYER_GAME_CHECKS,
    "player_game_adv_stats": _PLAYER_GAME_CHECKS,
    "player_shot_charts": [not_null("id"), unique("id")],
    "stg_games": _UNIQUE_GAME_CHECKS,
    "stg_line_scores": _GAME_CHECKS,
    "stg_team_game_basic_stats": _TEAM_GAME_CHECKS,
    "stg_team_game_adv_stats": _TEAM_GAME_CHECKS,
    "stg_player_game_basic_stats": _PLAYER_GAME_CHECKS,
    "stg_player_game_adv_stats": _PLAYER_GAME_CHECKS,
    "stg_player_season_tiers": _PLAYER_GAME_CHECKS,
    "int_games_enriched": _UNIQUE_GAME_CHECKS,
    "int_team_performance": [*_TEAM_GAME_CHECKS, unique_combination("game_id", "team")],
    "int_player_performance": [
        *_PLAYER_GAME_CHECKS,
        unique_combination("game_id", "player_id"),
    ],
    "int_player_shots_enriched": [
        not_null("shot_id"),
        not_null("player_id"),
        not_null("shot_source"),
        accepted_values("shot_source", SHOT_CHART_SOURCE, FREE_THROW_SOURCE),
    ],
}


class CheckResult(NamedTuple):
    table_name: str
    check_name: str
    column_name: str
    failures: int


def check_table(
    tables: Tables, store: Store, name: str, witness: AssertionObserver | None = None
) -> list[CheckResult]:
    """Run one table's assertions and replace its `failures_<table>` table in the store.

    Assertions that `witness` observed passing during the write, or that the query plan guarantees,
    need no scan. For the rest, failures are written to the store and counted from there. A table
    that passes every assertion has no failures table.
    """
    df = tables[name]
    failures_table = FAILURES_PREFIX + name
    passed = witness.passed() if witness else ()
    failure_counts = dict.fromkeys(ASSERTIONS[name], 0)
    if pending_checks := [
        c
        for c in failure_counts
        if c not in passed and not is_guaranteed_by_plan(df, c)
    ]:
        with scratch_scope(store.spark):
            store.overwrite(failures_table, find_failures(df, pending_checks))
        failure_counts |= count_failures(store.read(failures_table), pending_checks)
    if not any(failure_counts.values()):
        store.forget(failures_table)

    results = [
        CheckResult(name, c.check_name, c.column_name, n)
        for c, n in failure_counts.items()
    ]
    for result in results:
        if result.failures:
            log.warning("%s fails %s on %s: %d failures", *result)
    return results


def run_assertions(tables: Tables, store: Store) -> list[CheckResult]:
    """Check every table that has assertions, and publish the failures."""
    steps = {name: partial(check_table, tables, store, name) for name in ASSERTIONS}
    results = run_concurrently(store.spark, steps)
    store.publish()
    return [result for name in steps for result in results[name]]
