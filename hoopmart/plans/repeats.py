"""Deduplicate the sources to one row per key, so duplicates do not fan out in the warehouse.

Duplicate keys are detected by hash, and all other rows pass straight through. Survivors are chosen
by aggregation, so even heavily duplicated keys are reduced map-side.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.labels import case_when
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import Scratch
from hoopmart.operators.membership import filter_bloom_misses, filter_bloom_matches
from hoopmart.operators.projection import derive, active_row_condition
from hoopmart.plans.concurrency import run_concurrently
from hoopmart.sources.origins import (
    Origin,
    open_destination,
    open_source,
    read_snapshot,
    get_read_dependencies,
)
from hoopmart.sources.schemas import SOURCE_SCHEMAS
from hoopmart.sources.store import Store

QUARANTINE_PREFIX = "quarantined_"


class DedupSpec(NamedTuple):
    """A source's deduplication key, its survivorship rule, and whether the key is nullable.

    `extreme` (`min` or `max`) selects the surviving row, ordering by `decided_by` and then by the
    remaining columns in table order. Nulls sort lowest.
    """

    key: Sequence[str]
    extreme: str = "max"
    decided_by: str = "updated_at"
    allows_nulls: bool = False

    @property
    def required(self) -> Sequence[str]:
        return () if self.allows_nulls else self.key


# Two shots are duplicates if all of their shot chart columns match.
SHOT_CHART_COLUMNS = """
    player_id season date_text qtr time_remaining top_px left_px shot_result shot_type distance_ft
    has_lead team_score opponent_team_score team opponent
""".split()

DEDUP_SPECS = {
    "games": DedupSpec(["game_date", "home_team", "visitor_team"], "min", "game_id"),
    "line_scores": DedupSpec(["game_id", "team"]),
    "team_game_basic_stats": DedupSpec(["game_id", "team"]),
    "team_game_adv_stats": DedupSpec(["game_id", "team"]),
    "player_game_basic_stats": DedupSpec(["game_id", "player_id"]),
    "player_game_adv_stats": DedupSpec(["game_id", "player_id"]),
    "player_shot_charts": DedupSpec(SHOT_CHART_COLUMNS, "min", "id", allows_nulls=True),
}


def deduplicate_sources(
    spark: SparkSession, origin: Origin | str, destination: str
) -> Store:
    """Publish each deduplicated source under its own name, and rejects as `quarantined_<table>`.

    The destination can then be used as the source of a refresh. Previous output is overwritten.
    """
    origin = open_source(spark, origin)
    output = open_destination(spark, destination, [origin])

    def deduplicate_table(name: str) -> None:
        with Scratch(spark) as scratch:
            source_df = read_snapshot(origin, name, scratch)
            deduped_df, quarantined_df = deduplicate(
                source_df, DEDUP_SPECS[name], scratch
            )
            output.overwrite(name, deduped_df)
            output.overwrite(QUARANTINE_PREFIX + name, quarantined_df)

    steps = {name: partial(deduplicate_table, name) for name in SOURCE_SCHEMAS}
    run_concurrently(spark, steps, get_read_dependencies(dict.fromkeys(steps, origin)))
    output.publish()
    return output


def deduplicate(
    df: DataFrame, spec: DedupSpec, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return one active row per key, and the rejected rows with their first matching `reason`."""
    is_eligible = active_row_condition(*spec.required)
    hashed_df = derive(df.filter(is_eligible), _key=F.xxhash64(*spec.key))
    key_counts_df = aggregate_by(hashed_df, ["_key"], copies="count(*)")
    dup_keys_df = scratch.write(key_counts_df.filter("copies > 1").select("_key"))
    num_dup_keys = dup_keys_df.count()
    unique_df = filter_bloom_misses(hashed_df, dup_keys_df, num_dup_keys).drop("_key")
    candidates_df = scratch.write(
        filter_bloom_matches(hashed_df, dup_keys_df, num_dup_keys).drop("_key")
    )
    survivors_df = scratch.write(_select_survivors(candidates_df, spec))

    rejected_df = df.filter(f"NOT ({is_eligible})").unionByName(
        candidates_df.exceptAll(survivors_df)
    )
    reasons = {"deleted": "deleted_at IS NOT NULL", "keyless": f"NOT ({is_eligible})"}
    return unique_df.unionByName(survivors_df), derive(
        rejected_df, reason=case_when(reasons, "repeat")
    )


def _select_survivors(df: DataFrame, spec: DedupSpec) -> DataFrame:
    tiebreakers = [
        name for name in df.columns if name not in (*spec.key, spec.decided_by)
    ]
    survivor_expr = (
        f"{spec.extreme}(struct({', '.join([spec.decided_by, *tiebreakers])}))"
    )
    return (
        aggregate_by(df, spec.key, best=survivor_expr)
        .select(*spec.key, "best.*")
        .select(*df.columns)
    )
