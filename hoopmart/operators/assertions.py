"""Data quality assertions that report the failing rows or values."""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import materialize
from hoopmart.operators.membership import filter_bloom_matches

ROW_LEVEL_CHECKS = ("not_null", "accepted_values")
# Observed metrics arrive on Spark's listener bus, which drops events when full, so bound the wait.
OBSERVATION_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class Assertion:
    check_name: str
    columns: tuple[str, ...]
    accepted: tuple = ()

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def not_null(column: str) -> Assertion:
    """Create an assertion that fails for each row where the column is null."""
    return Assertion("not_null", (column,))


def unique(column: str) -> Assertion:
    """Create an assertion that fails for each duplicated non-null value."""
    return Assertion("unique", (column,))


def unique_combination(*columns: str) -> Assertion:
    """Create an assertion that fails for each duplicated combination, treating nulls as equal."""
    return Assertion("unique_combination", columns)


def accepted_values(column: str, *accepted: object) -> Assertion:
    """Create an assertion that fails for each distinct non-null value not in `accepted`."""
    return Assertion("accepted_values", (column,), accepted)


def find_failures(rows: DataFrame, assertions: Sequence[Assertion]) -> DataFrame:
    """Return one row per failure: `check_name`, `column_name`, `failing` (JSON) and `occurrences`.

    All `not_null` assertions share one scan, which uses Parquet statistics to skip null-free files.
    """
    not_null_columns = [
        check.column_name for check in assertions if check.check_name == "not_null"
    ]
    failure_dfs = [
        _find_failing_values(rows, check)
        for check in assertions
        if check.check_name != "not_null"
    ]
    if not_null_columns:
        failure_dfs.append(_find_null_failures(rows, not_null_columns))
    return reduce(DataFrame.unionByName, failure_dfs)


def count_failures(
    failures_df: DataFrame, assertions: Sequence[Assertion]
) -> dict[Assertion, int]:
    """Count the rows returned by `find_failures` for each assertion."""
    count_rows = failures_df.groupBy("check_name", "column_name").count().collect()
    counts = {
        (check_name, column_name): count
        for check_name, column_name, count in count_rows
    }
    return {
        check: counts.get((check.check_name, check.column_name), 0)
        for check in assertions
    }


def is_guaranteed_by_plan(rows: DataFrame, check: Assertion) -> bool:
    """Return whether plan constraints, such as a view's filter, imply a `not_null` assertion."""
    if check.check_name != "not_null":
        return False
    plan = rows.select(check.column_name)._jdf.queryExecution().optimizedPlan()
    return (
        f"isnotnull({plan.output().head()})"
        in plan.constraints().mkString("\n").splitlines()
    )


class AssertionObserver:
    """Evaluates row-level assertions during a write with an `Observation`, avoiding an extra scan.

    It only reports which assertions passed. Failures are queried from the written table afterwards,
    so task retries cannot skew the counts.
    """

    def __init__(self, assertions: Sequence[Assertion]):
        self._watched = [
            check for check in assertions if check.check_name in ROW_LEVEL_CHECKS
        ]
        self._observation: Observation | None = None

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach violation count metrics to `rows`. Write the returned DataFrame only once."""
        if not self._watched:
            return rows
        self._observation = Observation()
        metrics = (
            F.count_if(_violation_condition(check)).alias(str(i))
            for i, check in enumerate(self._watched)
        )
        return rows.observe(self._observation, *metrics)

    def passed(self) -> set[Assertion]:
        """Return the assertions with no violations, or an empty set if Spark reported no metrics."""
        if self._observation is None:
            return set()
        future = self._observation._jo.future()
        deadline = time.monotonic() + OBSERVATION_TIMEOUT_SECONDS
        while not future.isCompleted() and time.monotonic() < deadline:
            time.sleep(0.02)
        # The metrics row is empty if Spark found the plan to be empty and pruned the observation.
        if not future.isCompleted() or not self._observation._jo.getRow().size():
            return set()
        counts = self._observation.get.values()
        return {
            check
            for check, count in zip(self._watched, counts, strict=True)
            if not count
        }


def _violation_condition(check: Assertion) -> Column:
    column = F.col(check.column_name)
    return (
        column.isNull()
        if check.check_name == "not_null"
        else ~column.isin(*check.accepted)
    )


def _find_null_failures(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_columns = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return rows.filter(
        " OR ".join(f"{column} IS NULL" for column in columns)
    ).selectExpr(
        "'not_null' AS check_name",
        f"explode(array_compact(array({null_columns}))) AS column_name",
        _as_json("*"),
        "1L AS occurrences",
    )


def _find_failing_values(rows: DataFrame, check: Assertion) -> DataFrame:
    if check.check_name == "accepted_values":
        candidates_df = rows.filter(_violation_condition(check))
        max_occurrences = 0
    elif check.check_name == "unique":
        candidates_df = rows.filter(f"{check.column_name} IS NOT NULL")
        max_occurrences = 1
        if isinstance(rows.schema[check.column_name].dataType, IntegralType):
            candidates_df = _filter_duplicate_candidates(
                candidates_df, check.column_name
            )
    else:
        candidates_df, max_occurrences = rows, 1
    counts_df = aggregate_by(candidates_df, check.columns, occurrences="count(*)")
    return counts_df.filter(f"occurrences > {max_occurrences}").selectExpr(
        f"'{check.check_name}' AS check_name",
        f"'{check.column_name}' AS column_name",
        _as_json(check.column_name),
        "occurrences",
    )


def _filter_duplicate_candidates(rows: DataFrame, column: str) -> DataFrame:
    """Filter an integer column to its duplicated values, plus a few false positives.

    Values are aggregated into 64-bit bitmap blocks, so consecutive ids shuffle as a few longs. A
    block contains a duplicate if and only if it has more rows than set bits.
    """
    values_df = rows.selectExpr(column, f"shiftright(bigint({column}), 6) AS _block")
    distinct_count_expr = f"bit_count(bit_or(shiftleft(1L, int({column} & 63))))"
    blocks_df = aggregate_by(
        values_df, ["_block"], has_repeat=f"count(*) > {distinct_count_expr}"
    )
    duplicate_blocks_df = materialize(blocks_df.filter("has_repeat").select("_block"))
    return filter_bloom_matches(
        values_df, duplicate_blocks_df, duplicate_blocks_df.count()
    )


def _as_json(columns: str) -> str:
    return f"to_json(struct({columns}), map('ignoreNullFields', 'false')) AS failing"
