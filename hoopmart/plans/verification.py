"""Reconcile the warehouse's raw tables against their source, without modifying either."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopmart.operators.comparison import surplus_rows
from hoopmart.operators.generation import inline_table
from hoopmart.operators.lineage import Scratch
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

VERIFICATION_TABLE = "verification"
DIFFERENCES_PREFIX = "differences_"
COUNTS_SCHEMA = """
    table_name string, stored_rows bigint, origin_rows bigint, matching_rows bigint,
    stale_rows bigint, missing_rows bigint, is_current boolean"""


def verify_copies(
    spark: SparkSession, origin: Origin | str, warehouse: str, destination: str
) -> Store:
    """Publish a `differences_<table>` diff for each source, and summary counts as `verification`.

    A row is stale if it is only in the warehouse and missing if it is only in the source, so a
    changed row counts as both. A database source is read once, and previous output is overwritten.
    """
    origin, warehouse_store = open_source(spark, origin), Store(spark, warehouse)
    output = open_destination(spark, destination, [origin, warehouse_store])

    def verify_table(name: str) -> dict:
        stored_df = warehouse_store.read(name)
        diff_table = DIFFERENCES_PREFIX + name
        with Scratch(spark) as scratch:
            source_df = read_snapshot(origin, name, scratch)
            output.overwrite(diff_table, diff_rows(stored_df, source_df))
        diff_counts = dict(
            output.read(diff_table).groupBy("side").sum("copies").collect()
        )
        stored_rows = stored_df.count()
        stale = diff_counts.get("stale", 0)
        missing = diff_counts.get("missing", 0)
        return {
            "table_name": name,
            "stored_rows": stored_rows,
            "origin_rows": stored_rows - stale + missing,
            "matching_rows": stored_rows - stale,
            "stale_rows": stale,
            "missing_rows": missing,
            "is_current": not diff_counts,
        }

    steps = {name: partial(verify_table, name) for name in SOURCE_SCHEMAS}
    counts = run_concurrently(
        spark, steps, get_read_dependencies(dict.fromkeys(steps, origin))
    )
    output.overwrite(
        VERIFICATION_TABLE, inline_table(spark, counts.values(), COUNTS_SCHEMA)
    )
    output.publish()
    return output


def diff_rows(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the inputs, treating nulls as equal.

    `side` marks each row as stale or missing, and `copies` is the absolute difference in counts.
    """
    # Differences tend to be concentrated in recently created rows.
    diff_df = surplus_rows(stored_df, source_df, neighbourhood="date(created_at)")
    side_expr = "IF(surplus > 0, 'stale', 'missing') AS side"
    return diff_df.selectExpr(side_expr, "abs(surplus) AS copies", *stored_df.columns)
