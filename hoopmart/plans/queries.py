"""Warehouse jobs exposed as queries: each runs a job and returns a summary of what it wrote.

If no destination is given, the job writes to a new directory under `spark.checkpoint.dir`. This
acts as a dry run, testing the job on real data without modifying a live warehouse.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoopmart.models.catalog import select_models
from hoopmart.models.tables import open_tables
from hoopmart.operators.lineage import create_scratch_dir
from hoopmart.plans.extracts import publish_reports, register_extracts
from hoopmart.plans.quality import run_assertions
from hoopmart.plans.refresh import build, extract_sources, refresh
from hoopmart.plans.repeats import deduplicate_sources
from hoopmart.plans.sql_catalog import (
    DEFAULT_PREFIX,
    check_no_persistent_names,
    register_warehouse,
)
from hoopmart.plans.synchronization import sync_sources
from hoopmart.plans.verification import VERIFICATION_TABLE, verify_copies
from hoopmart.sources.origins import Origin
from hoopmart.sources.store import Store

# Materialized tables that the standard reports depend on.
REPORTED_TABLES = """
    resolved_games int_team_performance int_player_performance int_games_enriched dim_players
""".split()


def verify_source_snapshot(
    spark: SparkSession,
    source: Origin | str,
    warehouse: str,
    destination: str | None = None,
) -> DataFrame:
    """Write the rows that differ between the raw copies and the source, and count them by table."""
    destination = destination or create_scratch_dir(spark, "verification")
    return verify_copies(spark, source, warehouse, destination).read(VERIFICATION_TABLE)


def _ensure_warehouse(spark: SparkSession, location: str) -> str:
    """Return `location` if it is a warehouse, or else build a scratch one from its raw tables."""
    if Store(spark, location).release_number:
        return location
    warehouse = create_scratch_dir(spark, "warehouse")
    refresh(spark, location, warehouse, full=True)
    return warehouse
