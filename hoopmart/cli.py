"""Command-line interface with one subcommand per job. Run `python -m hoopmart --help`."""

import argparse
import inspect
import json
import logging
import os
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopmart.analytics import queries as analytics_queries
from hoopmart.learning import queries as learning_queries
from hoopmart.models import queries as model_queries
from hoopmart.models.catalog import LAYERS, LOOKBACK_DAYS, MODELS, select_models
from hoopmart.models.tables import open_tables
from hoopmart.operators.lineage import scratch_scope
from hoopmart.plans import queries as job_queries
from hoopmart.plans import summaries
from hoopmart.plans.dashboard import PAGES, read_result
from hoopmart.plans.incremental import AUDITED_FACTS, audit_drift
from hoopmart.plans.refresh import (
    backfill,
    build,
    extract_sources,
    load_lookups,
    refresh,
    refresh_changed_seasons,
)
from hoopmart.plans.sql_catalog import DEFAULT_PREFIX, publish, register_warehouse
from hoopmart.session import session_builder
from hoopmart.sources.origins import DatabaseOrigin, Origin, open_source
from hoopmart.sources.schemas import RAW_SCHEMAS
from hoopmart.sources.store import Store
from hoopmart.streaming.box_pairs import pair_box_scores
from hoopmart.streaming.feeds import read_feed
from hoopmart.streaming.line_scores import merge_line_scores
from hoopmart.streaming.shots import ingest_shots, retry_unmatched
from hoopmart.streaming.standings import track_standings

# Read from environment variables to keep credentials out of process lists and shell history.
ORIGIN_ENV_VAR = "HOOPMART_ORIGIN"
CREDENTIAL_ENV_VARS = {"user": "HOOPMART_DB_USER", "password": "HOOPMART_DB_PASSWORD"}

QUERIES = {
    name: function
    for module in (model_queries, analytics_queries, learning_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job name to (job function, streaming source tables, lookup tables).
STREAMS = {
    "shots": (ingest_shots, ["player_shot_charts"], ["conformed_games"]),
    "standings": (track_standings, ["games"], ["team_maps"]),
    "line-scores": (merge_line_scores, ["line_scores"], []),
    "box-pairs": (
        pair_box_scores,
        ["player_game_basic_stats", "player_game_adv_stats"],
        [],
    ),
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hoopmart").setLevel(logging.INFO)
    spark = session_builder(f"hoopmart {arguments.command}").getOrCreate()
    with scratch_scope(spark):
        arguments.run(spark, arguments)


def _extract(spark: SparkSession, arguments: Arguments) -> None:
    """Extract the seven source tables, overwriting the warehouse's raw tables."""
    extract_sources(spark, _create_origin(spark, arguments), arguments.warehouse)


def _sync(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally sync the seven source tables up to a common cut-off time."""
    source = _create_origin(spark, arguments)
    sync_args = (arguments.warehouse, arguments.cut_off)
    _write_or_show(
        job_queries.sync_source_changes(spark, source, *sync_args), arguments
    )


def _load_lookups(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the warehouse's four lookup tables from CSV or Parquet files."""
    warehouse = load_lookups(spark, arguments.lookups, arguments.warehouse)
    _write_or_show(summaries.lookup_cells(warehouse), arguments)


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Extract sources, load lookups, build all layers, validate and publish."""
    result = refresh(
        spark,
        _create_origin(spark, arguments),
        arguments.warehouse,
        lookups=arguments.lookups,
        full=arguments.full,
        lookback_days=arguments.lookback_days,
    )
    summaries.fact_loads(spark, result.fact_loads).show(truncate=False)


def _refresh_seasons(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild only the seasons whose data changed in the warehouse's raw tables."""
    changes = refresh_changed_seasons(spark, None, arguments.warehouse)
    _write_or_show(summaries.season_changes(spark, changes), arguments)


def _build(spark: SparkSession, arguments: Arguments) -> None:
    """Build, validate and publish the selected layers or models from the warehouse's raw tables."""
    build(
        spark,
        arguments.warehouse,
        arguments.select,
        full=arguments.full,
        lookback_days=arguments.lookback_days,
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Backfill a range of game dates in all six fact tables."""
    date_range = arguments.first_day, arguments.last_day
    result = backfill(
        spark, arguments.warehouse, *date_range, facts_only=arguments.facts_only
    )
    summaries.fact_repairs(spark, result.fact_loads).show(truncate=False)


def _register(spark: SparkSession, arguments: Arguments) -> None:
    """Register every table in the SQL catalog with a persistent name and a description."""
    table_names = register_warehouse(spark, arguments.warehouse, arguments.prefix)
    _write_or_show(summaries.catalog_entries(spark, table_names), arguments)


def _document(spark: SparkSession, arguments: Arguments) -> None:
    """Write a data dictionary for the star schema."""
    paths = arguments.warehouse, arguments.destination
    _write_or_show(job_queries.warehouse_data_dictionary(spark, *paths), arguments)


def _verify(spark: SparkSession, arguments: Arguments) -> None:
    """Reconcile the warehouse's raw tables with the source and write the mismatched rows."""
    source = _create_origin(spark, arguments)
    paths = (arguments.warehouse, arguments.destination)
    _write_or_show(job_queries.verify_source_snapshot(spark, source, *paths), arguments)


def _resolve(spark: SparkSession, arguments: Arguments) -> None:
    """Deduplicate source tables by key for use as a refresh source; quarantine the other rows."""
    source = _create_origin(spark, arguments)
    _write_or_show(
        job_queries.resolve_source_repeats(spark, source, arguments.destination),
        arguments,
    )


def _check(spark: SparkSession, arguments: Arguments) -> None:
    """Run the data quality assertions and write the failures."""
    _write_or_show(
        job_queries.quality_assertions(spark, arguments.warehouse), arguments
    )


def _integrity(spark: SparkSession, arguments: Arguments) -> None:
    """Write the orphaned fact rows that reference a missing dimension row or game."""
    paths = arguments.warehouse, arguments.destination
    _write_or_show(job_queries.star_schema_integrity(spark, *paths), arguments)


def _audit(spark: SparkSession, arguments: Arguments) -> None:
    """List the keys of fact rows that differ from a full rebuild."""
    _write_or_show(
        audit_drift(open_tables(spark, arguments.warehouse), arguments.facts), arguments
    )


def _reports(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the standard reports as extracts."""
    extract_sizes_df = job_queries.publish_report_extracts(
        spark, arguments.warehouse, arguments.destination, arguments.database
    )
    extract_sizes_df.show(truncate=False)


def _dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Materialize analyses by season, overwriting only the seasons whose results changed."""
    paths = arguments.warehouse, arguments.destination
    _write_or_show(
        job_queries.refresh_dashboard_results(spark, *paths, arguments.analyses),
        arguments,
    )


def _result(spark: SparkSession, arguments: Arguments) -> None:
    """Read an analysis materialized by `dashboard` without recomputing it."""
    _write_or_show(
        read_result(spark, arguments.destination, arguments.name, arguments.scope),
        arguments,
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a warehouse model, report, analysis or ML model by name."""
    _write_or_show(
        QUERIES[arguments.name](spark, arguments.warehouse, **dict(arguments.set)),
        arguments,
    )


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run Spark SQL on the raw tables and models."""
    tokens = set(re.findall(r"\w+", arguments.statement.lower()))
    tables = open_tables(spark, arguments.warehouse)
    tables.create_views(tokens & {*RAW_SCHEMAS, *MODELS, *(tables.warehouse or ())})
    _write_or_show(spark.sql(arguments.statement), arguments)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job that updates a table from new Parquet files in INBOX/<source table>/."""
    job, source_tables, lookup_tables = STREAMS[arguments.job]
    inputs = [
        read_feed(spark, name, f"{arguments.inbox}/{name}") for name in source_tables
    ]
    inputs += [
        partial(_newest, spark, arguments.warehouse, name) for name in lookup_tables
    ]
    job(*inputs, arguments.destination, arguments.every).awaitTermination()


def _retry_shots(spark: SparkSession, arguments: Arguments) -> None:
    """Reprocess shots quarantined by the shot stream whose game has since arrived."""
    games_df = _newest(spark, arguments.warehouse, "conformed_games")
    _write_or_show(retry_unmatched(games_df, arguments.destination), arguments)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact tables fragmented into many small directories by repeated loads or batches."""
    store = Store(spark, arguments.warehouse)
    for name in arguments.tables:
        store.compact(name)
    publish(store)


def _folders(spark: SparkSession, arguments: Arguments) -> None:
    """List the Parquet directories of the latest release, or those it no longer references."""
    store = Store(spark, arguments.warehouse)
    active_paths = (path for name in store for path in store.locations(name))
    for path in store.unused_folders() if arguments.unused else active_paths:
        print(path)


def _newest(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return open_tables(spark, warehouse)[name]


def _create_origin(spark: SparkSession, arguments: Arguments) -> Origin:
    if not (arguments.origin or "").startswith("jdbc:"):
        return open_source(spark, arguments.origin)
    credentials = {
        key: os.getenv(env_var)
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if os.getenv(env_var)
    }
    return DatabaseOrigin(
        spark, arguments.origin, credentials, arguments.namespace, arguments.connections
    )


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.format(arguments.format).option("header", True).save(arguments.output)
    else:
        df.show(arguments.show, truncate=False)


def _option(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    origin_args = argparse.ArgumentParser(add_help=False)
    origin_args.add_argument(
        "--origin",
        default=os.environ.get(ORIGIN_ENV_VAR),
        required=not os.environ.get(ORIGIN_ENV_VAR),
        help=f"a folder of <table>.parquet or a jdbc: URL (default: ${ORIGIN_ENV_VAR})",
    )
    origin_args.add_argument(
        "--namespace", help="the database schema that holds the source tables"
    )
    origin_args.add_argument(
        "--connections", type=int, default=16, help="database connections at once"
    )

    load_args = argparse.ArgumentParser(add_help=False)
    load_args.add_argument(
        "--full", action="store_true", help="rebuild facts instead of upserting"
    )
    load_args.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--output", help="a new folder for the whole result")
    output_args.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )
    output_args.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )

    destination_args = argparse.ArgumentParser(add_help=False)
    destination_args.add_argument(
        "--destination", required=True, help="the folder of the job's tables"
    )

    parser = argparse.ArgumentParser(
        "hoopmart", description="A basketball warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("extract", _extract, warehouse_args, origin_args)
    add_command("sync", _sync, warehouse_args, origin_args, output_args).add_argument(
        "cut_off",
        type=datetime.fromisoformat,
        help="such as 2025-04-01T06:00; UTC by default",
    )
    add_command(
        "verify", _verify, warehouse_args, origin_args, destination_args, output_args
    )
    add_command("resolve", _resolve, origin_args, destination_args, output_args)
    add_command(
        "load-lookups", _load_lookups, warehouse_args, output_args
    ).add_argument("--lookups", required=True, help="the folder of lookup files")
    add_command(
        "refresh", _refresh, warehouse_args, origin_args, load_args
    ).add_argument("--lookups", help="the folder of lookup files (default: the origin)")
    add_command("build", _build, warehouse_args, load_args).add_argument(
        "--select",
        nargs="+",
        default=LAYERS,
        help=f"models, or layers: {', '.join(LAYERS)}",
    )
    add_command("refresh-seasons", _refresh_seasons, warehouse_args, output_args)
    add_command("check", _check, warehouse_args, output_args)
    add_command("integrity", _integrity, warehouse_args, destination_args, output_args)
    add_command("audit", _audit, warehouse_args, output_args).add_argument(
        "--facts", nargs="+", default=AUDITED_FACTS, choices=select_models("fact")
    )
    add_command("register", _register, warehouse_args, output_args).add_argument(
        "--prefix",
        help=f"how the schemas' names start (default: as before, or {DEFAULT_PREFIX})",
    )
    add_command("document", _document, warehouse_args, destination_args, output_args)
    add_command("reports", _reports, warehouse_args, destination_args).add_argument(
        "--database", help="a catalog database to keep one view per report in"
    )
    add_command(
        "dashboard", _dashboard, warehouse_args, destination_args, output_args
    ).add_argument(
        "--analyses", nargs="+", default=PAGES, help=f"default: {', '.join(PAGES)}"
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    add_command(
        "retry-shots", _retry_shots, warehouse_args, destination_args, output_args
    )
    add_command("compact", _compact, warehouse_args).add_argument("tables", nargs="+")
    add_command("folders", _folders, warehouse_args).add_argument(
        "--unused", action="store_true"
    )

    backfill_parser = add_command("backfill", _backfill, warehouse_args)
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)
    backfill_parser.add_argument(
        "--facts-only", action="store_true", help="use the other layers as stored"
    )

    result_parser = add_command("result", _result, destination_args, output_args)
    result_parser.add_argument("name")
    result_parser.add_argument(
        "--scope", help="a season's start year, or `all` for all-time matchups"
    )

    query_parser = add_command("query", _query, warehouse_args, output_args)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument(
        "--set", type=_option, action="append", default=[], metavar="OPTION=VALUE"
    )

    stream_parser = add_command("stream", _stream, warehouse_args, destination_args)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    return parser
