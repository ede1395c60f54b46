"""Register warehouse tables as persistent SQL views, with one schema per layer.

A table's directories change with every load, so each table is exposed as a catalog view over one
release's directories, or over other such views. The schema prefix is stored in the warehouse
metadata, and every job that publishes repoints the views to the new release. Views are replaced one
at a time, each switching from one complete version of its table to the next.

A dry run's files are deleted when its application exits, so it may only replace dry-run views.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from hoopmart.functions.expressions import quoted
from hoopmart.models.catalog import MODELS
from hoopmart.operators.lineage import is_scratch_path
from hoopmart.plans.concurrency import run_concurrently
from hoopmart.sources.origins import open_latest_release
from hoopmart.sources.schemas import LOOKUP_SCHEMAS, RAW_DESCRIPTIONS, SOURCE_SCHEMAS
from hoopmart.sources.store import Store

DEFAULT_PREFIX = "main"
PREFIX_METADATA_KEY = "sql_prefix"
DRY_RUN_PROPERTY = "hoopmart.rehearsal"

_LAYER_SUFFIXES = {
    "staging": "_staging",
    "intermediate": "_intermediate",
    "dimension": "_marts",
    "fact": "_marts",
}
# Schema name suffix for every table to register, in dependency order.
SCHEMA_SUFFIXES = {
    **dict.fromkeys(SOURCE_SCHEMAS, ""),
    **dict.fromkeys(LOOKUP_SCHEMAS, "_seeds"),
    **{
        m.name: _LAYER_SUFFIXES[m.layer]
        for m in MODELS.values()
        if m.layer in _LAYER_SUFFIXES
    },
}


class QualifiedName(NamedTuple):
    schema: str
    table: str

    def __str__(self) -> str:
        return f"{quoted(self.schema)}.{self.table}"


def register_warehouse(
    spark: SparkSession, warehouse: str, prefix: str | None = None
) -> list[QualifiedName]:
    """Register a published warehouse's tables as views, which later jobs keep up to date.

    `prefix` defaults to the previously registered prefix, or `main` if there is none. Other catalog
    objects are not modified.
    """
    store = open_latest_release(spark, warehouse)
    prefix = prefix or store.notes.get(PREFIX_METADATA_KEY, DEFAULT_PREFIX)
    view_names = _register_views(store, prefix)
    if store.notes.get(PREFIX_METADATA_KEY) != prefix:
        store.notes[PREFIX_METADATA_KEY] = prefix
        store.publish()
    return view_names


def publish(draft: Store) -> None:
    """Publish a release and update the catalog views if the warehouse is registered."""
    draft.publish()
    if PREFIX_METADATA_KEY in draft.notes:
        _register_views(draft, draft.notes[PREFIX_METADATA_KEY])


def create_schema(store: Store, schema: str) -> None:
    """Create a schema if it is missing. Views store no files, but the catalog needs a location."""
    location = f"{store.root.uri()}/schemas/{schema}"
    store.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {location!r}"
    )


def replace_view(
    spark: SparkSession,
    name: str,
    description: str,
    statement: str,
    is_rehearsal: bool = False,
) -> None:
    properties = f"TBLPROPERTIES ('{DRY_RUN_PROPERTY}' = true)" if is_rehearsal else ""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {description!r} {properties} AS {statement}"
    )


def check_no_persistent_names(spark: SparkSession, prefix: str) -> None:
    """Raise if any warehouse view name under `prefix` exists and was not created by a dry run."""
    for table, suffix in SCHEMA_SUFFIXES.items():
        name = str(QualifiedName(prefix + suffix, table))
        if not spark.catalog.tableExists(name):
            continue
        if DRY_RUN_PROPERTY not in dict(
            spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        ):
            raise ValueError(
                f"A rehearsal may not replace {name}: give a lasting warehouse or another prefix"
            )


def _register_views(store: Store, prefix: str) -> list[QualifiedName]:
    if is_dry_run := is_scratch_path(store.spark, store.root.path):
        check_no_persistent_names(store.spark, prefix)
    register_view = partial(replace_view, store.spark, is_rehearsal=is_dry_run)
    view_names, steps, deps = {}, {}, {}
    for table, suffix in SCHEMA_SUFFIXES.items():
        model = MODELS.get(table)
        if table in store:
            statement = store.statement(table)
        elif model and model.statement and view_names.keys() >= set(model.inputs):
            statement = model.statement(
                *(str(view_names[source]) for source in model.inputs)
            )
            deps[table] = model.inputs
        else:
            continue
        view_names[table] = QualifiedName(prefix + suffix, table)
        description = model.description if model else RAW_DESCRIPTIONS[table]
        steps[table] = partial(
            register_view, str(view_names[table]), description, statement
        )
    for schema in {name.schema for name in view_names.values()}:
        create_schema(store, schema)
    run_concurrently(store.spark, steps, deps)
    return list(view_names.values())
