"""Jobs that load the warehouse.

Each job writes to a private draft of the next release and publishes it as its last step. Readers
never see the output of a failed or cancelled job, and a retry gives the same result as an
uninterrupted run.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from hoopmart.models.catalog import (
    BUCKETED_SOURCES,
    CLUSTER_BY_GAME,
    LAYERS,
    LEDGERS,
    LOOKBACK_DAYS,
    MODELS,
    Model,
    select_models,
    include_required_ledgers,
)
from hoopmart.models.tables import DateRange, Tables
from hoopmart.operators.assertions import AssertionObserver
from hoopmart.operators.lineage import scratch_scope
from hoopmart.operators.sizing import estimate_input_bytes
from hoopmart.plans.concurrency import run_concurrently
from hoopmart.plans.incremental import FactLoad, FactRepair, load_fact, repair_fact
from hoopmart.plans.quality import ASSERTIONS, CheckResult, check_table
from hoopmart.plans.seasonal import (
    DIGESTED_MODELS,
    DIGESTS_METADATA_KEY,
    SEASONAL_MODELS,
    Digest,
    SeasonChange,
    SeasonRebuild,
    compare_seasons,
    compute_season_digests,
)
from hoopmart.plans.sql_catalog import publish
from hoopmart.plans.synchronization import CUT_OFF_METADATA_KEY
from hoopmart.session import COPARTITIONED_JOIN_CONF, under_settings
from hoopmart.sources.clustering import choose_bucket_count, get_bucket_split_conf
from hoopmart.sources.origins import (
    DatabaseOrigin,
    Origin,
    open_destination,
    open_source,
    get_read_dependencies,
)
from hoopmart.sources.schemas import LOOKUP_SCHEMAS, SOURCE_SCHEMAS
from hoopmart.sources.store import BUCKETS_METADATA_KEY, Store

log = logging.getLogger(__name__)

# The source table whose size determines the bucket count.
LARGEST_BUCKETED_SOURCE = "player_game_basic_stats"

FactLoader = Callable[[Tables, Model], FactLoad | FactRepair]
ModelBuilder = Callable[[Model, AssertionObserver], FactLoad | FactRepair | None]


@dataclass(frozen=True)
class BuildResult:
    """The published tables, fact load results and data quality check results of a build."""

    tables: Tables
    fact_loads: list[FactLoad | FactRepair]
    checks: list[CheckResult]


def extract_sources(spark: SparkSession, origin: Origin | str, warehouse: str) -> Store:
    """Overwrite the warehouse's seven raw tables with full, unmodified copies of the sources."""
    return _publish_copies(spark, open_source(spark, origin), SOURCE_SCHEMAS, warehouse)


def load_lookups(
    spark: SparkSession, lookup_source: Origin | str, warehouse: str
) -> Store:
    """Overwrite the four lookup tables from a directory of manually maintained files."""
    return _publish_copies(
        spark, open_source(spark, lookup_source), LOOKUP_SCHEMAS, warehouse
    )


def refresh(
    spark: SparkSession,
    origin: Origin | str,
    warehouse: str,
    *,
    lookups: Origin | str | None = None,
    full: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
) -> BuildResult:
    """Extract the sources, load the lookups, build every layer, validate the result and publish it.

    Staging, intermediate and dimension models are always rebuilt. Facts are upserted by key over a
    lookback window, unless `full` is set, which drops every existing table except the ledgers of
    generated IDs. `lookups` defaults to `origin`.
    """
    sources = _open_origins(spark, origin, lookups)
    draft = open_destination(spark, warehouse, sources.values())
    if full:
        draft.forget(*set(draft).difference(LEDGERS))
    load = partial(load_fact, lookback_days=lookback_days)
    return _run_and_publish(Tables(draft, draft), sources, MODELS, load)


def refresh_changed_seasons(
    spark: SparkSession,
    origin: Origin | str | None,
    warehouse: str,
    *,
    lookups: Origin | str | None = None,
) -> list[SeasonChange]:
    """Rebuild only the seasons whose inputs changed, with the same result as a full refresh.

    This applies to the percentile, intermediate and fact models. Dimensions, ledgers and the
    labelled staging tables are rebuilt in full. If `origin` is None, the existing raw tables are
    used. Every season is rebuilt on the first run, and on the first run after any other build type.
    """
    sources = {} if origin is None else _open_origins(spark, origin, lookups)
    draft = open_destination(spark, warehouse, sources.values())
    tables = Tables(draft, draft)
    build_full_model = partial(_build_model, tables, load_fact)
    _run_build(tables, sources, DIGESTED_MODELS, build_full_model)

    previous_digests = [
        Digest(*entry) for entry in draft.notes.get(DIGESTS_METADATA_KEY, [])
    ]
    draft.notes[DIGESTS_METADATA_KEY] = compute_season_digests(tables)
    changes = compare_seasons(previous_digests, draft.notes[DIGESTS_METADATA_KEY])
    rebuild = SeasonRebuild(
        draft, [c.season_start_year for c in changes if c.is_rebuilt]
    )
    if not previous_digests:
        draft.forget(*SEASONAL_MODELS)

    def build_model(model: Model, witness: AssertionObserver) -> None:
        if previous_digests and model.name in SEASONAL_MODELS:
            rebuild.replace(model)
        else:
            build_full_model(model, witness)

    _run_build(
        tables,
        {},
        [name for name in MODELS if name not in DIGESTED_MODELS],
        build_model,
    )
    publish(draft)
    log.info("Published release %d of %s", draft.release_number, draft.root.path)
    return changes


def build(
    spark: SparkSession,
    warehouse: str,
    select: Iterable[str] = LAYERS,
    *,
    origin: Origin | str | None = None,
    full: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
) -> BuildResult:
    """Build, validate and publish the selected layers or models (all by default).

    Unselected inputs are read from storage if materialized, and computed on the fly otherwise. Raw
    data comes from the warehouse's raw tables, or directly from `origin` if given. `origin` only
    affects materialized models, since readers always compute views from the warehouse's raw tables.
    """
    selected = include_required_ledgers(select_models(*select))
    raw_source = None if origin is None else open_source(spark, origin)
    draft = open_destination(spark, warehouse, [raw_source])
    if full:
        draft.forget(*set(selected).difference(LEDGERS))
    load = partial(load_fact, lookback_days=lookback_days)
    return _run_and_publish(Tables(raw_source or draft, draft), {}, selected, load)


def backfill(
    spark: SparkSession,
    warehouse: str,
    start: date,
    end: date,
    *,
    facts_only: bool = False,
) -> BuildResult:
    """Backfill all six fact tables to match a full build for games in an inclusive date range.

    This picks up late-arriving rows, corrections and deletions that the lookback window missed. The
    other layers are first rebuilt from the raw tables; set `facts_only` to skip that step if they
    are already up to date.
    """
    if start > end:
        raise ValueError(f"The range from {start} to {end} holds no day")
    draft = Store(spark, warehouse)
    if missing := [name for name in select_models("fact") if name not in draft]:
        raise LookupError(
            f"{draft.root.path} needs a refresh first; it lacks {missing}"
        )
    repair = partial(repair_fact, days=DateRange(start, end))
    selected = select_models("fact") if facts_only else MODELS
    return _run_and_publish(Tables(draft, draft), {}, selected, repair)


def _open_origins(
    spark: SparkSession, origin: Origin | str, lookups: Origin | str | None
) -> dict[str, Origin]:
    sources = dict.fromkeys(SOURCE_SCHEMAS, open_source(spark, origin))
    return sources | dict.fromkeys(
        LOOKUP_SCHEMAS, open_source(spark, lookups or origin)
    )


def _publish_copies(
    spark: SparkSession, origin: Origin, names: Iterable[str], root: str
) -> Store:
    draft = open_destination(spark, root, [origin])
    sources = dict.fromkeys(names, origin)
    steps = _create_copy_steps(
        draft, sources, {name: AssertionObserver([]) for name in sources}
    )
    run_concurrently(spark, steps, get_read_dependencies(sources))
    publish(draft)
    return draft


def _create_copy_steps(
    draft: Store,
    sources: Mapping[str, Origin],
    observers: Mapping[str, AssertionObserver],
) -> dict[str, Callable[[], None]]:
    """Return one copy step per table. A source extract resets the bucket count and sync cut-off."""
    if LARGEST_BUCKETED_SOURCE in sources:
        origin = sources[LARGEST_BUCKETED_SOURCE]
        has_size = not isinstance(origin, DatabaseOrigin)
        size_bytes = (
            estimate_input_bytes(origin.read(LARGEST_BUCKETED_SOURCE))
            if has_size
            else None
        )
        draft.notes[BUCKETS_METADATA_KEY] = choose_bucket_count(draft.spark, size_bytes)
        draft.notes.pop(CUT_OFF_METADATA_KEY, None)

    def copy_table(name: str) -> None:
        clustering = CLUSTER_BY_GAME if name in BUCKETED_SOURCES else None
        split_conf = get_bucket_split_conf(draft.spark) if clustering else {}
        with under_settings(sources[name].read(name), split_conf) as df:
            draft.overwrite(name, observers[name].watch(df), clustering=clustering)
        log.info("Copied %s", name)

    return {name: partial(copy_table, name) for name in sources}


def _build_model(
    tables: Tables, load: FactLoader, model: Model, witness: AssertionObserver
) -> FactLoad | FactRepair | None:
    if model.load_key:
        result = load(tables, model)
        log.info("Loaded %s", result)
        return result
    if model.stored:
        with (
            scratch_scope(tables.warehouse.spark),
            under_settings(
                tables.derive(model.name, to_store=True), COPARTITIONED_JOIN_CONF
            ) as df,
        ):
            observed_df = witness.watch(df)
            tables.warehouse.overwrite(
                model.name, observed_df, model.partition_by, model.clustering
            )
        log.info("Built %s", model.name)
    else:
        tables.warehouse.forget(model.name)
    return None


def _run_and_publish(
    tables: Tables,
    sources: Mapping[str, Origin],
    selected: Collection[str],
    load: FactLoader,
) -> BuildResult:
    """Build and publish, invalidating the season digests because this build does not track them."""
    draft = tables.warehouse
    result = _run_build(tables, sources, selected, partial(_build_model, tables, load))
    draft.notes.pop(DIGESTS_METADATA_KEY, None)
    publish(draft)
    log.info("Published release %d of %s", draft.release_number, draft.root.path)
    return result


def _run_build(
    tables: Tables,
    sources: Mapping[str, Origin],
    selected: Collection[str],
    builder: ModelBuilder,
) -> BuildResult:
    """Copy, build and validate each table in the draft as soon as its dependencies are ready."""
    draft = tables.warehouse
    observers = {
        name: AssertionObserver(ASSERTIONS.get(name, []))
        for name in (*sources, *MODELS)
    }
    steps = _create_copy_steps(draft, sources, observers)
    deps = get_read_dependencies(sources)
    for name, model in MODELS.items():
        # Unselected models become no-op steps so that transitive dependencies are preserved.
        build_step = partial(builder, model, observers[name])
        steps[name] = build_step if name in selected else lambda: None
        deps[name] = (model.stored_form or model).inputs
    tables_to_check = [
        name for name in ASSERTIONS if name in sources or name in selected
    ]
    for name in tables_to_check:
        steps[f"check {name}"] = partial(
            check_table, tables, draft, name, observers[name]
        )
        deps[f"check {name}"] = [name]

    results = run_concurrently(draft.spark, steps, deps)
    return BuildResult(
        tables,
        fact_loads=[results[name] for name in selected if MODELS[name].load_key],
        checks=[
            result for name in tables_to_check for result in results[f"check {name}"]
        ],
    )
