"""Look up raw tables and models by name."""

from collections.abc import Iterable, Sequence
from datetime import date
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.dates import season_year_expr
from hoopmart.models.catalog import MODELS
from hoopmart.operators.aggregation import get_latest_period
from hoopmart.operators.lineage import materialize
from hoopmart.operators.pruning import prefilter_by_keys
from hoopmart.sources.origins import FileSource, Origin
from hoopmart.sources.schemas import RAW_SCHEMAS
from hoopmart.sources.store import Store

SEASON_COLUMN = "season_start_year"


class DateRange(NamedTuple):
    """An inclusive range of game dates from `first` to `last`."""

    first: date
    last: date = date.max

    def condition(self) -> str:
        return f"game_date BETWEEN DATE '{self.first}' AND DATE '{self.last}'"

    def cut(self, input_dfs: Sequence[DataFrame]) -> list[DataFrame]:
        """Filter a fact table's inputs to the rows needed for this date range.

        Inputs with `game_date` are filtered by date, with partition pruning on season. Inputs with
        only `game_id` are prefiltered to the games in the range, regardless of when their rows
        arrived. Lookup tables are not filtered.
        """
        first_season, last_season = (season_year_expr(f"DATE '{day}'") for day in self)
        date_filter = f"{SEASON_COLUMN} BETWEEN {first_season} AND {last_season} AND {self.condition()}"
        filtered_dfs = {
            df: df.filter(date_filter) for df in input_dfs if "game_date" in df.columns
        }
        game_ids_df = next(
            df for df in filtered_dfs.values() if "game_id" in df.columns
        ).select("game_id")

        def filter_by_game_id(df: DataFrame) -> DataFrame:
            return prefilter_by_keys(df, game_ids_df) if "game_id" in df.columns else df

        return [
            filtered_dfs[df] if df in filtered_dfs else filter_by_game_id(df)
            for df in input_dfs
        ]


class Tables:
    """Lazily resolves table names to DataFrames.

    Raw tables come from `raw`, which may be the warehouse itself. A model is read from `warehouse`
    if it is stored there, and derived from its inputs otherwise.
    """

    def __init__(self, raw: Origin, warehouse: Store | None = None):
        self.raw = raw
        self.warehouse = warehouse
        self._plans: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}
        self._stored_anew: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        # Jobs read from multiple threads; the lock ensures they share one plan per table.
        with self._locks.setdefault(name, Lock()):
            if name not in self._plans:
                self._plans[name] = self._resolve(name)
        return self._plans[name]

    def pick(self, *names: str) -> list[DataFrame]:
        """Return the named tables in order, for unpacking as arguments."""
        return [self[name] for name in names]

    def is_stored(self, name: str) -> bool:
        return self.warehouse is not None and name in self.warehouse

    def derive(
        self, name: str, days: DateRange | None = None, *, to_store: bool = False
    ) -> DataFrame:
        """Compute a model from its inputs, even if a stored copy exists.

        `days` limits a fact table to a date range. Each fact row depends only on input rows of the
        same date, so the filter is pushed down to the inputs. `to_store` returns the model in the
        form persisted in the warehouse.
        """
        if name not in MODELS:
            raise LookupError(f"There is no model named {name!r}")
        model = MODELS[name]
        if days and not model.load_key:
            raise ValueError(
                f"Only facts can be derived for some days, and {name} is none"
            )
        if model.fused and not self.is_stored(model.inputs[0]):
            model = model.fused
        elif model.stored_form and to_store:
            model = model.stored_form
            self._stored_anew.add(name)
        elif model.keyed and model.inputs[0] in self._stored_anew:
            model = model.keyed
        input_dfs = list(map(self._as_input, model.inputs))
        if model.is_ledger:
            return model.build(
                *input_dfs, self.warehouse.read(name) if self.is_stored(name) else None
            )
        return model.build(*(days.cut(input_dfs) if days else input_dfs))

    def latest_season(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Return `columns` of an intermediate table for its latest non-empty season.

        A stored table is read from that season's partition. Otherwise the table is derived one
        season at a time and materialized so that its joins run only once.
        """
        if self.is_stored(name):
            seasons = self.warehouse.partitions(name, SEASON_COLUMN)
        else:
            # Safe to collect: there is only one row per season.
            seasons = [
                row[0]
                for row in self["resolved_games"]
                .select(SEASON_COLUMN)
                .distinct()
                .collect()
            ]

        def load_season(season: int | None) -> DataFrame:
            if self.is_stored(name):
                return self.warehouse.read(name, {SEASON_COLUMN: [str(season)]}).select(
                    *columns
                )
            season_tables = SingleSeasonTables(self.raw, self.warehouse, season)
            return materialize(season_tables.only(season_tables[name]).select(*columns))

        return get_latest_period(
            load_season, [int(season) for season in seasons if season is not None]
        )

    def create_views(self, names: Iterable[str] = MODELS) -> None:
        """Register each table as a temporary view with the same name."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def _resolve(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.raw.read(name)
        return self.warehouse.read(name) if self.is_stored(name) else self.derive(name)

    def _as_input(self, name: str) -> DataFrame:
        if name in MODELS and MODELS[name].stored_form and self.is_stored(name):
            return self.warehouse.read(name, internal=True)
        return self[name]


class SingleSeasonTables(Tables):
    """Resolves tables with the games filtered to a single season.

    That season's rows and percentiles match a full build, without computing the other seasons.
    """

    def __init__(self, raw: Origin, warehouse: Store | None, season: int | None):
        super().__init__(raw, warehouse)
        self._season = season

    def only(self, df: DataFrame) -> DataFrame:
        return df.filter(df[SEASON_COLUMN] == self._season)

    def _resolve(self, name: str) -> DataFrame:
        df = super()._resolve(name)
        return self.only(df) if name in ("stg_games", "resolved_games") else df


def open_tables(spark: SparkSession, location: str | Tables) -> Tables:
    """Open the latest warehouse release at `location`, falling back to a directory of raw tables.

    An existing `Tables` instance is returned as is, so several queries can read the same release.
    """
    if isinstance(location, Tables):
        return location
    warehouse = Store(spark, location)
    if warehouse.release_number:
        return Tables(warehouse, warehouse)
    return Tables(FileSource(spark, location))
