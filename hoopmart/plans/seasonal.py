"""Detect the seasons whose inputs have changed and rebuild only those.

A lookback window misses late-arriving rows, old corrections and deletions, while a full refresh
reprocesses all history. A season's percentile, intermediate and fact models depend only on that
season's source rows and the lookups. Each input is therefore reduced to one digest per season,
stored in the release metadata, and seasons with unchanged digests keep their files. Change
detection does not rely on timestamps.

Rows with a null season are rare, but can come from the unconformed games of any season, so they are
rebuilt whenever any input changes.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoopmart.functions.dates import season_year_expr, get_season_year
from hoopmart.models.catalog import BUCKETED_SOURCES, Model, select_models
from hoopmart.models.intermediate.games import IS_CONFORMED, SEASON_VALIDITY_COLUMNS
from hoopmart.models.staging.shots import with_game_date
from hoopmart.models.tables import SEASON_COLUMN, Tables
from hoopmart.operators.comparison import digest_by
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.membership import filter_bloom_matches
from hoopmart.operators.sizing import broadcast_if_small
from hoopmart.plans.stored_facts import StoredFact
from hoopmart.session import COPARTITIONED_JOIN_CONF, under_settings
from hoopmart.sources.schemas import AUDIT_TIMESTAMP_COLUMNS
from hoopmart.sources.store import Store

DIGESTS_METADATA_KEY = "season_digests"

# Models needed to compute the digests, followed by the models that are rebuilt per season.
DIGESTED_MODELS = ("resolved_games", "dim_players")
THRESHOLD_MODELS = ("stg_season_thresholds", "stg_team_season_thresholds")
INTERMEDIATE_MODELS = select_models("intermediate")
SEASONAL_MODELS = (*THRESHOLD_MODELS, *INTERMEDIATE_MODELS, *select_models("fact"))

# Inputs of the seasonal models that grow with history.
FILTERED_BY_SEASON = ("stg_games", "stg_player_shot_charts", *INTERMEDIATE_MODELS)
FILTERED_BY_GAME = (*BUCKETED_SOURCES, "stg_team_game_adv_stats")

# Lookup columns read by the seasonal models. A change to these affects every season.
LOOKUP_COLUMNS = {
    "team_maps": ("team_abbr", "full_name", *SEASON_VALIDITY_COLUMNS),
    "arena_maps": ("arena_name", "city"),
    "arena_mappings": ("arena_name", "city"),
}


class Digest(NamedTuple):
    """Row count and digest of one input for one season (None for lookups and undated rows)."""

    input_name: str
    season: int | None
    row_count: int
    digest: str


class SeasonChange(NamedTuple):
    """A season's previous and current counts of active source rows, and its changed inputs."""

    season_start_year: int | None
    source_rows_before: int
    source_rows: int
    changed_inputs: list[str]
    is_rebuilt: bool


def compute_season_digests(tables: Tables) -> list[Digest]:
    """Compute one digest per input and season, scanning each source once.

    Only partial digests (one per game, or per shooter and season) are shuffled.
    """

    def read_active(name: str) -> DataFrame:
        return tables[name].filter("deleted_at IS NULL").drop(*AUDIT_TIMESTAMP_COLUMNS)

    games_df, players_df = tables.pick(*DIGESTED_MODELS)
    game_seasons_df = broadcast_if_small(games_df.select("game_id", SEASON_COLUMN))
    partial_digests = {
        name: digest_by(read_active(name), ["game_id"]).join(game_seasons_df, "game_id")
        for name in BUCKETED_SOURCES
    }
    # Include the player key: it is assigned with a shooter's first box score, in any season.
    shooters_df = digest_by(
        with_game_date(read_active("player_shot_charts")), [SEASON_COLUMN, "player_id"]
    )
    partial_digests["player_shot_charts"] = lookup_join(
        shooters_df, players_df.drop("player_name"), "player_id"
    )

    digests = {
        name: digest_by(df, [SEASON_COLUMN], "row_count")
        for name, df in partial_digests.items()
    }
    digests["games"] = digest_by(games_df, [SEASON_COLUMN])
    for name, columns in LOOKUP_COLUMNS.items():
        lookup_df = tables[name].selectExpr(*columns, f"int(NULL) AS {SEASON_COLUMN}")
        digests[name] = digest_by(lookup_df, [SEASON_COLUMN])
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS input_name", "*") for name, df in digests.items()
    )
    # Safe to collect: there is only one row per input and season.
    return [Digest(*row) for row in reduce(DataFrame.unionByName, tagged_dfs).collect()]


def compare_seasons(
    previous: Collection[Digest], current: Collection[Digest]
) -> list[SeasonChange]:
    """Return a `SeasonChange` for each season in either run, oldest first and null season last."""
    changed_digests = set(previous) ^ set(current)

    def summarize_season(season: int | None) -> SeasonChange:
        row_counts = (
            sum(
                d.row_count for d in digests if d.season == season and not _is_lookup(d)
            )
            for digests in (previous, current)
        )
        changed_inputs = sorted(
            {
                d.input_name
                for d in changed_digests
                if d.season == season or _is_lookup(d)
            }
        )
        is_rebuilt = bool(changed_digests if season is None else changed_inputs)
        return SeasonChange(season, *row_counts, changed_inputs, is_rebuilt)

    seasons = sorted({digest.season for digest in (*previous, *current)} - {None})
    return [summarize_season(season) for season in (*seasons, None)]


class SeasonRebuild(Tables):
    """Overwrites selected seasons of the `SEASONAL_MODELS` in a draft. None selects undated rows.

    Models are computed from only the rows those seasons need. Dated inputs are filtered by season,
    and a Bloom filter on game ID drops other games' line scores and box scores before any shuffle.
    """

    def __init__(self, draft: Store, seasons: Collection[int | None]):
        super().__init__(draft, draft)
        self._seasons = set(seasons)
        games_filter = f"{self._is_wanted()} OR ({IS_CONFORMED}) IS NOT TRUE"
        self._games = draft.read("resolved_games").filter(games_filter)
        self._game_count = self._games.count()

    def replace(self, model: Model) -> None:
        """Rebuild the selected seasons of one model. Its inputs must already be up to date."""
        if not self._seasons:
            return
        draft, name = self.warehouse, model.name
        df = self.derive(name, to_store=True)
        if model.load_key:
            fact = StoredFact(draft, model)
            months = [
                month
                for month in fact.months()
                if _month_to_season(month) in self._seasons
            ]
            fact.replace_months(
                df.filter(self._is_wanted(season_year_expr("game_date"))), months
            )
        elif model.partition_by:
            partition_values = [
                None if season is None else str(season) for season in self._seasons
            ]
            draft.forget_partitions(name, {SEASON_COLUMN: partition_values})
            with under_settings(
                df.filter(self._is_wanted()), COPARTITIONED_JOIN_CONF
            ) as rebuilt_df:
                draft.append(name, rebuilt_df)
        else:
            unchanged_df = draft.read(name).filter(f"({self._is_wanted()}) IS NOT TRUE")
            draft.overwrite(name, unchanged_df.unionByName(df))

    def _as_input(self, name: str) -> DataFrame:
        if name == "resolved_games":
            return self._games
        df = super()._as_input(name)
        if name in FILTERED_BY_GAME:
            return filter_bloom_matches(
                df, self._games.select("game_id"), self._game_count
            )
        return df.filter(self._is_wanted()) if name in FILTERED_BY_SEASON else df

    def _is_wanted(self, season_expr: str = SEASON_COLUMN) -> str:
        years = ", ".join(map(str, sorted(self._seasons - {None}))) or "NULL"
        return f"{season_expr} IN ({years}) OR {season_expr} IS NULL AND {None in self._seasons}"


def _is_lookup(digest: Digest) -> bool:
    return digest.input_name in LOOKUP_COLUMNS


def _month_to_season(month: str | None) -> int | None:
    return month and get_season_year(date.fromisoformat(month))
