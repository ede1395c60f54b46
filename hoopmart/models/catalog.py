"""The model registry: each model's dependencies and materialization settings."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from hoopmart.models import dimensions, facts
from hoopmart.models.intermediate import free_throws, performance
from hoopmart.models.intermediate import games as coded_games
from hoopmart.models.intermediate import shots as matched_shots
from hoopmart.models.staging import games, player_seasons, players, shots, teams
from hoopmart.sources.clustering import Clustering
from hoopmart.sources.store import Partitioning

# A model's name prefix determines its layer. Other models are shared building blocks.
LAYER_PREFIXES = {
    "stg": "staging",
    "int": "intermediate",
    "dim": "dimension",
    "fct": "fact",
}
SHARED_LAYER = "shared"

# Lookback window for incremental loads, measured from the latest game in a fact table.
LOOKBACK_DAYS = 30

# Queries filter on one season at a time, and incremental loads touch only the last few months.
PARTITION_BY_SEASON = {"season_start_year": "season_start_year"}
MONTH_COLUMN = "game_month"
PARTITION_BY_MONTH = {
    "season_key": "season_key",
    MONTH_COLUMN: "trunc(game_date, 'month')",
}

# Line scores and box scores are joined by game, while shot chart queries filter on one player.
CLUSTER_BY_GAME = Clustering("game_id", bucketed=True)
CLUSTER_BY_PLAYER = Clustering("player_id")
BUCKETED_SOURCES = """
    line_scores team_game_basic_stats team_game_adv_stats player_game_basic_stats
    player_game_adv_stats
""".split()


@dataclass(frozen=True)
class Model:
    """A table or view built from `inputs`. Its name and description come from `build`.

    Attributes:
        statement: For a view, returns the equivalent SQL given the names of its inputs.
        fused: For a fact, a variant that produces the same rows directly from upstream models.
            Used when the first input is not materialized, to avoid computing it.
        stored_form: For a table, the variant written to the warehouse: the same rows, with
            internal columns added.
        keyed: For a fact, a variant that reads dimension keys from the internal columns of its
            first input. Valid only in the build that wrote that input, since the dimensions may
            change afterwards.
        is_ledger: Whether `build` also takes the model's last stored state, or None.
        own_id: For a fact, a SQL expression for the id of rows whose load key is not derived
            from their game id.
        written_in_place: Whether a fact is large enough for each task to write well-sized files
            without repartitioning.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    stored: bool
    partition_by: Partitioning = field(default_factory=dict)
    load_key: str | None = None
    statement: Callable[..., str] | None = None
    fused: "Model | None" = None
    stored_form: "Model | None" = None
    keyed: "Model | None" = None
    clustering: Clustering | None = None
    is_ledger: bool = False
    own_id: str | None = None
    written_in_place: bool = False

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def layer(self) -> str:
        return LAYER_PREFIXES.get(self.name.partition("_")[0], SHARED_LAYER)

    @property
    def description(self) -> str:
        return self.build.__doc__.partition("\n")[0]


def view(
    build: Callable[..., DataFrame], *inputs: str, sql: Callable | None = None
) -> Model:
    """Define a model that is not materialized and is recomputed on every read."""
    return Model(build, inputs, stored=False, statement=sql)


def table(
    build: Callable[..., DataFrame],
    *inputs: str,
    by: Partitioning | None = None,
    **options,
) -> Model:
    """Define a model that is fully rebuilt on every refresh."""
    return Model(build, inputs, stored=True, partition_by=by or {}, **options)


def ledger_model(build: Callable[..., DataFrame], *inputs: str, **options) -> Model:
    """Define a stateful model that builds on its previous state, even during a full refresh."""
    return Model(build, inputs, stored=True, is_ledger=True, **options)


def fact_model(
    build: Callable[..., DataFrame], *inputs: str, key: str, **options
) -> Model:
    """Define a model that an incremental refresh upserts by `key`."""
    return Model(
        build,
        inputs,
        stored=True,
        partition_by=PARTITION_BY_MONTH,
        load_key=key,
        **options,
    )


_SHOT_SOURCES = (
    "stg_player_shot_charts",
    "conformed_games",
    "stg_player_game_basic_stats",
)
_ATTEMPT_SOURCES = (*_SHOT_SOURCES, "reassigned_free_throws")
_PLAYER_GAME_SOURCES = (
    "stg_player_game_basic_stats",
    "stg_player_game_adv_stats",
    "stg_season_thresholds",
    "resolved_games",
    "team_maps",
)

# Topological order: every model comes after its inputs.
_BUILD_ORDER = [
    view(games.stg_line_scores, "line_scores", sql=games.LINE_SCORES_VIEW.statement),
    view(games.stg_games, "games", "stg_line_scores", sql=games.stg_games_statement),
    view(
        players.stg_player_game_basic_stats,
        "player_game_basic_stats",
        sql=players.BOX_SCORES_VIEW.statement,
    ),
    view(
        players.stg_player_game_adv_stats,
        "player_game_adv_stats",
        sql=players.ADVANCED_STATS_VIEW.statement,
    ),
    table(
        player_seasons.stg_season_thresholds, "stg_player_game_adv_stats", "stg_games"
    ),
    view(
        player_seasons.player_season_metrics,
        "stg_player_game_adv_stats",
        "stg_games",
        "stg_season_thresholds",
    ),
    table(player_seasons.stg_player_season_tiers, "player_season_metrics"),
    table(player_seasons.stg_player_season_flags, "player_season_metrics"),
    view(
        teams.stg_team_game_basic_stats,
        "team_game_basic_stats",
        sql=teams.BOX_SCORES.statement,
    ),
    table(teams.stg_team_season_thresholds, "team_game_adv_stats", "stg_games"),
    table(
        teams.stg_team_game_adv_stats,
        "team_game_adv_stats",
        "stg_games",
        "stg_team_season_thresholds",
        clustering=CLUSTER_BY_GAME,
    ),
    view(
        shots.stg_player_shot_charts,
        "player_shot_charts",
        sql=shots.SHOTS_VIEW.statement,
    ),
    table(coded_games.resolved_games, "stg_games", "team_maps", by=PARTITION_BY_SEASON),
    view(coded_games.conformed_games, "resolved_games"),
    view(coded_games.located_games, "conformed_games", "arena_maps"),
    view(
        matched_shots.match_shots_to_games, "stg_player_shot_charts", "conformed_games"
    ),
    table(
        performance.int_team_performance,
        "stg_team_game_basic_stats",
        "stg_team_game_adv_stats",
        "resolved_games",
        "team_maps",
        by=PARTITION_BY_SEASON,
    ),
    table(dimensions.dim_arenas, "arena_mappings"),
    table(
        performance.int_player_performance,
        *_PLAYER_GAME_SOURCES,
        by=PARTITION_BY_SEASON,
        stored_form=view(
            facts.player_games_with_arenas,
            "located_games",
            "dim_arenas",
            *_PLAYER_GAME_SOURCES,
        ),
    ),
    table(
        coded_games.int_games_enriched,
        "located_games",
        "int_team_performance",
        by=PARTITION_BY_SEASON,
    ),
    ledger_model(free_throws.issued_free_throws, "stg_player_game_basic_stats"),
    ledger_model(
        free_throws.reassigned_free_throws,
        "issued_free_throws",
        stored_form=ledger_model(
            free_throws.reassigned_after_screening, "issued_free_throws"
        ),
    ),
    table(dimensions.dim_players, "stg_player_game_basic_stats", "stg_games"),
    table(
        matched_shots.int_player_shots_enriched,
        *_ATTEMPT_SOURCES,
        by=PARTITION_BY_SEASON,
        clustering=CLUSTER_BY_PLAYER,
        stored_form=view(
            matched_shots.attempts_with_shooters, *_ATTEMPT_SOURCES, "dim_players"
        ),
    ),
    table(dimensions.dim_teams, "team_maps"),
    table(dimensions.dim_seasons, "conformed_games"),
    table(dimensions.dim_dates, "stg_games"),
    table(dimensions.dim_shot_zones, "stg_player_shot_charts"),
    table(dimensions.dim_player_game_archetypes, "int_player_performance"),
    fact_model(
        facts.fct_game_results, "int_games_enriched", "dim_arenas", key="game_key"
    ),
    fact_model(
        facts.fct_team_game_stats,
        "int_team_performance",
        "located_games",
        "dim_arenas",
        key="team_game_key",
        written_in_place=True,
    ),
    fact_model(
        facts.fct_player_game_stats,
        "int_player_performance",
        "located_games",
        "dim_arenas",
        "dim_seasons",
        key="player_game_key",
        written_in_place=True,
        keyed=view(
            facts.player_game_stats_from_keys, "int_player_performance", "dim_seasons"
        ),
    ),
    fact_model(
        facts.fct_quarter_scoring,
        "stg_line_scores",
        "conformed_games",
        "dim_teams",
        key="quarter_scoring_key",
        written_in_place=True,
    ),
    fact_model(
        facts.fct_player_shots,
        "int_player_shots_enriched",
        key="shot_key",
        own_id="IF(is_free_throw, NULL, shot_id)",
        written_in_place=True,
        fused=view(facts.player_shots_from_staging, *_ATTEMPT_SOURCES, "dim_players"),
    ),
    fact_model(
        facts.fct_player_game_shooting,
        "int_player_shots_enriched",
        "dim_players",
        key="player_game_shooting_key",
        written_in_place=True,
        keyed=view(facts.player_game_shooting_from_keys, "int_player_shots_enriched"),
        fused=view(
            facts.player_game_shooting_from_staging, *_SHOT_SOURCES, "dim_players"
        ),
    ),
]

MODELS = {model.name: model for model in _BUILD_ORDER}
LEDGERS = tuple(name for name, model in MODELS.items() if model.is_ledger)
LAYERS = (*LAYER_PREFIXES.values(), SHARED_LAYER)
STAR_SCHEMA_LAYERS = ("intermediate", "dimension", "fact")


def select_models(*selectors: str) -> list[str]:
    """Return the names of the models selected by layer or by name, in build order."""
    for selector in selectors:
        if selector not in LAYERS and selector not in MODELS:
            raise ValueError(
                f"{selector!r} is neither a model nor one of the layers {LAYERS}"
            )
    return [
        name for name, model in MODELS.items() if {name, model.layer} & set(selectors)
    ]


def include_required_ledgers(selected: Collection[str]) -> list[str]:
    """Return the selected models, plus all ledgers if any selected model is or depends on one.

    This ensures that every id written to a table is also recorded in the ledgers.
    """

    def needs_ledgers(name: str) -> bool:
        return (
            name in LEDGERS
            or name in MODELS
            and any(map(needs_ledgers, MODELS[name].inputs))
        )

    return select_models(
        *selected, *(LEDGERS if any(map(needs_ledgers, selected)) else ())
    )
