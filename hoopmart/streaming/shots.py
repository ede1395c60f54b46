"""Streaming shot ingestion: load valid shots and quarantine the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopmart.functions.labels import case_when
from hoopmart.models.intermediate.shots import join_on_matchup
from hoopmart.models.staging.shots import (
    SHOT_DATES,
    SHOTS_VIEW,
    with_shot_attributes,
    with_game_date,
)
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.membership import bloom_semi_join
from hoopmart.operators.projection import derive, filter_by_params
from hoopmart.sources.store import Store
from hoopmart.streaming.feeds import Lookup, resolve_lookup, start_batch_writer

SHOTS_TABLE = "ingested_shots"
IS_LOADED = "outcome = 'loaded'"
IS_UNMATCHED = "outcome = 'unmatched'"
OUTCOME_PARTITIONING = {"outcome": "outcome"}

# Quarantine reasons in priority order; the first matching rule applies.
QUARANTINE_RULES = {
    "deleted": "deleted_at IS NOT NULL",
    "incomplete": " OR ".join(f"{column} IS NULL" for column in SHOTS_VIEW.required),
    "bad_date": "game_date IS NULL",
    "unmatched": "game_id IS NULL",
}


def ingest_shots(
    shots: DataFrame, games: Lookup, destination: str, every: str | None = None
) -> StreamingQuery:
    """Clean a stream of raw shots and join each micro-batch to the current conformed games."""

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        add_shots(batch_df, resolve_lookup(games), store)

    return start_batch_writer(shots, destination, process_batch, every)


def add_shots(raw_shots: DataFrame, games: DataFrame, store: Store) -> None:
    """Append loaded and quarantined shots in a single write, partitioned by outcome."""
    store.append(
        SHOTS_TABLE,
        _classify_shots(raw_shots, games),
        OUTCOME_PARTITIONING,
        in_place=True,
    )


def retry_unmatched(games: DataFrame, destination: str) -> DataFrame:
    """Load unmatched shots whose game has since arrived and return each retried shot's outcome.

    Shots move from quarantine to the loaded table in a single release, and no other stored shot is
    modified. Run this while the stream is stopped: a destination supports one writer at a time.
    """
    store = Store(games.sparkSession, destination)
    unmatched_df = store.read(SHOTS_TABLE).filter(IS_UNMATCHED)
    reclassified_df = _classify_shots(unmatched_df.select("raw.*"), games)
    retried_count, _ = store.upsert(
        SHOTS_TABLE, reclassified_df, ["shot_id"], within=IS_UNMATCHED
    )
    store.publish()
    stored_df = store.read(SHOTS_TABLE).filter(f"{IS_LOADED} OR {IS_UNMATCHED}")
    outcomes_df = bloom_semi_join(
        stored_df, unmatched_df.select("shot_id"), retried_count
    )
    return outcomes_df.select(
        "shot_id", "game_date", "outcome", "matched_games", "game_id"
    )


def read_loaded_shots(store: Store) -> DataFrame:
    """Return the loaded shots, each with its lowest matching game ID and its match count."""
    return store.read(SHOTS_TABLE).filter(IS_LOADED).drop("raw", "outcome")


def read_quarantined_shots(store: Store) -> DataFrame:
    """Return the raw quarantined shots with their rejection reason, for repair and replay."""
    quarantined_df = store.read(SHOTS_TABLE).filter(f"NOT {IS_LOADED}")
    return quarantined_df.selectExpr("outcome AS reason", "raw.*")


def read_shot_outcomes(store: Store) -> DataFrame:
    """Return every ingested shot's outcome. Deleted and incomplete shots have null attributes."""
    attribute_exprs = [
        f"IF(outcome IN ('deleted', 'incomplete'), NULL, {name}) AS {name}"
        for name in ("game_date", "shot_distance_zone", "points_generated")
    ]
    shots = store.read(SHOTS_TABLE)
    return shots.selectExpr(
        "shot_id", "outcome", *attribute_exprs, "matched_games", "game_id"
    )


def _classify_shots(raw_shots: DataFrame, games: DataFrame) -> DataFrame:
    """Return the staged shots with their outcome, reading games only for the shots' seasons."""
    dates_df = with_game_date(raw_shots.select("date_text").distinct())
    seasons = dates_df.selectExpr("collect_set(season_start_year)").first()[0]
    fixtures_df = _deduplicate_fixtures(
        filter_by_params(games, season_start_year=seasons)
    )
    # Derive shot attributes after the join to avoid shuffling both raw and derived columns.
    joined_df = join_on_matchup(with_game_date(raw_shots), fixtures_df, "left")
    raw_df = derive(joined_df.drop(*SHOT_DATES), raw=F.struct(*raw_shots.columns))
    return derive(
        with_shot_attributes(raw_df), outcome=case_when(QUARANTINE_RULES, "loaded")
    ).selectExpr(
        *SHOTS_VIEW.columns,
        f"IF({IS_LOADED}, matched_games, 0) AS matched_games",
        f"IF({IS_LOADED}, game_id, NULL) AS game_id",
        f"IF({IS_LOADED}, NULL, raw) AS raw",
        "outcome",
    )


def _deduplicate_fixtures(games: DataFrame) -> DataFrame:
    """Deduplicate games listed under several IDs so that the join does not duplicate shots."""
    sorted_pairs_df = games.selectExpr(
        "game_id",
        "game_date",
        "least(home_team, visitor_team) AS home_team",
        "greatest(home_team, visitor_team) AS visitor_team",
    )
    fixture_key = ["game_date", "home_team", "visitor_team"]
    return aggregate_by(
        sorted_pairs_df, fixture_key, matched_games="count(*)", game_id="min(game_id)"
    )
