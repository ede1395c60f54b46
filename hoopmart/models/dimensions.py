"""The seven dimension tables of the star schema."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.dates import date_key, season_label
from hoopmart.functions.keys import null_safe_key, surrogate_key
from hoopmart.models.intermediate.performance import ARCHETYPE_COLUMNS
from hoopmart.models.zones import ZONE_SCHEMA, ZONES
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.generation import date_spine, inline_table

CALENDAR_COLUMNS = (
    "year(full_date) AS year",
    "quarter(full_date) AS quarter_of_year",
    "month(full_date) AS month_of_year",
    "date_format(full_date, 'MMMM') AS month_name",
    "day(full_date) AS day_of_month",
    "weekday(full_date) + 1 AS day_of_week",
    "date_format(full_date, 'EEEE') AS day_of_week_name",
    "dayofyear(full_date) AS day_of_year",
    "weekofyear(full_date) AS week_of_year",
    "day_of_week >= 6 AS is_weekend",
)


def dim_teams(team_maps: DataFrame) -> DataFrame:
    """One row per team code. Codes belonging to the same franchise are not merged."""
    teams_df = team_maps.selectExpr("team_abbr", "full_name AS team_full_name")
    return teams_df.select(surrogate_key("team_abbr").alias("team_key"), "*")


def dim_players(box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """One row per player, with the name from their latest box score, whether or not they played."""
    with_dates_df = box_scores.join(
        games.select("game_id", "game_date"), "game_id", "left"
    )
    latest_first_key = """struct(
        game_date IS NULL, -unix_date(game_date), game_id, player_name IS NULL, player_name)"""
    players_df = aggregate_by(
        with_dates_df, ["player_id"], player_name=f"min({latest_first_key}).player_name"
    )
    return players_df.select(surrogate_key("player_id").alias("player_key"), "*")


def dim_seasons(games: DataFrame) -> DataFrame:
    """One row per season that has a conformed game."""
    return (
        games.select("season_start_year")
        .distinct()
        .select(
            surrogate_key("season_start_year").alias("season_key"),
            "season_start_year",
            season_label("season_start_year").alias("season_display"),
        )
    )


def dim_dates(games: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last game, with ISO weekdays and weeks."""
    dates_df = date_spine(games, "game_date", "full_date")
    keyed_df = dates_df.select(date_key("full_date").alias("date_key"), "full_date")
    return keyed_df.selectExpr("*", *CALENDAR_COLUMNS)


def dim_arenas(arena_mappings: DataFrame) -> DataFrame:
    """One row per listed arena, keyed by name and city."""
    arenas_df = arena_mappings.selectExpr(
        "arena_name",
        "city AS arena_city",
        "state_or_country AS arena_state_or_country",
        "arena_location",
    )
    return arenas_df.select(
        surrogate_key("arena_name", "arena_city").alias("arena_key"), "*"
    )


def shot_zones(spark: SparkSession) -> DataFrame:
    """Return the seven static shot zones with their surrogate keys."""
    zones_df = inline_table(spark, (zone._asdict() for zone in ZONES), ZONE_SCHEMA)
    return zones_df.select(
        surrogate_key("shot_distance_zone").alias("shot_zone_key"), "*"
    )


def dim_shot_zones(shots: DataFrame) -> DataFrame:
    """The seven shot zones with the number of charted shots in each."""
    counts_df = aggregate_by(shots, ["shot_distance_zone"], shots="count(*)")
    zones_df = shot_zones(shots.sparkSession)
    return zones_df.join(counts_df, "shot_distance_zone", "left").selectExpr(
        *zones_df.columns, "coalesce(shots, 0) AS charted_shots"
    )


def dim_player_game_archetypes(player_games: DataFrame) -> DataFrame:
    """One row per distinct combination of labels and flags, including combinations with nulls."""
    combinations_df = player_games.select(*ARCHETYPE_COLUMNS).distinct()
    return combinations_df.select(
        null_safe_key(*ARCHETYPE_COLUMNS).alias("archetype_key"), "*"
    )
