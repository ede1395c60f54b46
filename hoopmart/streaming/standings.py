"""Team season standings, updated incrementally from a stream of game results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopmart.models.catalog import PARTITION_BY_SEASON
from hoopmart.models.intermediate.games import with_team_codes
from hoopmart.models.staging.games import clean_games
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.sources.store import Store
from hoopmart.streaming.feeds import Lookup, resolve_lookup, start_batch_writer

STANDINGS_TABLE = "standings"
SEASON_COLUMN = "season_start_year"
TEAM_SEASON_KEY = [SEASON_COLUMN, "team"]
TOTAL_COLUMNS = ("games", "wins", "losses", "points_for", "points_against")


def track_standings(
    games: DataFrame, team_maps: Lookup, destination: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of raw games into the stored standings, including late-arriving games.

    The stored table is the only state, which is safe because every batch is applied exactly once.
    A batch reads and rewrites only the season partitions it has games in.
    """

    def upsert_batch(batch_df: DataFrame, store: Store) -> None:
        cleaned_df = clean_games(batch_df)
        season_filter = F.col(SEASON_COLUMN).isin(
            cleaned_df.agg(F.collect_set(SEASON_COLUMN)).first()[0]
        )
        records_df = aggregate_matchup_records(cleaned_df, resolve_lookup(team_maps))
        if STANDINGS_TABLE in store:
            records_df = records_df.unionByName(
                store.read(STANDINGS_TABLE).filter(season_filter)
            )
        sum_exprs = {name: f"sum({name})" for name in TOTAL_COLUMNS}
        updated_df = aggregate_by(
            records_df, TEAM_SEASON_KEY, **sum_exprs, last_game="max(last_game)"
        )
        store.upsert(
            STANDINGS_TABLE,
            updated_df,
            TEAM_SEASON_KEY,
            PARTITION_BY_SEASON,
            within=season_filter,
        )

    return start_batch_writer(games, destination, upsert_batch, every)


def aggregate_matchup_records(games: DataFrame, team_maps: DataFrame) -> DataFrame:
    """Return both teams' records per season and matchup, for decided games between known teams.

    Games are pre-aggregated by team name before the team code lookup to avoid join skew: a team that
    appears in a third of all games enters the joins with one row per opponent.
    """
    matchups_df = aggregate_by(
        games.filter("point_differential > 0"),
        [SEASON_COLUMN, "home_team", "visitor_team"],
        games="count(*)",
        home_wins="count_if(home_points > visitor_points)",
        home_points="sum(home_points)",
        visitor_points="sum(visitor_points)",
        last_game="max(game_date)",
    )
    unpivot_expr = """stack(2,
        home_team, home_wins, games - home_wins, home_points, visitor_points,
        visitor_team, games - home_wins, home_wins, visitor_points, home_points
    ) AS (team, wins, losses, points_for, points_against)"""
    mapped_df = with_team_codes(matchups_df, team_maps).dropna(
        subset=["home_team", "visitor_team"]
    )
    return mapped_df.selectExpr(SEASON_COLUMN, "games", "last_game", unpivot_expr)
