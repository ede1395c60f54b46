"""Factories for small test inputs. All teams, players and games are fictional."""

import re
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hoopmart.models.tables import Tables
from hoopmart.sources.schemas import RAW_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuple or dict rows. Missing columns are null."""
    columns = re.findall(r"(\w+) (\w+)", schema)
    fields = pa.schema((name, ARROW_TYPES[type_name]) for name, type_name in columns)
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    assert all(set(record) <= set(fields.names) for record in records)
    return pa.Table.from_pylist(records, fields)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as sorted tuples (scalars for a single column), with nulls first."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def team(code: str, name: str, start_year: int = 2000, end_year: int = 2030) -> dict:
    return {
        "team_abbr": code,
        "full_name": name,
        "start_year": start_year,
        "end_year": end_year,
    }


TEAMS = [team("ANT", "Ants"), team("BEE", "Bees"), team("COD", "Cods")]


def game(
    game_id: str,
    game_date="2024-03-04",
    home="Ants",
    visitor="Bees",
    score=(100, 90),
    **overrides,
) -> dict:
    return {
        "game_id": game_id,
        "game_date": game_date and date.fromisoformat(game_date),
        "home_team": home,
        "visitor_team": visitor,
        "home_pts": score[0],
        "visitor_pts": score[1],
        **overrides,
    }


def team_row(game_id: str, code: str, **stats) -> dict:
    return {"game_id": game_id, "team": code, **stats}


def line_score(game_id: str, code: str, *points: int | None, **extra_fields) -> dict:
    periods = dict(zip(("q1", "q2", "q3", "q4", "ot1", "ot2", "ot3"), points))
    return team_row(game_id, code, **periods, **extra_fields)


def advanced_box_score(
    game_id: str, player_id: str, code="ANT", mp="30:00", **stats
) -> dict:
    player_fields = {"player_id": player_id, "player_name": player_id.title()}
    return team_row(game_id, code, mp=mp) | player_fields | stats


def box_score(game_id: str, player_id: str, code="ANT", mp="30:00", **stats) -> dict:
    return advanced_box_score(
        game_id, player_id, code, mp, **{"status": "Played", **stats}
    )


def shot(shot_id: int, player_id="ann", **overrides) -> dict:
    return {
        "id": shot_id,
        "player_id": player_id,
        "date_text": "Mar 4,2024",
        "team": "ANT",
        "opponent": "BEE",
        "shot_type": "2-pointer",
        **overrides,
    }


class InMemorySource:
    """A source of in-memory rows. Omitted tables are empty, but `team_maps` defaults to `TEAMS`."""

    def __init__(self, spark: SparkSession, **rows_by_table: list[dict]):
        assert set(rows_by_table) <= set(RAW_SCHEMAS)
        self.spark = spark
        self.rows = {"team_maps": TEAMS, **rows_by_table}

    def read(self, name: str) -> DataFrame:
        return create_df(self.spark, RAW_SCHEMAS[name], self.rows.get(name, []))

    def write(self, folder: Path) -> str:
        for name in RAW_SCHEMAS:
            write_rows(folder / f"{name}.parquet", name, self.rows.get(name, []))
        return str(folder)


def create_tables(spark: SparkSession, **rows_by_table: list[dict]) -> Tables:
    return Tables(InMemorySource(spark, **rows_by_table))


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(RAW_SCHEMAS[name], rows), path)
