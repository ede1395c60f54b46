"""Builds a deliberately corrupted copy of the sample tables. All bad values are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from hoopmart.sources.schemas import RAW_SCHEMAS, SOURCE_SCHEMAS
from tests.support.league import write_rows

EDGE_CASE_VALUES = {
    "mp": [
        *(
            "25.",
            ".5",
            ".",
            "1.005",
            "1.2.3",
            "1e3",
            "-5",
            " 25",
            "25\n",
            "NaN",
            "٣٠:٠٠",
        ),
        *("5:75", "020:00", ":30", "12:", "1:2:3"),
        *("99999999.994", "99999999.995", "9" * 30 + ":00"),
    ],
    "date_text": [
        *(
            "MAR 4,2024",
            "mar 04,2024",
            "Feb 29,2024",
            "Feb 29,2023",
            "Feb 30,2024",
            "Mar 0,2024",
        ),
        *(
            "Mar 4, 2024",
            "March 4,2024",
            "Mar 004,2024",
            "Mar 4,24",
            "Foo 4,2024",
            "\tMar 4,2024",
        ),
        *("Mar 4,2024\n", "Mar 4,0000", "  "),
    ],
    "time_remaining": [
        *("5:00", "05:01", "0:300"),
        *("4:59.5", "+4:00", " 4:00", "1:2:3", "99999999999:00"),
    ],
    "qtr": ["4th", "4th OT", "ot", "Shot", "5th Qtr", " 4th Qtr", "1s"],
    "start_time_et": ["7:\np", "p7:", "17:00", "3:00P", "12:37:p"],
    "status": ["played", "Played ", ""],
    "player_name": ["", 'O\'Neil "Q"', "Ｚed", "𝒜da", "éva"],
    "player_id": ["", "a-b"],
    "team": ["", "tour", "TOUR", "NONE"],
    "distance_ft": [-4, 3, 4, 23, 24, 51],
    "left_px": [-1, -20, -21],
    "fga": [0, -3],
    "fta": [0, -2, 25],
    "ft": [-1, 30],
    "tov": [0, -1],
    "orb": [500],
    "ot1": [-5, 5],
    "home_team": ["Dilokemere Otters", "Nobody"],
    "visitor_team": ["Dilokemere Otters", "Nobody"],
}
UNIQUE_COLUMNS = {"games": "game_id", "player_shot_charts": "id"}


def write_dirty_copy(source: Path, folder: Path, seed: int = 7) -> str:
    """Write a copy with nulls, edge cases, duplicate rows and keys, and overlapping team codes."""
    rng = random.Random(seed)
    for name in RAW_SCHEMAS:
        rows = pq.read_table(source / f"{name}.parquet").to_pylist()
        if name in SOURCE_SCHEMAS:
            rows = _corrupt_rows(name, rows, rng)
        elif name == "team_maps":
            rows.append(
                rows[1] | {"team_abbr": "AAA", "start_year": 2022, "end_year": 2023}
            )
            rows.append(
                rows[1] | {"team_abbr": "ZZZ", "start_year": 0, "end_year": 2**31 - 1}
            )
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _corrupt_rows(name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if name not in UNIQUE_COLUMNS:
        rows += [dict(row) for row in rng.sample(rows, len(rows) // 25)]
    for column in [column for column in rows[0] if column != UNIQUE_COLUMNS.get(name)]:
        edge_cases = (
            [0, -5]
            if (column, name[:4]) == ("mp", "team")
            else EDGE_CASE_VALUES.get(column, [])
        )
        for row in rng.sample(rows, len(rows) // 60 + 1):
            row[column] = rng.choice([None, rng.choice(rows)[column], *edge_cases])
    rng.shuffle(rows)
    return rows
