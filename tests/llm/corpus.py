"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.league import create_df
from tests.support.session import get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "İSTANBUL Straße ǅ ΣΊΣΥΦΟΣ",
    "no\xa0break\u2003em\x85next \x1c\x1f \u3000x",
    "😀 𝒜𝒷 東京 e\u0301 \ufeff\x00",
    "it's <|endoftext|> they'll  'em\n\n  end  ",
    "12 34 !!",
]

# Column names that the operators use for intermediate and output columns.
COLLIDING_COLUMNS = """
    key key_ fingerprint node root leader removal document line lines number rank bucket piece count
    part block draw shards place stack salt slice point claim label weight score found n x band
""".split()


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id`, `text` and the columns in `extra_schema`."""
    return create_df(
        spark, f"doc_id bigint, text string, {extra_schema}", rows
    ).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_unchanged(df: DataFrame) -> None:
    assert {tuple(row) for row in df.select(*COLLIDING_COLUMNS).collect()} == {
        tuple(COLLIDING_COLUMNS)
    }


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko ri mu te sha lon ve"
) -> str:
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def read_sample_table(samples: Path, scale: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(samples / scale / f"{name}.parquet")


def apply_to_texts(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = documents(spark, list(enumerate(texts)))
    return [
        result
        for _, result in sorted(df.select("doc_id", column_fn(df.text)).collect())
    ]
