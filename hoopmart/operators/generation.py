"""Operators that generate rows from counts, date ranges and literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def explode_counts(df: DataFrame, count_expr: str, output_col: str) -> DataFrame:
    """Explode each row into `count_expr` rows, numbered from 1 in `output_col`.

    Rows without a positive count are dropped.
    """
    return df.filter(f"{count_expr} > 0").withColumn(
        output_col, F.expr(f"explode(sequence(1L, {count_expr}))")
    )


def date_spine(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest `date_col`, inclusive."""
    bounds_df = df.selectExpr(
        f"min({date_col}) AS first_day", f"max({date_col}) AS last_day"
    )
    offsets_df = bounds_df.selectExpr(
        "*", "explode(sequence(0, datediff(last_day, first_day))) AS n"
    )
    return offsets_df.selectExpr(f"date_add(first_day, n) AS {output_col}")


def inline_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, this starts no Python workers."""
    records = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
