"""Grouped aggregations. All use map-side partial aggregation, so hot keys shuffle few rows."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.expressions import Expression, with_alias


def aggregate_by(
    df: DataFrame, by: Sequence[str], /, **aggregates: Expression
) -> DataFrame:
    """Group by the `by` columns and compute one named column per aggregate."""
    return df.groupBy(*by).agg(
        *(with_alias(expr, name) for name, expr in aggregates.items())
    )


def get_latest_period(
    load_period: Callable[..., DataFrame], periods: Iterable
) -> DataFrame:
    """Return the rows of the latest non-empty period, or the empty result of `load_period(None)`.

    Periods are checked newest first, so those older than the match are never read or computed.
    """
    for df in map(load_period, sorted(periods, reverse=True)):
        if not df.isEmpty():
            return df
    return load_period(None)


def most_frequent_combination(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], count_col: str
) -> DataFrame:
    """Return each group's most frequent value combination and its count; ties go to the smallest."""
    counts_df = aggregate_by(df, [*by, *columns], negated_count="-count(*)")
    modes_df = aggregate_by(
        counts_df, by, mode=F.min(F.struct("negated_count", *columns))
    )
    mode_exprs = [f"mode.{column} AS {column}" for column in columns]
    return modes_df.selectExpr(*by, *mode_exprs, f"-mode.negated_count AS {count_col}")
