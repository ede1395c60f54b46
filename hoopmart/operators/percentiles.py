"""Exact percentiles for groups that are too large for a single task.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module instead
aggregates the rows into a histogram, uses a cumulative count over narrow bands to find the one or
two bands around each target rank, and sorts only the distinct values within those bands.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.projection import derive

# Order-preserving bucketing of values into bands about 0.1% wide. The full range of doubles yields
# fewer than two million bands, and metrics such as ratings or minutes yield a few thousand.
BAND_EXPR = "coalesce(rint(signum(value) * log1p(abs(value) * 1e6) * 1024), 0)"

# True if any of the `size` ranks starting at `first_rank` is less than one rank from the target.
# Ranks are compared in integer hundredths so floating-point error cannot select the wrong bin.
IS_NEAR_TARGET_RANK = (
    "wanted_hundredths BETWEEN 100 * first_rank - 99 AND 100 * (first_rank + size) - 1"
)


def group_percentiles(
    df: DataFrame,
    by: Sequence[str],
    metrics: Mapping[str, str],
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per group, with a `<metric>_<percentile>` column for each combination.

    `metrics` maps names to SQL expressions and `percentiles` maps names to integer percentages.
    Percentile p of n values lies at zero-based rank p/100 * (n - 1) and is linearly interpolated
    between the adjacent values. Null values and rows with a null grouping key are ignored.
    """
    series_key = [*by, "metric"]
    metric_structs = ", ".join(
        f"('{name}' AS metric, double({expr}) AS value)"
        for name, expr in metrics.items()
    )
    values = df.selectExpr(*by, f"inline(array({metric_structs}))")
    non_null = values.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in (*by, "value"))
    )
    histogram = aggregate_by(non_null, [*series_key, "value"], size="count(*)")
    adjacent_bins = _find_percentile_bins_by_band(histogram, series_key, percentiles)

    # From here on there are at most two rows per group, metric and percentile.
    interpolated = (
        "min(value) + (max(value) - min(value)) * (max(wanted_hundredths) % 100 / 100)"
    )
    percentile_values = aggregate_by(
        adjacent_bins.repartition(*by),
        [*by, "cut"],
        value=f"IF(count(*) = 1, min(value), {interpolated})",
    )
    groups = aggregate_by(
        percentile_values, by, cuts="map_from_entries(collect_list((cut, value)))"
    )
    output_columns = [
        f"{metric}_{percentile}" for metric in metrics for percentile in percentiles
    ]
    return groups.selectExpr(
        *by, *(f"cuts['{name}'] AS {name}" for name in output_columns)
    )


def _find_percentile_bins(
    histogram: DataFrame,
    series_key: Sequence[str],
    order_by: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each percentile's target rank and the histogram bins holding the adjacent values."""
    series_window = f"PARTITION BY {', '.join(series_key)}"
    ranked = derive(
        histogram,
        first_rank=f"sum(size) OVER ({series_window} ORDER BY {order_by}) - size",
        last_rank=f"sum(size) OVER ({series_window}) - 1",
    )
    target_structs = ", ".join(
        f"(metric || '_{name}' AS cut, {percent} * last_rank AS wanted_hundredths)"
        for name, percent in percentiles.items()
    )
    return ranked.selectExpr("*", f"inline(array({target_structs}))").filter(
        IS_NEAR_TARGET_RANK
    )


def _find_percentile_bins_by_band(
    histogram: DataFrame, series_key: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Two-stage `_find_percentile_bins`: find the bands near each target, then the values in them."""
    band_key = [*series_key, "band"]
    banded = derive(histogram, band=BAND_EXPR)
    bands = _find_percentile_bins(
        aggregate_by(banded, band_key, size="sum(size)"),
        series_key,
        "band",
        percentiles,
    )
    target_bands = bands.selectExpr(
        *band_key, "cut", "wanted_hundredths", "first_rank AS band_first_rank"
    )
    band_window = f"PARTITION BY {', '.join(band_key)}, cut ORDER BY value"
    first_rank = f"band_first_rank + sum(size) OVER ({band_window}) - size"
    return derive(banded.join(target_bands, band_key), first_rank=first_rank).filter(
        IS_NEAR_TARGET_RANK
    )
