"""Ratios, rounding and the rounded aggregates used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values this close to a rounding midpoint are treated as ties. Floating-point sums depend on task
# completion order, so without the tolerance a mean of exactly 10.25 could round up or down.
HALF_TOLERANCE = 1e-9

MAX_LOG_ODDS = 12


def safe_divide(numerator: str, denominator: str) -> str:
    """Return a SQL division expression that yields 0 if the denominator is null or not positive."""
    return f"IF(({denominator}) > 0, double({numerator}) / double({denominator}), 0)"


def round_half_up(value: str, digits: int = 1) -> Column:
    """Round to `digits` decimal places, with ties rounded away from zero."""
    return F.expr(f"round(({value}) + signum({value}) * {HALF_TOLERANCE}, {digits})")


def to_millionths(value: str) -> Column:
    """Quantize to whole millionths so that floating-point error doesn't affect threshold comparisons."""
    # The factor is slightly above 1e6 so ties round away from zero; `rint` alone rounds half to even.
    return F.expr(f"rint(({value}) * 1000000.000001D)")


def log_odds_to_probability(log_odds: str) -> Column:
    """Apply the sigmoid function, clipping the log-odds to keep the result strictly between 0 and 1."""
    return F.expr(
        f"1 / (1 + exp(-least(greatest({log_odds}, -{MAX_LOG_ODDS}), {MAX_LOG_ODDS})))"
    )


def mean(value: str, digits: int = 1) -> Column:
    """Aggregate function: return the rounded mean, ignoring nulls."""
    return round_half_up(f"avg({value})", digits)


def mean_percent(fraction: str) -> Column:
    """Aggregate function: return the mean of a fraction as a rounded percentage."""
    return round_half_up(f"100 * avg({fraction})")


def percent_where(condition: str) -> Column:
    """Aggregate function: return the rounded percentage of matching rows, treating null as false."""
    return mean(f"IF({condition}, 100, 0)")
