"""Array expressions that Spark has no built-in functions for. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` reads it per array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using the associative function `combine`.

    The offset doubles with each pass (Hillis-Steele), which is O(n log n). Building the result by
    appending to an array would be O(n^2).
    """

    def scan_step(acc: Column, offset: Column) -> Column:
        def combine_at_offset(x: Column, i: Column) -> Column:
            return F.when(i < offset, x).otherwise(combine(acc[i - offset], x))

        return F.transform(acc, combine_at_offset)

    def scan(elements: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(elements), F.lit(1))).cast("int")
        )
        offsets = F.transform(
            exponents, lambda exponent: F.pow(2, exponent).cast("int")
        )
        return F.aggregate(offsets, elements, scan_step)

    return let(values, scan)


def cumulative_sum(values: Column) -> Column:
    return prefix_scan(values, lambda acc, x: acc + x)
