"""Checksum and range validators for numeric identifiers. Each ignores separators in its input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopmart.llm.arrays import let

# Digit sum of 2 * d, indexed by the digit d.
LUHN_DOUBLES = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
# Repeating digit weights for the bank routing number checksum.
ROUTING_WEIGHTS = [3, 7, 1]


def digit_count(number: Column) -> Column:
    return F.length(F.regexp_replace(number, "[^0-9]+", ""))


def passes_luhn(number: Column) -> Column:
    """Check that the digit sum is a multiple of 10 after doubling every second digit from the right."""
    terms = F.transform(
        F.reverse(_extract_digits(number)),
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(
            F.lit(LUHN_DOUBLES)[digit]
        ),
    )
    return _array_sum(terms) % 10 == 0


def passes_routing_check(number: Column) -> Column:
    terms = F.transform(
        _extract_digits(number), lambda digit, i: digit * F.lit(ROUTING_WEIGHTS)[i % 3]
    )
    return _array_sum(terms) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN checksum (ISO 7064): move the first four characters last, map A-Z to 10-35."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def is_valid(normalized: Column) -> Column:
        rotated = F.concat(
            F.substring(normalized, 5, F.length(normalized)),
            F.substring(normalized, 1, 4),
        )
        values = F.transform(
            F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
        )
        return F.aggregate(values, F.lit(0), update_remainder) == 1

    return let(F.regexp_replace(account, "[^0-9A-Za-z]+", ""), is_valid)


def has_byte_parts(address: Column) -> Column:
    """Check that every dot-separated octet is an integer of at most 255."""
    return F.forall(
        F.split(address, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _extract_digits(number: Column) -> Column:
    return F.regexp_extract_all(number, F.lit("[0-9]"), 0).cast("array<int>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
