"""SQL expressions that parse box score and shot chart text fields. Malformed input never raises."""

from string import ascii_lowercase, ascii_uppercase

# Accepted formats: "34:30"; "25", "25.5" or ".5"; "Mar 4,2019" or "Mar 04,2019".
CLOCK_PATTERN = r"\A[0-9]+:[0-9]+\z"
NUMBER_PATTERN = r"\A([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_PATTERN = r"\A[A-Za-z]{3} [0-9]{1,2},(?!0000)[0-9]{4}\z"
MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Minutes are stored as decimal(10,2); this is the smallest value that overflows that type.
MINUTES_OVERFLOW = "99999999.995D"


def parse_whole_minutes(column: str) -> str:
    """Extract the minutes from an `MM:SS` string; null for any other format."""
    return f"IF({_is_clock(column)}, {_extract_clock_part(column, 1, 'DOUBLE')}, NULL)"


def parse_seconds(column: str) -> str:
    """Convert an `MM:SS` string to total seconds; null for any other format."""
    seconds = f"{_extract_clock_part(column, 1, 'INT')} * 60L + {_extract_clock_part(column, -1, 'INT')}"
    return f"IF({_is_clock(column)}, try_cast({seconds} AS INT), NULL)"


def parse_minutes(column: str) -> str:
    """Convert an `MM:SS` or numeric string to fractional minutes; 0 for anything else."""
    clock_minutes = f"{_extract_clock_part(column, 1, 'BIGINT')} + {_extract_clock_part(column, -1, 'BIGINT')} / 60"
    minutes = f"""CASE
        WHEN {_is_clock(column)} THEN {clock_minutes}
        WHEN {column} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({column} AS DOUBLE) END"""
    # `least` maps both null and overflow to the limit, and the modulo maps the limit to 0.
    # A second CASE would be equivalent but would parse each string twice.
    return f"least({minutes}, {MINUTES_OVERFLOW}) % {MINUTES_OVERFLOW}"


def parse_date(column: str) -> str:
    """Parse a case-insensitive date such as `Mar 4,2019`; null if malformed or not a valid date.

    Reordering the parts and casting is twice as fast as `try_to_date` with a pattern, which matters
    because this runs once per shot.
    """
    trimmed = f"trim({column})"
    year = f"substring_index({trimmed}, ',', -1)"
    # Avoid `lower`: its first call makes each executor build Unicode tables, which takes seconds.
    month_name = (
        f"translate(left({trimmed}, 3), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    month = f"string(find_in_set({month_name}, '{MONTHS}'))"
    day = f"substr(substring_index({trimmed}, ',', 1), 5)"
    date = f"try_cast(concat({year}, '-', {month}, '-', {day}) AS DATE)"
    return f"IF({trimmed} RLIKE r'{DATE_PATTERN}', {date}, NULL)"


def _is_clock(column: str) -> str:
    return f"{column} RLIKE r'{CLOCK_PATTERN}'"


def _extract_clock_part(column: str, part_index: int, data_type: str) -> str:
    return f"try_cast(substring_index({column}, ':', {part_index}) AS {data_type})"
