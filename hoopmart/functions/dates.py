"""Date helpers for seasons, weeks and date keys."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_START_MONTH = 10


def season_year_expr(date_col: str) -> str:
    """Return a SQL expression for the start year of the date's season. Seasons start on 1 October."""
    return f"year(add_months({date_col}, {1 - SEASON_START_MONTH}))"


def get_season_year(day: datetime.date) -> int:
    """Return the season start year for a Python date, consistent with `season_year_expr`."""
    return day.year - (day.month < SEASON_START_MONTH)


def season_label(start_year: str) -> Column:
    """Format a season start year as a display label, such as `1999-00`."""
    return F.expr(f"format_string('%d-%02d', {start_year}, ({start_year} + 1) % 100)")


def date_key(date_col: str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def week_start(date_col: str) -> Column:
    """Return the Monday of the date's week as a `yyyy-MM-dd` string."""
    return F.expr(f"string(trunc({date_col}, 'week'))")
