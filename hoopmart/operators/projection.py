"""Row-level transformations: cleaning filters, renames, derived columns and parameter filters."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.expressions import Expression, to_column


def active_row_condition(*required: str) -> str:
    """Return a SQL predicate for rows that are not soft-deleted and have no null required column."""
    return " AND ".join(
        ["deleted_at IS NULL", *(f"{column} IS NOT NULL" for column in required)]
    )


def filter_active_rows(df: DataFrame, *required: str) -> DataFrame:
    """Drop soft-deleted rows and rows in which a required column is null."""
    return df.filter(active_row_condition(*required))


def passthrough(*names: str) -> dict[str, str]:
    """Return expressions that pass columns through unchanged."""
    return {name: name for name in names}


def rename_and_fill(renames: Mapping[str, str], **defaults: float) -> dict[str, str]:
    """Return expressions that rename columns and fill nulls with a per-column default, or 0."""
    return {
        new: f"coalesce({old}, {defaults.get(old, 0)})" for old, new in renames.items()
    }


def derive(df: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace columns. An expression may reference new columns defined before it."""
    return df.withColumns({name: to_column(expr) for name, expr in columns.items()})


def filter_by_params(df: DataFrame, /, **filters: object) -> DataFrame:
    """Filter by optional parameters: a value, a list of allowed values, or None for no filter."""
    for column, value in filters.items():
        if isinstance(value, list | tuple | set):
            df = df.filter(F.col(column).isin(*value))
        elif value is not None:
            df = df.filter(F.col(column) == F.lit(value))
    return df


def filter_by_pair(
    df: DataFrame, columns: tuple[str, str], pair: Collection[str] | None
) -> DataFrame:
    """Keep rows where the two columns differ and, if `pair` is given, match it in either order."""
    if pair is not None and (isinstance(pair, str) or len(set(pair)) != 2):
        raise ValueError(f"A pair needs two different members, got {pair!r}")
    allowed_values = None if pair is None else list(pair)
    return filter_by_params(
        df.filter(" <> ".join(columns)), **dict.fromkeys(columns, allowed_values)
    )


def unpivot(
    df: DataFrame, exprs: Mapping[str, str], label_column: str, value_column: str
) -> DataFrame:
    """Return one row per input row and expression, with the expression's label and value.

    Unlike `DataFrame.unpivot`, this keeps all input columns, including those used by `exprs`.
    """
    stack_args = ", ".join(f"'{label}', {expr}" for label, expr in exprs.items())
    return df.selectExpr(
        "*", f"stack({len(exprs)}, {stack_args}) AS ({label_column}, {value_column})"
    )
