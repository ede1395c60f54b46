"""The `Expression` type accepted by the library's operators, and related helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Column or a Spark SQL string, such as "points" or "home_points - visitor_points".
# Use strings only for expressions defined in code; pass user-supplied values as literals.
Expression = Column | str


def to_column(expression: Expression) -> Column:
    """Parse a SQL string into a Column. A Column is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def with_alias(expression: Expression, name: str) -> Column:
    """Return the expression as a Column aliased to `name`."""
    if isinstance(expression, str):
        return F.expr(f"{expression} AS {name}")
    return expression.alias(name)


def quoted(name: str) -> str:
    """Quote a string as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
