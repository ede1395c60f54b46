"""Row-level staging models over a single source, usable as DataFrames or SQL catalog views."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopmart.models.staging.common import AUDIT_EXPRESSIONS
from hoopmart.operators.projection import active_row_condition


@dataclass(frozen=True)
class StagingView:
    """Selects `columns` and the audit columns from non-deleted rows with no null in `required`.

    `columns` maps output names to Spark SQL expressions. An expression may reference earlier
    aliases, but a source column with the same name takes precedence.
    """

    required: tuple[str, ...]
    columns: Mapping[str, str]

    def of(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(active_row_condition(*self.required)).selectExpr(
            *self._items()
        )

    def statement(self, source_table: str) -> str:
        """Return the equivalent SELECT statement for the given table name."""
        return f"SELECT {', '.join(self._items())} FROM {source_table} WHERE {active_row_condition(*self.required)}"

    def _items(self) -> list[str]:
        return [
            *(f"{expr} AS {name}" for name, expr in self.columns.items()),
            *AUDIT_EXPRESSIONS,
        ]
