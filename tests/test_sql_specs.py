"""Test support for comparing query results with their SQL specs on deliberately dirty tables."""

import pyarrow as pa
import pytest

from hoopmart import sql_specs
from hoopmart.cli import QUERIES
from hoopmart.models.catalog import MODELS
from tests.support.compare import assert_same_rows

QUERIES_WITH_SPECS = sorted(set(QUERIES) & set(sql_specs.statements()))


def _is_ordered(name: str) -> bool:
    return name not in MODELS and sql_specs.statements()[name].count("\nORDER BY") == 1


@pytest.mark.parametrize(
    "other",
    [
        {"k": ["a", "b", "b"], "x": [1.0, 2.0, 2.0]},
        {"k": ["a", "a", "b"], "x": [1.0, 1.0, 2.000001]},
        {"k": ["a", "a", "b"], "x": [1.0, 1.0, None]},
        {"k": ["a", "a", None], "x": [1.0, 1.0, 2.0]},
        {"k": ["a", "a", "b"], "x": [1, 1, 2]},
    ],
    ids=["repeats", "value", "null number", "null text", "type"],
)
def test_assert_same_rows_detects_differences(other):
    table = pa.table({"k": ["a", "a", "b"], "x": [1.0, 1.0, 2.0]})
    assert_same_rows(table, table.take([2, 1, 0]))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table(other))
