"""Hash keys derived from a row's column values.

Hashing the natural key is deterministic across runs and executors. A fact table can therefore
compute its dimension keys without a join whenever the dimension row is known to exist.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "<null>"
ID_BITS = 63


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns cast to strings and joined by hyphens; null if any is null."""
    return F.expr(_md5_expr(*(f"string({column})" for column in columns)))


def null_safe_key(*columns: str) -> Column:
    """Like `surrogate_key`, but replace nulls with `NULL_MARKER` so the key is never null."""
    return F.expr(
        _md5_expr(
            *(f"coalesce(string({column}), '{NULL_MARKER}')" for column in columns)
        )
    )


def synthetic_id(*columns: str) -> Column:
    """Return a deterministic negative id for a generated row: `ID_BITS` hash bits plus the sign bit.

    Each value is length-prefixed so that boundaries between free-text values are unambiguous. Hash
    collisions are still possible; `operators.identifiers` detects and resolves them.
    """
    digest = _md5_expr(
        *(f"length(string({column})) || ':' || string({column})" for column in columns)
    )
    hash_bits = f"bigint(conv(left({digest}, 16), 16, -10)) & {2**ID_BITS - 1}L"
    return F.expr(f"{hash_bits} | shiftleft(1L, 63)")


def _md5_expr(*string_exprs: str) -> str:
    concat_expr = " || '-' || ".join(string_exprs)
    return f"md5({concat_expr})"
