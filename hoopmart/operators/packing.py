"""Bit-packing of small integer columns into a single word to reduce shuffle size.

Each column of a shuffled row takes eight bytes, or about five after compression if its value varies
from row to row. Values packed into one word take little more than their own bit widths.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from hoopmart.operators.projection import derive

PACKED_COLUMN = "_packed"
WORD_BITS = 63


def transform_packed(
    df: DataFrame,
    bit_widths: Mapping[str, int],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pack the `bit_widths` columns, apply `transform`, and unpack them again.

    `bit_widths` maps integer or boolean columns to their number of bits. `transform` must only pass
    these columns through. Null, negative and oversized values stay in their original column, so
    packing is lossless.
    """
    if sum(bit_widths.values()) > WORD_BITS:
        raise ValueError(
            f"A word holds {WORD_BITS} bits, not {sum(bit_widths.values())}"
        )
    dtypes, shift = dict(df.dtypes), 0
    pack_exprs = []
    fallback_exprs = {}
    unpack_exprs = {}
    for name, bits in bit_widths.items():
        # Values are encoded as value + 1, reserving zero for those left in their original column.
        mask = 2**bits - 1
        in_range = f"bigint({name}) BETWEEN 0 AND {mask - 1}"
        pack_exprs.append(f"shiftleft(IF({in_range}, bigint({name}) + 1, 0L), {shift})")
        fallback_exprs[name] = f"IF({in_range}, NULL, {name})"
        decoded = f"nullif(shiftright({PACKED_COLUMN}, {shift}) & {mask}, 0) - 1"
        unpack_exprs[name] = f"coalesce({name}, CAST({decoded} AS {dtypes[name]}))"
        shift += bits
    packed = derive(
        derive(df, **{PACKED_COLUMN: " | ".join(pack_exprs)}), **fallback_exprs
    )
    return derive(transform(packed), **unpack_exprs).drop(PACKED_COLUMN)
