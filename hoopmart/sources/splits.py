"""Build JDBC predicates that split a table into balanced partitions, one per connection.

Equal-width time ranges would be skewed: one connection would read an entire bulk load while the
others sat idle. Instead, the database computes a histogram, oversized bins are refined, and the
partition boundaries are chosen from the cumulative row counts. Only bin bounds and counts are
transferred from the database.

Each boundary is a predicate that never evaluates to null and is true for all preceding rows. The
partitions therefore cover every row exactly once, including rows inserted after the histogram was
computed.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate, pairwise
from typing import NamedTuple

# If no bin exceeds a third of a partition, no partition is more than twice the size of another.
BINS_PER_SLICE = 3
# An oversized bin is split into this multiple of the bins needed for uniformly distributed rows.
REFINEMENT_FACTOR = 8
# Limit on histogram refinement passes. Reaching it only makes the partitions less balanced.
MAX_PASSES = 12

SplitValue = int | datetime


class Bin(NamedTuple):
    """A histogram bin's min value, max value and row count. The null bin has None for bounds."""

    low: SplitValue | None
    high: SplitValue | None
    rows: int


@dataclass(frozen=True)
class Splitter:
    """Partition `table` by `column`, using `tie_column` to split skewed values, including null.

    `ask` executes a query in the database, and `literal` formats a value in its SQL dialect.
    """

    ask: Callable[[str], Sequence[tuple]]
    literal: Callable[[object], str]
    table: str
    column: str
    tie_column: str

    def predicates(self, num_partitions: int) -> list[str]:
        """Return up to `num_partitions` predicates such that every row matches exactly one."""
        segments = list(self._pieces(num_partitions)) if num_partitions > 1 else []
        offsets = [0, *accumulate(row_count for _, row_count in segments)]
        targets = (offsets[-1] * n / num_partitions for n in range(1, num_partitions))
        split_indices = {
            min(range(len(offsets)), key=lambda i: abs(offsets[i] - target))
            for target in targets
        }
        boundaries = [
            segments[i][0] for i in sorted(split_indices - {0, len(segments)})
        ]
        return [
            f"NOT ({start}) AND ({end})"
            for start, end in pairwise(["1 = 0", *boundaries, "1 = 1"])
        ]

    def _pieces(self, num_partitions: int) -> Iterator[tuple[str, int]]:
        """Yield small row segments in order, as (predicate for all preceding rows, row count)."""
        key, tiebreaker = self.column, self.tie_column
        counts_sql = f"COUNT({key}) AS with_value, COUNT(*) AS in_all"
        [(low, high, non_null, total)] = self.ask(
            f"SELECT {_min_max_sql(key)}, {counts_sql} FROM {self.table}"
        )
        max_rows = max(total / num_partitions / BINS_PER_SLICE, 1)
        bins = [
            Bin(None, None, total - non_null),
            *self._refined(Bin(low, high, non_null), max_rows),
        ]
        for low, high, row_count in filter(lambda b: b.rows, bins):
            before_low, at_low = "1 = 0", f"{key} IS NULL"
            if low is not None:
                before_low = f"{at_low} OR {key} < {self.literal(low)}"
                at_low = f"{key} = {self.literal(low)}"
            is_skewed = row_count > max_rows and low == high
            tiles = (
                self._tiles(at_low, math.ceil(2 * row_count / max_rows))
                if is_skewed
                else {}
            )
            yield before_low, row_count - sum(tiles.values())
            for start, size in tiles.items():
                yield f"{before_low} OR {at_low} AND ({tiebreaker} IS NULL OR {tiebreaker} < {self.literal(start)})", size

    def _refined(self, initial_bin: Bin, max_rows: float) -> list[Bin]:
        """Split a bin until each bin has at most `max_rows` rows or a single distinct value."""
        bins = [initial_bin]
        for _ in range(MAX_PASSES):
            oversized_bins = [b for b in bins if b.rows > max_rows and b.low < b.high]
            if not oversized_bins:
                break
            bins = sorted(
                {*bins}
                .difference(oversized_bins)
                .union(self._histogram(oversized_bins, max_rows))
            )
        return bins

    def _histogram(self, oversized_bins: list[Bin], max_rows: float) -> list[Bin]:
        edges, range_filters = set(), []
        for low, high, row_count in oversized_bins:
            num_bins = math.ceil(REFINEMENT_FACTOR * row_count / max_rows)
            edges.update(
                low + (high - low) * i // num_bins for i in range(num_bins + 1)
            )
            range_filters.append(
                f"{self.column} BETWEEN {self.literal(low)} AND {self.literal(high)}"
            )
        select_list = (
            f"{self.column}, {self._bin_number(sorted(edges), 0)} AS bin_number"
        )
        subquery = f"(SELECT {select_list} FROM {self.table} WHERE {' OR '.join(range_filters)}) binned"
        count_sql = (
            f"SELECT {_min_max_sql(self.column)}, COUNT(*) AS in_all FROM {subquery}"
        )
        return [Bin(*row) for row in self.ask(f"{count_sql} GROUP BY bin_number")]

    def _bin_number(self, edges: list[SplitValue], offset: int) -> str:
        """Build a portable SQL CASE expression that finds a row's bin by binary search."""
        if not edges:
            return str(offset)
        middle = len(edges) // 2
        lower = self._bin_number(edges[:middle], offset)
        upper = self._bin_number(edges[middle + 1 :], offset + middle + 1)
        is_lower = f"{self.column} < {self.literal(edges[middle])}"
        return f"CASE WHEN {is_lower} THEN {lower} ELSE {upper} END"

    def _tiles(self, condition: str, num_tiles: int) -> dict[object, int]:
        """Split matching rows with NTILE and map each tile's start value to its row count.

        Tiles follow the database's sort order for `tie_column`.
        """
        tiebreaker, sizes = self.tie_column, {}
        ntile_sql = f"SELECT {tiebreaker}, NTILE({num_tiles}) OVER (ORDER BY {tiebreaker}) AS tile FROM {self.table}"
        subquery = f"({ntile_sql} WHERE {condition} AND {tiebreaker} IS NOT NULL) tiled"
        count_sql = f"SELECT tile, MIN({tiebreaker}) AS low, COUNT(*) AS in_all FROM {subquery} GROUP BY tile"
        for _, start, size in sorted(self.ask(count_sql)):
            sizes[start] = sizes.get(start, 0) + size
        return sizes


def _min_max_sql(column: str) -> str:
    return f"MIN({column}) AS low, MAX({column}) AS high"
