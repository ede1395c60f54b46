"""Hierarchical Gray-order index for Hamming-distance search over 64-bit fingerprints.

Adjacent values in Gray order share most of their leading bits, even where binary order would carry.
Each index node covers a range of consecutive fingerprints and stores the bits they have in common.
The number of bits on which two nodes differ can only grow as the search descends, so the node pair
is pruned once it exceeds the maximum distance (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

To distribute the index, each fingerprint is split into blocks, some of which must be equal in any
close pair. A fingerprint is indexed once per combination of key blocks, with those blocks moved to
the front as its key. Spark sorts all entries by Gray rank, and the result is split into pages of
bounded size. When a key spans several pages, their root nodes are compared in Spark, in tiles of
bounded size, and only page pairs that are not pruned are searched. A skewed key therefore produces
more tasks rather than larger ones, without missing any edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.workers import map_batches
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import Scratch
from hoopmart.operators.projection import derive

FINGERPRINT_BITS = 64
FANOUT = 2
# Maximum number of node pairs processed in one search step.
PAIRS_PER_BATCH = 2**16

PAGE_SCHEMA = (
    "layout int, first long, open_key long, all_set long, any_set long, "
    "codes array<long>, fingerprints array<long>"
)
LINK_SCHEMA = "a long, b long"
BUCKET_KEYS = ["layout", "open_key"]


@dataclass(frozen=True)
class GrayIndex:
    """Index configuration. Only `max_distance` affects which fingerprints are connected.

    Increasing `key_blocks` stores more copies of each fingerprint under longer keys: at distance 4,
    5 copies with 12-bit keys, 15 with 20-bit keys, or 35 with 27-bit keys. A page holds at most
    `page_size` entries, and pages with the same key are compared pairwise, so a typical key should
    fit in one page. This holds for up to ten billion distinct fingerprints with the defaults, and up
    to a trillion with three key blocks. The pages of a skewed key are compared in tiles of about
    `tile_pages` by `tile_pages`.
    """

    max_distance: int = 4
    key_blocks: int = 2
    page_size: int = 10_000
    tile_pages: int = 1_000

    def __post_init__(self):
        if (
            self.max_distance < 0
            or min(self.key_blocks, self.page_size, self.tile_pages) < 1
        ):
            raise ValueError(f"Invalid index shape: {self}")
        if self.max_distance + self.key_blocks > FINGERPRINT_BITS:
            raise ValueError(
                f"{FINGERPRINT_BITS} bits do not make enough blocks for {self}"
            )

    @property
    def key_mask(self) -> int:
        """Signed bitmask of the leading bits that belong to the key blocks in every layout."""
        min_block_bits = FINGERPRINT_BITS // (self.max_distance + self.key_blocks)
        return -1 << (FINGERPRINT_BITS - self.key_blocks * min_block_bits)

    def links(self, fingerprints: DataFrame, scratch: Scratch) -> DataFrame:
        """Return edges (`a`, `b`) between the distinct values of the long column `fingerprint`.

        The edges have the same connected components as the graph of all close pairs. Each search
        returns only a spanning forest, so a dense cluster does not emit every pair. The pages are
        written to `scratch`, which must stay open while the result is in use.
        """
        sorted_entries = (
            self._entries(fingerprints).orderBy("layout", "rank").drop("rank")
        )
        pages = scratch.write(map_batches(sorted_entries, self._paginate, PAGE_SCHEMA))
        single_page_searches = pages.selectExpr("codes", "fingerprints", "0 AS border")
        searches = single_page_searches.unionByName(self._page_pairs(pages))
        return map_batches(searches, self._search_batch, LINK_SCHEMA)

    def tiles(self, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return both sides of a self-join where any two same-key pages share exactly one `tile`.

        Each key's pages are hashed into groups, which index a square grid of tiles. One side
        replicates a page across its group's row and the other across its column. A typical key has
        a single tile.
        """
        group_counts = aggregate_by(
            pages, BUCKET_KEYS, groups=f"ceil(count(*) / {self.tile_pages})"
        )
        own_group = "pmod(xxhash64(first), groups)"
        other_group = "explode(sequence(0L, groups - 1))"
        replicated = pages.join(group_counts, BUCKET_KEYS).selectExpr(
            "*", f"{own_group} AS own", f"{other_group} AS other"
        )

        def build_join_side(row: str, column: str) -> DataFrame:
            # Use a single struct as the join key so Spark cannot reuse a partitioning by bucket key.
            tile_expr = f"struct(layout, open_key, {row} AS tile_row, {column} AS tile_column) AS tile"
            return replicated.selectExpr(*pages.columns, tile_expr)

        return build_join_side("own", "other"), build_join_side("other", "own")

    def _entries(self, fingerprints: DataFrame) -> DataFrame:
        num_blocks = self.max_distance + self.key_blocks
        blocks = list(
            pairwise(FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1))
        )
        layouts = [
            [*key, *(block for block in blocks if block not in key)]
            for key in combinations(blocks, self.key_blocks)
        ]
        codes = F.array(
            *map(partial(_permute_bit_blocks, F.col("fingerprint")), layouts)
        )
        entries = fingerprints.select(
            "fingerprint", F.posexplode(codes).alias("layout", "code")
        )
        # The Gray rank is the prefix XOR of the code, starting from the most significant bit.
        entries = derive(entries, rank="code")
        for shift in (1, 2, 4, 8, 16, 32):
            entries = derive(entries, rank=f"rank ^ shiftrightunsigned(rank, {shift})")
        return entries

    def _paginate(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Split sorted entries into pages. Keys that may span pages or batches get dedicated pages."""
        layouts = entries["layout"].to_numpy()
        codes = entries["code"].to_numpy()
        keys = codes & self.key_mask
        layout_starts = np.flatnonzero(layouts[1:] != layouts[:-1]) + 1
        key_starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        run_offsets = np.unique(np.r_[0, layout_starts, key_starts, len(codes)])
        split_points = np.r_[0 : len(codes) : self.page_size, len(codes)]
        open_runs = (
            np.searchsorted(
                run_offsets, np.minimum(split_points, len(codes) - 1), side="right"
            )
            - 1
        )
        page_offsets = np.unique(
            np.r_[
                split_points,
                layout_starts,
                run_offsets[open_runs],
                run_offsets[open_runs + 1],
            ]
        )
        starts = page_offsets[:-1]
        is_open = np.isin(
            np.searchsorted(run_offsets, starts, side="right") - 1, open_runs
        )
        return pa.record_batch(
            {
                "layout": layouts[starts],
                "first": codes[starts],
                "open_key": pa.array(keys[starts], mask=~is_open),
                "all_set": np.bitwise_and.reduceat(codes, starts),
                "any_set": np.bitwise_or.reduceat(codes, starts),
                "codes": pa.ListArray.from_arrays(page_offsets, entries["code"]),
                "fingerprints": pa.ListArray.from_arrays(
                    page_offsets, entries["fingerprint"]
                ),
            }
        )

    def _page_pairs(self, pages: DataFrame) -> DataFrame:
        """Concatenate each pair of same-key pages whose root nodes do not rule out a close pair."""
        open_pages = pages.filter("open_key IS NOT NULL")
        left, right = self.tiles(
            open_pages.select(*BUCKET_KEYS, "first", "all_set", "any_set")
        )
        diff_bits = "(x.all_set & ~y.any_set) | (y.all_set & ~x.any_set)"
        pairs = (
            left.alias("x")
            .join(right.alias("y"), "tile")
            .filter(
                f"x.first < y.first AND bit_count({diff_bits}) <= {self.max_distance}"
            )
            .selectExpr("x.layout", "x.first AS x_first", "y.first AS y_first")
        )
        for side in ("x", "y"):
            page_contents = open_pages.selectExpr(
                "layout",
                f"first AS {side}_first",
                f"struct(codes, fingerprints) AS {side}",
            )
            pairs = pairs.join(page_contents, ["layout", f"{side}_first"])
        return pairs.selectExpr(
            "x.codes || y.codes AS codes",
            "x.fingerprints || y.fingerprints AS fingerprints",
            "size(x.codes) AS border",
        ).hint("rebalance")

    def _search_batch(self, searches: pa.RecordBatch) -> pa.RecordBatch:
        members, roots = [], []
        for codes, fingerprints, boundary in zip(*searches.columns):
            parents = np.arange(len(codes))
            for left, right in self._close_pairs(
                codes.values.to_numpy(), boundary.as_py()
            ):
                parents = _union_groups(parents, left, right)
            non_roots = np.flatnonzero(parents != np.arange(len(codes)))
            values = fingerprints.values.to_numpy()
            members.append(values[non_roots])
            roots.append(values[parents[non_roots]])
        return pa.record_batch(
            {"a": np.concatenate(members), "b": np.concatenate(roots)}
        )

    def _close_pairs(
        self, codes: np.ndarray, boundary: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield index pairs of close same-key codes. Pairs must straddle `boundary` unless it is 0."""
        levels = _build_tree_levels(codes.view(np.uint64))
        key_mask = np.int64(self.key_mask).view(np.uint64)
        left_child, right_child = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
        root = np.zeros(1, np.int64)
        stack = [(len(levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            all_set, any_set = levels[height]
            is_valid = (left <= right) & (right < len(all_set))
            if boundary:
                is_valid &= (left * FANOUT**height < boundary) & (
                    (right + 1) * FANOUT**height > boundary
                )
            left, right = left[is_valid], right[is_valid]
            diff_bits = (
                all_set[left] & ~any_set[right] | all_set[right] & ~any_set[left]
            )
            is_close = (np.bitwise_count(diff_bits) <= self.max_distance) & (
                diff_bits & key_mask == 0
            )
            left, right = left[is_close], right[is_close]
            if height == 0:
                yield left, right
                continue
            left = (FANOUT * left[:, None] + left_child).ravel()
            right = (FANOUT * right[:, None] + right_child).ravel()
            for start in range(0, len(left), PAIRS_PER_BATCH):
                batch = slice(start, start + PAIRS_PER_BATCH)
                stack.append((height - 1, left[batch], right[batch]))


def _permute_bit_blocks(fingerprint: Column, blocks: list[tuple[int, int]]) -> Column:
    """Concatenate the fingerprint's bit ranges in `blocks` order, most significant first."""
    parts, bit_offset = [], FINGERPRINT_BITS
    for low, high in blocks:
        bit_offset -= high - low
        block = F.shiftrightunsigned(
            F.shiftleft(fingerprint, FINGERPRINT_BITS - high),
            FINGERPRINT_BITS - high + low,
        )
        parts.append(F.shiftleft(block, bit_offset))
    return reduce(lambda left, right: left.bitwiseOR(right), parts)


def _build_tree_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the bitwise AND and OR of the codes under each node, per level from the leaves up."""
    levels = [(codes, codes)]
    while len(levels[-1][0]) > 1:
        all_set, any_set = levels[-1]
        starts = np.arange(0, len(all_set), FANOUT)
        levels.append(
            (
                np.bitwise_and.reduceat(all_set, starts),
                np.bitwise_or.reduceat(any_set, starts),
            )
        )
    return levels


def _union_groups(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the groups of each pair using union-find. A group's root is its smallest index."""
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
