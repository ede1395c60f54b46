"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

Each group is recursively split at quantiles, one axis at a time, until every cell fits in one task.
Each point first searches its own cell, which gives an upper bound on the distance to its
neighbours, and then searches only the other cells within that radius.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.lineage import materialize
from hoopmart.operators.projection import derive
from hoopmart.operators.ranking import ascending, top_k

# Distances are rounded to this many decimals so that floating-point error cannot break ties.
DISTANCE_DECIMALS = 12

QUARTILES = "array(0.25, 0.5, 0.75)"


def nearest_neighbours(
    df: DataFrame,
    by: Sequence[str],
    id_columns: Sequence[str],
    coordinates: Sequence[str],
    k: int,
    cell_size: int = 2048,
) -> DataFrame:
    """For each row, find the k nearest other rows in its group by Euclidean distance.

    `id_columns` identify a row within its group and break ties. The result contains the `by` and
    ID columns, a 1-based `place`, `neighbour` (a struct of its ID columns) and `distance`. The
    input is read twice, so materialize it first if it is expensive to compute.
    """
    points = df.selectExpr(
        f"struct({', '.join(by)}) AS space",
        f"struct({', '.join(id_columns)}) AS point",
        f"{_array_expr(f'double({axis})' for axis in coordinates)} AS position",
    )
    # Among points with the same position, only the first k + 1 can be another point's neighbour,
    # and a single search covers all of them.
    position_key = ["space", "position"]
    candidates = top_k(points, position_key, ascending("point"), k + 1)
    cell_points, levels = _partition_into_cells(candidates, len(coordinates), cell_size)

    matches = _search_cells(cell_points.filter("place = 1"), cell_points, k + 1)
    if levels:
        matches = materialize(matches)
        matches = matches.unionByName(
            _search_cells(
                _find_candidate_cells(matches, levels, k + 1), cell_points, k + 1
            )
        )

    nearest = top_k(
        matches, position_key, ascending("distance", "neighbour"), k + 1
    ).drop("place")
    pairs = points.join(nearest, position_key).filter("point <> neighbour")
    ranked = top_k(pairs, ["space", "point"], ascending("distance", "neighbour"), k)
    return ranked.select("space.*", "point.*", "place", "neighbour", "distance")


def _partition_into_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their `cell`, and each tree level's splits (cell, axis, boundaries).

    An oversized cell is split at the quartiles of its highest-variance axis. Points on a boundary
    are hash-distributed across the adjacent child cells, so cells shrink at every level.
    """
    axes = [f"position[{axis}]" for axis in range(dimensions)]
    cell_points = materialize(derive(points, cell="to_json(space)"))
    levels = []
    while True:
        cell_stats = aggregate_by(
            cell_points,
            ["cell"],
            size="count(*)",
            spreads=_array_expr(f"stddev_pop({axis})" for axis in axes),
            quartiles=_array_expr(
                f"percentile_approx({axis}, {QUARTILES}, 100)" for axis in axes
            ),
        )
        splits = materialize(
            cell_stats.filter(f"size > {cell_size}").selectExpr(
                "cell",
                "int(array_position(spreads, array_max(spreads))) - 1 AS axis",
                "quartiles[axis] AS cuts",
            )
        )
        if splits.isEmpty():
            return cell_points, levels
        levels.append(splits)
        with_splits = derive(
            lookup_join(cell_points, splits, {"cell": "cell"}),
            below="size(filter(cuts, cut -> cut < position[axis]))",
            touched="size(filter(cuts, cut -> cut = position[axis]))",
        )
        child_cell = "IF(cuts IS NULL, cell, cell || (below + pmod(xxhash64(cell, point), touched + 1)))"
        cell_points = materialize(
            derive(with_splits, cell=child_cell).select(*cell_points.columns)
        )


def _find_candidate_cells(
    local_matches: DataFrame, levels: Sequence[DataFrame], k: int
) -> DataFrame:
    """For each query position, find the other cells that could contain a closer neighbour."""
    queries = aggregate_by(
        local_matches.withColumnRenamed("cell", "home"),
        ["space", "position", "home"],
        reach=f"IF(count(*) < {k}, double('inf'), max(distance) + 1e-9)",
    )
    # `gaps` holds the per-axis distance from the query position to the candidate cell's bounds.
    candidates = derive(
        queries, cell="to_json(space)", gaps="transform(position, x -> 0D)"
    )
    for splits in levels:
        exploded = derive(
            lookup_join(candidates, splits, {"cell": "cell"}),
            part="explode_outer(sequence(0, array_size(cuts)))",
        )
        gap = "greatest(get(cuts, part - 1) - position[axis], position[axis] - get(cuts, part))"
        child_cells = derive(
            exploded,
            cell="concat_ws('', cell, part)",
            gaps=f"transform(gaps, (known, i) -> IF(i = axis, greatest(known, {gap}), known))",
        )
        within_radius = (
            "sqrt(aggregate(gaps, 0D, (total, gap) -> total + gap * gap)) <= reach"
        )
        candidates = child_cells.filter(within_radius).select(*candidates.columns)
    return candidates.filter("cell <> home")


def _search_cells(queries: DataFrame, cell_points: DataFrame, k: int) -> DataFrame:
    """Return the k nearest points in each query's cell, including ties with the k-th."""
    decimals, batch_size = DISTANCE_DECIMALS, 256

    # Closures are serialized by value, so executors need NumPy and Arrow but not this package.
    def search_cell(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        def to_matrix(positions: pa.ChunkedArray) -> np.ndarray:
            return (
                positions.combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(positions), -1)
            )

        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if query_table.num_rows and point_table.num_rows:
            origins = to_matrix(query_table["position"])
            targets = to_matrix(point_table["member_position"])
            kth = min(k, len(targets)) - 1
            for start in range(0, len(origins), batch_size):
                offsets = origins[start : start + batch_size, None, :] - targets
                distances = np.sqrt(np.einsum("ijk,ijk->ij", offsets, offsets)).round(
                    decimals
                )
                kth_distances = np.partition(distances, kth, axis=1)[:, [kth]]
                query_idx, point_idx = np.nonzero(distances <= kth_distances)
                matches.append(
                    (query_idx + start, point_idx, distances[query_idx, point_idx])
                )
        query_idx, point_idx, distances = map(
            np.concatenate, zip(*matches, strict=True)
        )
        pairs = query_table.take(query_idx).append_column(
            "neighbour", point_table["point"].take(point_idx)
        )
        return pairs.append_column("distance", pa.array(distances))

    query_df = queries.select("cell", "space", "position")
    point_df = cell_points.selectExpr(
        "cell AS member_cell", "point", "position AS member_position"
    )
    schema = StructType([*query_df.schema]).add(
        "neighbour", cell_points.schema["point"].dataType
    )
    # Cells are small but CPU-intensive, so AQE must not coalesce their partitions.
    num_partitions = int(
        cell_points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    queries_by_cell = query_df.repartition(num_partitions, "cell").groupBy("cell")
    points_by_cell = point_df.repartition(num_partitions, "member_cell").groupBy(
        "member_cell"
    )
    cogrouped = queries_by_cell.cogroup(points_by_cell)
    return cogrouped.applyInArrow(search_cell, schema.add("distance", DoubleType()))


def _array_expr(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
