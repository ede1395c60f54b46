"""Product quantisation of vectors into one byte per subvector, using exact integer arithmetic.

Each subspace has a codebook, trained on all vectors with Lloyd's algorithm (k-means). Distances
from every subvector to a few fixed pivots are precomputed and stored with it. Each iteration only
computes centroid-to-pivot distances, which `pivot_search` uses to prune candidate centroids.
Only per-task partial sums are shuffled, and only codebook-sized results reach the driver.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.pivot_search import (
    NearestNeighbors,
    choose_pivots,
    lower_bounds,
    find_nearest_entries,
    pivot_distances,
)
from hoopmart.llm.workers import Batches, map_batches, map_partitions
from hoopmart.operators.lineage import Scratch, materialize

# Number of leading vectors to choose pivots from. Pivots affect performance, never the result.
PIVOT_CANDIDATES = 1024
# Upper bound on squared distances, so that they fit in a long and their square roots in an int.
MAX_ERROR = 2**62


@dataclass(frozen=True)
class Quantizer:
    """Product quantisation settings.

    Each component x is converted to floor(`scale` * x), and each vector is split into `parts`
    contiguous subvectors of equal length. Each subspace has a codebook of `entries` centroids,
    trained for `rounds` iterations and searched using `pivots` pivots.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096
    pivots: int = 8

    def __post_init__(self):
        all_positive = min(self.parts, self.entries, self.scale, self.pivots) > 0
        if not all_positive or self.entries > 256 or self.rounds < 0:
            raise ValueError(f"Invalid settings: {self}")


@dataclass(frozen=True)
class Codebooks:
    """Centroids (`entries`) and `pivots`, each with shape (subspace, index, component)."""

    entries: np.ndarray
    pivots: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return a fingerprint: the SHA-256 of all centroid components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code. Return null for a null code."""
        subvectors = [
            F.get(
                F.lit(codebook.tolist()),
                F.conv(F.hex(F.substring(code, n, 1)), 16, 10).cast("int"),
            )
            for n, codebook in enumerate(self.entries / self.scale, 1)
        ]
        return F.concat(*(subvector.cast("array<double>") for subvector in subvectors))

    def assign(self, batch: pa.RecordBatch) -> list[NearestNeighbors]:
        """Find the nearest centroids to a batch's `components` in each subspace."""
        subvectors, cached_distances = (
            _to_subvectors(batch[name], self) for name in ("components", "distances")
        )
        return [
            find_nearest_entries(
                points,
                codebook,
                lower_bounds(distances, pivot_distances(codebook, pivots)),
            )
            for points, distances, codebook, pivots in zip(
                subvectors, cached_distances, self.entries, self.pivots
            )
        ]


def compress_vectors(
    vectors: DataFrame, quantizer: Quantizer = Quantizer(), carry: Sequence[str] = ()
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on all (`vec_id`, `embedding`) rows and encode those rows.

    The returned DataFrame has `vec_id`, the passthrough columns in `carry`, a binary `code` with
    one centroid index per subvector, and `error`, the squared reconstruction error in integer units.

    Null vectors and vectors with a null or non-finite component are dropped. Codebooks are
    initialised from the vectors with the smallest ids (nulls last, ties broken by components), so
    they have fewer centroids if there are too few vectors. Each subvector is assigned to its
    nearest centroid, with ties going to the lowest index. Each centroid is then updated to the
    floored mean of its cluster, or left unchanged if the cluster is empty. Duplicate rows all count.

    Codebooks are trained for the most common dimension that splits into equal subvectors, with
    ties going to the smallest. Other vectors, including empty ones, are excluded from training and
    get a null code and error. Raises ValueError if the component range is so wide that an error
    could overflow a long.
    """
    quantized_df = _quantize_vectors(vectors, quantizer.scale, carry)
    dimension = _most_common_dimension(quantized_df, quantizer.parts)
    matches_dimension = F.size("components").eqNullSafe(dimension)
    codebooks = _init_codebooks(quantized_df.filter(matches_dimension), quantizer)
    passthrough_ddl = f"own {dict(quantized_df.dtypes)['own']}"
    with Scratch(vectors.sparkSession) as scratch:
        schema = f"{passthrough_ddl}, components array<long>, distances array<int>"
        training_df = scratch.write(
            map_batches(
                quantized_df.filter(matches_dimension),
                partial(_append_distances, codebooks),
                schema,
            )
        )
        for _ in range(quantizer.rounds):
            codebooks = _update_centroids(training_df.drop("own"), codebooks)
        encoded_df = map_batches(
            training_df,
            partial(_encode, codebooks),
            f"{passthrough_ddl}, code binary, error long",
        )
        skipped_df = quantized_df.filter(~matches_dimension).select("own")
        codes_df = materialize(
            encoded_df.unionByName(skipped_df, allowMissingColumns=True)
        )
    return codebooks, codes_df.select("own.*", "code", "error").toDF(
        "vec_id", *carry, "code", "error"
    )


def _quantize_vectors(
    vectors: DataFrame, scale: int, carry: Sequence[str]
) -> DataFrame:
    """Convert finite vectors to integer `components`, packing the id and `carry` columns into `own`."""
    vector = vectors["embedding"].cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    passthrough = F.struct(
        *(vectors[name].alias(f"c{n}") for n, name in enumerate(["vec_id", *carry]))
    )
    components = F.transform(vector, lambda x: F.floor(x * scale))
    return vectors.filter(is_finite).select(
        passthrough.alias("own"), components.alias("components")
    )


def _most_common_dimension(df: DataFrame, num_subvectors: int) -> int | None:
    length_stats_df = df.groupBy(F.size("components").alias("length")).agg(
        F.count("*").alias("vectors"),
        F.min(F.array_min("components")).alias("low"),
        F.max(F.array_max("components")).alias("high"),
    )
    divisible_df = length_stats_df.filter(
        f"length > 0 AND length % {num_subvectors} = 0"
    )
    most_common = divisible_df.orderBy(F.desc("vectors"), "length").first()
    if (
        most_common
        and most_common.length
        * (max(most_common.high, 0) - min(most_common.low, 0)) ** 2
        >= MAX_ERROR
    ):
        raise ValueError(
            f"Components from {most_common.low} to {most_common.high} need a smaller scale"
        )
    return most_common and most_common.length


def _init_codebooks(df: DataFrame, quantizer: Quantizer) -> Codebooks:
    candidates_df = df.orderBy(F.asc_nulls_last("own.c0"), "components").limit(
        PIVOT_CANDIDATES
    )
    vectors = np.array(
        [row.components for row in candidates_df.select("components").collect()],
        np.int64,
    )
    if not len(vectors):
        empty = np.zeros((quantizer.parts, 0, 0), np.int64)
        return Codebooks(empty, empty, quantizer.scale)
    subvectors = vectors.reshape(len(vectors), quantizer.parts, -1).swapaxes(0, 1)
    pivots = np.stack(
        [choose_pivots(points, quantizer.pivots) for points in subvectors]
    )
    return Codebooks(subvectors[:, : quantizer.entries].copy(), pivots, quantizer.scale)


def _update_centroids(training_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. A `cell` is one centroid component, so the collect is bounded."""
    partial_sums_df = map_partitions(
        training_df,
        partial(_sum_by_cell, codebooks),
        "cell long, total long, members long",
    )
    totals_df = partial_sums_df.groupBy("cell").agg(
        F.sum(partial_sums_df.total.cast("decimal(28)")), F.sum("members")
    )
    centroids = codebooks.entries.copy()
    for cell, total, count in totals_df.collect():
        centroids.flat[cell] = int(total) // count
    return replace(codebooks, entries=centroids)


def _append_distances(codebooks: Codebooks, batch: pa.RecordBatch) -> pa.RecordBatch:
    subvectors = _to_subvectors(batch["components"], codebooks)
    distances = np.hstack(list(map(pivot_distances, subvectors, codebooks.pivots)))
    offsets = np.arange(len(batch) + 1) * distances.shape[1]
    return batch.append_column(
        "distances", pa.ListArray.from_arrays(offsets, distances.ravel())
    )


def _sum_by_cell(codebooks: Codebooks, batches: Batches) -> Batches:
    totals = np.zeros_like(codebooks.entries)
    counts = np.zeros_like(codebooks.entries)
    for batch in batches:
        subvectors = _to_subvectors(batch["components"], codebooks)
        for subspace, nearest in enumerate(codebooks.assign(batch)):
            for position, values in enumerate(subvectors[subspace].T):
                np.add.at(totals[subspace, :, position], nearest.entries, values)
            counts[subspace] += np.bincount(nearest.entries, minlength=counts.shape[1])[
                :, None
            ]
    nonempty_cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": nonempty_cells,
            "total": totals.flat[nonempty_cells],
            "members": counts.flat[nonempty_cells],
        }
    )


def _encode(codebooks: Codebooks, batch: pa.RecordBatch) -> pa.RecordBatch:
    assignments = codebooks.assign(batch)
    centroid_indices = np.column_stack(
        [nearest.entries for nearest in assignments]
    ).astype(np.uint8)
    codes = pa.array(map(bytes, centroid_indices), pa.binary())
    errors = sum(nearest.distances for nearest in assignments)
    return pa.record_batch({"own": batch["own"], "code": codes, "error": errors})


def _to_subvectors(list_array: pa.ListArray, codebooks: Codebooks) -> np.ndarray:
    """Reshape equal-length lists into an array with shape (subspace, row, component)."""
    values = (
        list_array.flatten()
        .to_numpy()
        .reshape(len(list_array), len(codebooks.entries), -1)
    )
    return np.ascontiguousarray(values.swapaxes(0, 1))
