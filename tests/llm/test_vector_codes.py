"""Test the pivot search and product quantization codebooks against brute-force search."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hoopmart.llm import queries
from hoopmart.llm.pivot_search import (
    choose_pivots,
    lower_bounds,
    find_nearest_entries,
    pivot_distances,
)
from hoopmart.llm.vector_codes import Quantizer, compress_vectors
from tests.llm.corpus import read_sample_table, with_colliding_columns
from tests.support.league import values

SMALL_QUANTIZER = Quantizer(parts=2, entries=3, rounds=3, scale=4, pivots=2)


def create_vectors_df(spark, rows: list[tuple]):
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(3)


def brute_force_quantize(
    embeddings: list, quantizer: Quantizer
) -> tuple[list, list[bytes], list[int]]:
    """Return the codebooks, codes and quantization errors. The embeddings must be sorted by ID."""
    int_vectors = np.array(
        [[math.floor(quantizer.scale * float(x)) for x in e] for e in embeddings]
    )
    codebooks, codes, errors = [], [], 0
    for points in np.split(int_vectors, quantizer.parts, axis=1):
        codebook = points[: quantizer.entries].copy()
        for remaining_rounds in reversed(range(quantizer.rounds + 1)):
            distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            for entry in set(assignments) if remaining_rounds else ():
                codebook[entry] = (
                    points[assignments == entry].sum(axis=0)
                    // (assignments == entry).sum()
                )
        codebooks.append(codebook.tolist())
        codes.append(assignments.tolist())
        errors += distances.min(axis=1)
    return codebooks, list(map(bytes, zip(*codes))), errors.tolist()


def search_nearest_entries(points: np.ndarray, entries: np.ndarray, pivots: int):
    pivot_points = choose_pivots(points, pivots)
    bounds = lower_bounds(
        pivot_distances(points, pivot_points), pivot_distances(entries, pivot_points)
    )
    return bounds, find_nearest_entries(points, entries, bounds)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.one_of(arrays(int, (20, 3), elements=st.integers(-n, n)) for n in (2, 40, 2**29))
)
def test_pruned_search_finds_first_nearest_entry(vectors):
    points, entries = vectors[:13], vectors[10:]
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    bounds, nearest = search_nearest_entries(points, entries, pivots=3)
    assert (bounds <= distances).all()
    assert nearest.entries.tolist() == distances.argmin(axis=1).tolist()
    assert nearest.distances.tolist() == distances.min(axis=1).tolist()


def test_integer_square_roots_are_exact_beyond_double_precision():
    points = np.array([[2**30 + 1, 0], [2**30, 46_340], [2**30, 46_341]])
    expected = [[math.isqrt(int(x) ** 2 + int(y) ** 2)] for x, y in points]
    assert pivot_distances(points, np.zeros((1, 2), int)).tolist() == expected


@pytest.mark.parametrize(
    ("centre_spread", "most_evaluated"), [(0, 2 / 3), (2000, 1 / 4)]
)
def test_pivots_prune_more_distance_evaluations_for_clustered_points(
    centre_spread, most_evaluated
):
    rng = np.random.default_rng(21)
    centres = np.tile(rng.normal(0, centre_spread, (16, 8)), (250, 1))
    points = rng.normal(centres, 500).astype(int)
    _, nearest = search_nearest_entries(points, points[:16], Quantizer().pivots)
    assert nearest.evaluations < most_evaluated * 16 * len(points)


def test_invalid_rows_are_dropped_or_unencoded_and_ties_and_duplicates_are_kept(spark):
    rng = random.Random(22)
    valid_rows = [
        (n // 2, [rng.randint(-3, 3) / 8 for _ in range(4)], None) for n in range(30)
    ]
    valid_rows += [valid_rows[0], valid_rows[0], (None, [-9.0, 0.0, 0.0, 0.0], 1)]
    invalid_vectors = [
        None,
        [1.0, None, 0.0, 0.0],
        [math.nan] * 4,
        [0.0, 0.0, -math.inf, 0.0],
    ]
    rows = [
        *valid_rows,
        *((-1, vector, 0) for vector in invalid_vectors),
        (-2, [], 0),
        (-3, [1.0] * 6, 0),
    ]
    vectors_df = with_colliding_columns(
        create_vectors_df(spark, rows).selectExpr("*", "label AS components")
    )
    codebooks, encoded_df = compress_vectors(
        vectors_df, SMALL_QUANTIZER, carry=["components"]
    )

    valid_rows.sort(
        key=lambda row: (row[0] is None, row[0], [math.floor(4 * x) for x in row[1]])
    )
    expected_codebooks, codes, errors = brute_force_quantize(
        [row[1] for row in valid_rows], SMALL_QUANTIZER
    )
    expected = [
        (row[0], row[2], code, error)
        for row, code, error in zip(valid_rows, codes, errors)
    ]
    assert Counter(values(encoded_df)) == Counter(
        [*expected, (-2, 0, None, None), (-3, 0, None, None)]
    )
    assert codebooks.entries.tolist() == expected_codebooks


def test_decoding_is_exact_with_fewer_vectors_than_entries(spark):
    rows = [(1, [0.25, -1.5, 2.0, 0.0], 0), (2, [1.0, 1.0, -0.75, 3.0], 0), (3, [], 0)]
    codebooks, encoded_df = compress_vectors(
        create_vectors_df(spark, rows), SMALL_QUANTIZER
    )
    decoded = dict(
        encoded_df.select("vec_id", codebooks.decode(encoded_df.code)).collect()
    )
    assert decoded == {1: rows[0][1], 2: rows[1][1], 3: None}


def test_empty_table_has_no_codes_and_out_of_range_components_raise(spark):
    codebooks, encoded_df = compress_vectors(
        create_vectors_df(spark, []), SMALL_QUANTIZER
    )
    assert encoded_df.isEmpty() and encoded_df.columns == ["vec_id", "code", "error"]
    assert codebooks.entries.size == 0
    with pytest.raises(ValueError, match="smaller scale"):
        compress_vectors(
            create_vectors_df(spark, [(1, [1e12, 0.0], 0)]), SMALL_QUANTIZER
        )


def test_sample_vector_codes_match_brute_force(spark, samples):
    vectors_pdf = read_sample_table(samples, "sf0.01", "embeddings").sort_values(
        "vec_id"
    )
    codebooks, codes, vectors_pdf["error"] = brute_force_quantize(
        vectors_pdf.embedding, Quantizer()
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = vectors_pdf.groupby("label", dropna=False).error.transform("sum")
    expected = zip(
        vectors_pdf.vec_id, map(bytes.hex, codes), vectors_pdf.error, error_by_label
    )
    actual = values(queries.vector_codes(spark, samples / "sf0.01"))
    assert actual == [(*row, digest) for row in expected]
