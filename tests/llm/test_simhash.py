"""Test SimHash fingerprints, the Gray-order index and connected components against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hoopmart.llm import queries
from hoopmart.llm.components import connected_components
from hoopmart.llm.gray_index import GrayIndex
from hoopmart.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from hoopmart.operators.lineage import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.league import create_df, values
from tests.support.session import (
    NO_BROADCAST_CONF,
    count_shuffled_rows,
    settings,
    get_shuffled_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_close_pairs(
    ids: list, fingerprints: np.ndarray, max_distance: int
) -> list[tuple]:
    bits = fingerprints.view(np.uint64)
    index_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(ids[i], ids[j]) for i, j in index_pairs]


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "x " * 9,
        generate_text(random.Random(1), 70_000),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    actual = values(
        docs_df.select("doc_id", simhash(docs_df.text).alias("fingerprint"))
    )
    assert [signed % 2**64 for _, signed in actual] == [
        reference_fingerprint(text) for text in texts
    ]
    assert (
        docs_df.filter(simhash(docs_df.text) == F.xxhash64(F.lit("a b c d"))).count()
        == 1
    )


@pytest.mark.parametrize(
    "index",
    [
        GrayIndex(),
        GrayIndex(key_blocks=1),
        GrayIndex(key_blocks=1, page_size=7),
        GrayIndex(key_blocks=1, page_size=20, tile_pages=3),
        GrayIndex(key_blocks=3, page_size=100),
        GrayIndex(3, page_size=40),
        GrayIndex(0),
    ],
    ids=str,
)
def test_index_edges_yield_same_components_as_brute_force(spark, index):
    rng = random.Random(2)
    unique_fingerprints = {0, 1, 2**64 - 1, 2**63}
    for start in [0, *(rng.getrandbits(64) for _ in range(25))]:
        current = start
        for _ in range(20):
            current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
            unique_fingerprints.add(current)
    # Add skew: these fingerprints share most blocks, so their keys span many pages.
    unique_fingerprints |= {0xABCD << 40 | rng.getrandbits(24) for _ in range(400)}
    fingerprints = np.array(sorted(unique_fingerprints), np.uint64).view(np.int64)
    nodes = fingerprints.tolist()
    with Scratch(spark) as scratch:
        fingerprints_df = create_df(
            spark, "fingerprint bigint", [(node,) for node in nodes]
        )
        edges = index.links(fingerprints_df, scratch).collect()
    expected = reference_connected_components(
        nodes, brute_force_close_pairs(nodes, fingerprints, index.max_distance)
    )
    assert reference_connected_components(nodes, edges) == expected
    assert len(set(expected.values())) > 100


def test_default_key_fits_one_page_at_ten_billion_fingerprints():
    index = GrayIndex()
    num_keys = 2 ** (index.key_mask % 2**64).bit_count()
    assert 10**10 / num_keys <= index.page_size


def test_skewed_key_page_pairs_are_joined_once_across_many_tasks(spark):
    pages_df = spark.range(300).selectExpr(
        "0 AS layout", "IF(id < 200, 0, id) open_key", "id first"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        left_df, right_df = GrayIndex(tile_pages=20).tiles(pages_df)
        joined_df = left_df.alias("x").join(right_df.alias("y"), "tile")
        pairs = values(joined_df, "x.first", "y.first", "spark_partition_id()")
    skewed_key_pairs = [(x, y) for x in range(200) for y in range(200)]
    assert [pair[:2] for pair in pairs] == skewed_key_pairs + [
        (n, n) for n in range(200, 300)
    ]
    assert (
        np.bincount([partition_id for _, _, partition_id in pairs]).max()
        < len(pairs) / 3
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(3).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 300))]
    edges += [(7, 7), (500, 100)]
    with Scratch(spark) as scratch:
        edges_df = create_df(
            spark, "a bigint, b bigint", [*edges, (None, 5), (900, 900)]
        )
        actual = values(connected_components(edges_df, scratch))
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_sample_corpus_groups_match_brute_force(spark, samples):
    corpus_pdf = read_sample_table(samples, "sf0.01", "documents")
    ids = corpus_pdf.doc_id.tolist()
    fingerprints = np.array(
        [reference_fingerprint(text) for text in corpus_pdf.text], np.uint64
    )
    roots = reference_connected_components(
        ids, brute_force_close_pairs(ids, fingerprints, 4)
    )
    expected = [
        (i, f"{fingerprint:016x}", roots[i])
        for i, fingerprint in zip(ids, fingerprints)
    ]
    assert values(queries.simhash_groups(spark, samples / "sf0.01")) == sorted(expected)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(4)
    base_text, other_text, null_id_text = (generate_text(rng, 3000) for _ in range(3))
    rows = [
        (9, base_text),
        (5, f"{base_text.upper()} more"),
        (None, base_text),
        (3, other_text),
        (3, other_text),
    ]
    rows += [(None, null_id_text), (2, None), (1, "")]
    corpus_df = with_colliding_columns(documents(spark, rows))
    groups = values(near_duplicate_groups(corpus_df), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, 5),
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (5, 5),
        (9, 5),
    ]

    with settings(spark, NO_BROADCAST_CONF):
        deduplicated_df = drop_near_duplicates(corpus_df)
        non_filter_shuffles = [
            columns
            for columns in get_shuffled_columns(deduplicated_df)
            if "_word" not in columns
        ]
        assert sum(len(columns) > 1 for columns in non_filter_shuffles) == 1
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, null_id_text),
        (1, ""),
        (3, other_text),
        rows[1],
    ]
    assert deduplicated_df.columns == corpus_df.columns
    assert_colliding_columns_unchanged(deduplicated_df)


def test_unique_texts_are_not_shuffled(spark):
    rng = random.Random(39)
    rows = [(n, generate_text(rng, 50)) for n in range(400)]
    with settings(spark, NO_BROADCAST_CONF):
        deduplicated_df = drop_near_duplicates(
            documents(spark, [*rows, rows[0], (400, rows[1][1])])
        )
        assert (
            values(deduplicated_df) == rows
            and 0 < count_shuffled_rows(deduplicated_df, "key") < 10
        )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
