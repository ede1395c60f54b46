"""Tests that compare signature index search with brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hoopmart.llm import queries
from hoopmart.llm.lexical_search import Bm25, SignatureIndex, extract_search_terms
from hoopmart.llm.signatures import (
    FREQUENCY_THRESHOLDS,
    build_signature_blocks,
    count_thresholds_exceeded,
)
from hoopmart.llm.tokens import hash_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.league import create_df, values

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(rows, items, k: int = 20, k1: int = 12, b: int = 25) -> Counter:
    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    num_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    norms = [
        100 - b + b * counts.total() * num_docs // total_terms
        for _, counts in term_counts
    ]

    def score(terms: list[bytes], counts: Counter, norm: int) -> int:
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
            for term in terms
            if term in counts
        )

    results = Counter()
    for item_id, text in set(items):
        terms = tokenize(text)
        hits = [
            (doc_id, score(terms, counts, norm))
            for (doc_id, counts), norm in zip(term_counts, norms)
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        results.update(
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1]
        )
    return results


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(26)
    rows = [(n, generate_text(rng, rng.randint(1, 300))) for n in range(300)]
    rows += [(1000 + n, "a copied text about kobako") for n in range(150)]
    rows += [
        (None, "a copied text about kobako"),
        rows[0],
        rows[0],
        (0, "the same id, ba"),
    ]
    rows += [(2000, f"{generate_text(rng, 300_000)} needle")]
    return [*rows, *enumerate(EDGE_CASE_TEXTS, 3000)]


@pytest.fixture(scope="module")
def odd_index(spark, odd_rows) -> SignatureIndex:
    return SignatureIndex.build(with_colliding_columns(documents(spark, odd_rows)))


def test_bit_slices_never_underestimate_and_rarely_overestimate_counts():
    rng = random.Random(27)
    texts = [generate_text(rng, rng.choice([0, 3, 40, 2000])) for _ in range(1200)]
    tokens = extract_search_terms(pa.array(texts))
    doc_indices, terms, counts = tokens.counted_by(np.arange(len(texts)))
    exact = np.zeros((len(tokens.vocabulary), len(texts)), int)
    exact[terms, doc_indices] = (counts[:, None] > FREQUENCY_THRESHOLDS).sum(axis=1)
    estimated = np.zeros_like(exact)
    hashes = hash_terms(tokens.vocabulary)
    for block_docs, slices in build_signature_blocks(
        tokens, doc_indices, terms, counts
    ):
        estimated[:, block_docs] = count_thresholds_exceeded(
            slices, len(block_docs), hashes
        )
    assert (estimated >= exact).all() and 0 < (estimated > exact).mean() < 0.005


@pytest.mark.parametrize(
    ("k", "k1", "b", "block_chars"),
    [(20, 12, 25, 250_000), (3, 0, 100, 4000), (200, 20, 75, 9000)],
)
def test_edge_case_rankings_match_brute_force(
    spark, odd_rows, odd_index, k, k1, b, block_chars
):
    rng = random.Random(28)
    items = [(n, generate_text(rng, 1 + n * n)) for n in range(12)] + list(
        enumerate(EDGE_CASE_TEXTS, 20)
    )
    items += [
        (40, "NEEDLE!"),
        (None, "copied copied kobako"),
        (41, "unheard"),
        *[(42, "ba")] * 2,
    ]
    items += [(42, "same id"), (43, generate_text(rng, 500))]
    queries_df = with_colliding_columns(create_df(spark, ITEMS_SCHEMA, items))
    result_df = odd_index.search(queries_df, k, Bm25(k1, b), block_chars)
    assert Counter(values(result_df)) == brute_force_bm25(odd_rows, items, k, k1, b)


def test_empty_tables_and_texts_without_terms_return_no_results(spark, odd_index):
    queries_df = create_df(spark, ITEMS_SCHEMA, [(1, "ba")])
    for rows in ([], [(1, None), (2, "?!")]):
        assert SignatureIndex.build(documents(spark, rows)).search(queries_df).isEmpty()
    result_df = odd_index.search(create_df(spark, ITEMS_SCHEMA, []))
    assert result_df.isEmpty() and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_upper_bounds_prune_most_sample_documents(spark, samples):
    index = SignatureIndex.build(
        queries.read_table(spark, samples / "sf0.1", "documents")
    )
    items = read_sample_table(samples, "sf0.1", "benchmark").sort_values("item_id")
    kth_hits_df = index.search(spark.createDataFrame(items)).filter("rank = 20")
    score_thresholds = np.array(values(kth_hits_df, "item_id", "score"))[:, 1:]
    query_block = index.weigh(pa.array(items.text), Bm25())
    signatures = index.rows.filter("slices IS NOT NULL").collect()
    upper_bounds = np.hstack(
        [query_block.bounds(row.slices, row.lengths) for row in signatures]
    )
    assert (upper_bounds >= score_thresholds).mean() < 0.01


def test_sample_benchmark_rankings_match_brute_force(spark, samples):
    corpus = read_sample_table(samples, "sf0.01", "documents")
    items = read_sample_table(samples, "sf0.01", "benchmark")
    result_df = queries.benchmark_search(spark, samples / "sf0.01")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    expected = brute_force_bm25(zip(corpus.doc_id, corpus.text), zip(*items.T.values))
    assert Counter(values(result_df)) == expected
