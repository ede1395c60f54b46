"""Exact BM25 rankings from an index of bit-sliced Bloom signatures.

The signatures overestimate a document's terms and their frequencies, so a weighted sum of their
slices is an upper bound on its score. A search scans them twice. The first pass selects each
query's highest bounds, whose exact scores give a threshold that the k-th result must reach. The
second selects every document whose bound reaches that threshold. Only those candidates are fetched
and scored exactly; all others can be safely pruned. There are no posting lists, and indexing does
not shuffle the texts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmart.llm.signatures import (
    FREQUENCY_THRESHOLDS,
    build_signature_blocks,
    count_thresholds_exceeded,
)
from hoopmart.llm.tokens import (
    Tokens,
    sizes_to_offsets,
    get_bytes_and_offsets,
    hash_terms,
    words,
)
from hoopmart.llm.workers import Batches, map_batches, map_partitions
from hoopmart.operators.lineage import Scratch, materialize
from hoopmart.operators.membership import filter_bloom_matches
from hoopmart.operators.ranking import descending_by, top_k

# An index row is either a signature block or a `term`'s document frequency (`holders`) in one batch.
INDEX_SCHEMA = (
    "keys array<long>, lengths array<long>, slices binary, term string, holders long"
)
# Each term is hashed and counted once per batch of texts, so larger batches than usual pay off.
MAX_SLICE_BYTES = 4 * 2**20
# Candidates scored per requested result to set the score threshold. Does not affect results.
CANDIDATES_PER_RESULT = 2

# Byte normalization table: lowercases A-Z and maps non-alphanumeric ASCII to spaces.
TERM_BYTE_TABLE = np.array(
    [
        ord(chr(b).lower() if chr(b).isalnum() else " ") if b < 128 else b
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """Integer BM25, with k1 in tenths and b in hundredths. Every division rounds down."""

    k1_tenths: int = 12
    b_percent: int = 25

    # Saturation limit: a term's score per unit of weight as its frequency tends to infinity.
    FULL_GAIN = 1_000_000

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"Invalid settings: {self}")

    def weight(self, doc_freq: int, documents: int) -> int:
        """Return the inverse document frequency in thousandths."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def norms(self, lengths: list[int], documents: int, total_terms: int) -> np.ndarray:
        """Return each length relative to the corpus mean, in hundredths and damped by b."""
        relative = [
            self.b_percent * length * documents // total_terms for length in lengths
        ]
        return 100 - self.b_percent + np.array(relative, np.int64)

    def gains(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the score per unit of term weight for each term frequency."""
        divisors = np.maximum(1000 * term_freqs + self.k1_tenths * norms, 1)
        return 1000 * self.FULL_GAIN * term_freqs // divisors


@dataclass(frozen=True)
class SignatureIndex:
    """A corpus of `key`, `doc_id` and `text`, with its index rows and document and term counts."""

    corpus: DataFrame
    rows: DataFrame
    documents: int
    terms: int

    @classmethod
    def build(cls, documents: DataFrame) -> "SignatureIndex":
        """Index rows of `doc_id` and `text` in one scan. The index lasts for the caller's scope.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
        null text has no terms, and texts without terms are excluded from the document count.
        Duplicate rows are indexed as separate documents.
        """
        corpus = documents.select(
            F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text"
        )
        index_fn = partial(
            _build_index_batches, to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
        )
        rows = materialize(
            map_partitions(
                corpus.drop("doc_id"), index_fn, INDEX_SCHEMA, MAX_SLICE_BYTES
            )
        )
        lengths = rows.select(F.explode("lengths").alias("length"))
        return cls(
            corpus, rows, *lengths.selectExpr("count(*)", "nvl(sum(length), 0)").first()
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        scoring: Bm25 = Bm25(),
        block_chars: int = 250_000,
    ) -> DataFrame:
        """Return the top k documents with a positive score for each row of `item_id` and `text`.

        The output has `item_id`, a 1-based `rank`, `doc_id` and `score`. Every occurrence of a
        query term counts. Ties are broken by `doc_id`, nulls last. Query rows are deduplicated,
        different texts with the same id are ranked separately, and a query without terms has no
        results.

        Queries run against the whole corpus in blocks of about `block_chars` characters, which
        bounds the broadcast size and does not affect results.
        """
        if min(k, block_chars) < 1:
            raise ValueError(
                "The number of results and the size of a block must be positive"
            )
        with Scratch(queries.sparkSession) as scratch:
            text = F.make_valid_utf8(queries["text"].cast("string")).alias("text")
            deduped = scratch.write(
                queries.select("item_id", text).dropna(subset="text").distinct()
            )
            num_blocks = math.ceil(
                (deduped.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
            )
            block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
            results = [
                self._rank(deduped.where(block_id == n), k, scoring)
                for n in range(num_blocks)
            ]
        return reduce(DataFrame.unionByName, results)

    def weigh(self, texts: pa.Array, scoring: Bm25) -> "QueryBlock":
        """Weight the query terms by inverse document frequency. Only query terms are shuffled."""
        tokens = extract_search_terms(texts)
        term_table = pa.table({"term": tokens.vocabulary.cast(pa.string())})
        terms_df = F.broadcast(self.rows.sparkSession.createDataFrame(term_table))
        doc_freqs = dict(
            self.rows.join(terms_df, "term").groupBy("term").sum("holders").collect()
        )
        idfs = [
            scoring.weight(doc_freqs[term], self.documents) if term in doc_freqs else 0
            for term in tokens.vocabulary.to_pylist()
        ]
        query_indices, term_ids, term_freqs = tokens.counted_by(np.arange(len(texts)))
        offsets = sizes_to_offsets(np.bincount(query_indices, minlength=len(texts)))
        weights = np.array(idfs, np.int64)[term_ids] * term_freqs
        query_tokens = Tokens(tokens.vocabulary, term_ids, offsets)
        return QueryBlock(query_tokens, weights, scoring, self.documents, self.terms)

    def _rank(self, queries: DataFrame, k: int, scoring: Bm25) -> DataFrame:
        spark = queries.sparkSession
        items = queries.toArrow()
        shared = spark.sparkContext.broadcast(
            self.weigh(items["text"].combine_chunks(), scoring)
        )
        thresholds = np.ones(len(items), np.int64)
        with Scratch(spark) as scratch:

            def rank_candidates(candidates: DataFrame) -> DataFrame:
                scored = self._scored(
                    scratch.write(_group_by_document(candidates)), shared
                )
                return top_k(scored, ["query"], descending_by("score", "doc_id"), k)

            local_top = self._bounded(
                partial(_select_top_candidates, shared, CANDIDATES_PER_RESULT * k)
            )
            global_top = top_k(
                local_top,
                ["query"],
                descending_by("bound", "key"),
                CANDIDATES_PER_RESULT * k,
            )
            # Collects at most one row per query in the block.
            for kth_result in (
                rank_candidates(global_top).where(F.col("place") == k).collect()
            ):
                thresholds[kth_result.query] = kth_result.score
            ranked = rank_candidates(
                self._bounded(partial(_filter_by_min_bound, shared, thresholds))
            )

            id_lookup = items.select(["item_id"]).append_column(
                "query", [np.arange(len(items))]
            )
            joined = ranked.join(F.broadcast(spark.createDataFrame(id_lookup)), "query")
            results = materialize(
                joined.selectExpr("item_id", "place AS rank", "doc_id", "score")
            )
        shared.destroy()
        return results

    def _bounded(self, select_candidates: Callable[[Batches], Batches]) -> DataFrame:
        blocks = self.rows.where("slices IS NOT NULL").select(
            "keys", "lengths", "slices"
        )
        return map_partitions(
            blocks, select_candidates, "query long, key long, bound long"
        )

    def _scored(self, candidates: DataFrame, shared: Broadcast) -> DataFrame:
        """Score candidates exactly. A Bloom filter drops nearly all other texts before the join."""
        texts = filter_bloom_matches(
            self.corpus, candidates.select("key"), candidates.count()
        )
        schema = f"query long, doc_id {dict(self.corpus.dtypes)['doc_id']}, score long"
        scored = map_batches(
            texts.join(candidates, "key"), partial(_score_candidates, shared), schema
        )
        return scored.where("score > 0")


@dataclass(frozen=True)
class QueryBlock:
    """The distinct terms of a block of queries, their TF-IDF weights, and the corpus size."""

    asked: Tokens
    weights: np.ndarray
    scoring: Bm25
    documents: int
    terms: int

    def __len__(self) -> int:
        return len(self.asked.sizes)

    def bounds(self, slices: bytes, lengths: list[int]) -> np.ndarray:
        """Return a score upper bound for each query and each document in a signature block."""
        norms = self.scoring.norms(lengths, self.documents, self.terms)
        # A frequency that exceeds s thresholds is at most threshold s, or unbounded past the last.
        gains = self.scoring.gains(FREQUENCY_THRESHOLDS[:, None], norms)
        gains = np.vstack([gains, np.full(len(norms), self.scoring.FULL_GAIN)]).astype(
            np.int32
        )
        num_exceeded = count_thresholds_exceeded(slices, len(norms), self._hashes)
        term_gains = np.take_along_axis(gains, num_exceeded, axis=0)
        return np.array(
            [np.einsum("t,td->d", w, term_gains[ids]) for ids, w in self._queries]
        )

    def scores(self, texts: pa.Array, queries: list[list[int]]) -> Iterator[int]:
        """Yield the exact score of each text for each of its queries, in input order."""
        tokens = extract_search_terms(texts)
        oov_id = len(self.asked.vocabulary)
        id_map = (
            pc.index_in(tokens.vocabulary, self.asked.vocabulary)
            .fill_null(oov_id)
            .to_numpy()
        )
        norms = self.scoring.norms(tokens.sizes.tolist(), self.documents, self.terms)
        for term_ids, norm, query_ids in zip(
            np.split(tokens.ids, tokens.offsets[1:-1]), norms, queries
        ):
            term_freqs = np.bincount(id_map[term_ids], minlength=oov_id)
            for ids, weights in map(self._queries.__getitem__, query_ids):
                yield weights @ self.scoring.gains(term_freqs[ids], norm)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_terms(self.asked.vocabulary)

    @cached_property
    def _queries(self) -> list[tuple[np.ndarray, np.ndarray]]:
        spans = (slice(*ends) for ends in pairwise(self.asked.offsets))
        return [(self.asked.ids[span], self.weights[span]) for span in spans]


def extract_search_terms(texts: pa.Array) -> Tokens:
    """Tokenize texts into terms, as defined in `SignatureIndex.build`."""
    data, offsets = get_bytes_and_offsets(texts)
    buffers = map(pa.py_buffer, (offsets, TERM_BYTE_TABLE.take(data)))
    return words(pa.LargeStringArray.from_buffers(len(texts), *buffers))


def _group_by_document(candidates: DataFrame) -> DataFrame:
    """Collect `queries` per `key` so each text is fetched once. The block size bounds each set."""
    return candidates.groupBy("key").agg(F.collect_set("query").alias("queries"))


def _build_index_batches(schema: pa.Schema, batches: Batches) -> Batches:
    def make_batch(count: int, **columns) -> pa.RecordBatch:
        arrays = [
            columns.get(field.name, pa.nulls(count, field.type)) for field in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    for batch in batches:
        tokens, keys = extract_search_terms(batch["text"]), batch["key"].to_numpy()
        doc_indices, term_ids, term_freqs = tokens.counted_by(np.arange(len(batch)))
        blocks = list(build_signature_blocks(tokens, doc_indices, term_ids, term_freqs))
        yield make_batch(
            len(blocks),
            keys=[keys[block.documents] for block in blocks],
            lengths=[tokens.sizes[block.documents] for block in blocks],
            slices=[block.slices for block in blocks],
        )
        vocabulary = tokens.vocabulary.cast(pa.string())
        yield make_batch(
            len(vocabulary), term=vocabulary, holders=np.bincount(term_ids)
        )


def _compute_upper_bounds(
    queries: QueryBlock, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's keys and bounds, both with a row per query and a column per document."""
    for batch in batches if len(queries) else ():
        for block in batch.to_pylist():
            bounds = queries.bounds(block["slices"], block["lengths"])
            yield np.broadcast_to(block["keys"], bounds.shape), bounds


def _select_top_candidates(shared: Broadcast, count: int, batches: Batches) -> Batches:
    keys = bounds = np.zeros((len(shared.value), 0), np.int64)
    for block_keys, block_bounds in _compute_upper_bounds(shared.value, batches):
        keys, bounds = np.hstack([keys, block_keys]), np.hstack([bounds, block_bounds])
        if bounds.shape[1] > count:
            top_indices = np.argpartition(bounds, -count, axis=1)[:, -count:]
            keys, bounds = (
                np.take_along_axis(matrix, top_indices, 1) for matrix in (keys, bounds)
            )
    yield _to_candidate_batch(keys, bounds, bounds > 0)


def _filter_by_min_bound(
    shared: Broadcast, bars: np.ndarray, batches: Batches
) -> Batches:
    for keys, bounds in _compute_upper_bounds(shared.value, batches):
        yield _to_candidate_batch(keys, bounds, bounds >= bars[:, None])


def _to_candidate_batch(
    keys: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> pa.RecordBatch:
    columns = {"query": mask.nonzero()[0], "key": keys[mask], "bound": bounds[mask]}
    return pa.record_batch(columns)


def _score_candidates(shared: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    queries = batch["queries"]
    scores = np.fromiter(
        shared.value.scores(batch["text"], queries.to_pylist()), np.int64
    )
    doc_ids = batch["doc_id"].take(queries.value_parent_indices())
    return pa.record_batch(
        {"query": queries.flatten(), "doc_id": doc_ids, "score": scores}
    )
