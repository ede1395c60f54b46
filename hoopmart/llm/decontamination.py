"""Detect benchmark items in documents, within an edit distance, using pigeonhole filtering.

A single corpus scan finds exact matches (hits) for the pieces of all items, regardless of benchmark
size, and `pigeonhole` verifies them. No occurrence within the edit budget is missed. A benchmark
within the size limit is broadcast, so no document text is shuffled. A larger one stays distributed:
its piece hashes are joined to the corpus hashes, and only texts with a candidate hit are fetched.

Texts are normalized to lowercase letters and digits, so whitespace and punctuation are ignored.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.pigeonhole import (
    LOOKAROUND_CHARS,
    SEED_CHARS,
    Letters,
    Pieces,
    CharBuffer,
    min_edit_distances,
    passes_diagonal_filter,
)
from hoopmart.llm.rows import document_key, unique_column_name
from hoopmart.llm.tokens import sizes_to_offsets, get_bytes_and_offsets
from hoopmart.llm.workers import Batches, map_batches, map_partitions, map_texts
from hoopmart.operators.lineage import Scratch, materialize
from hoopmart.operators.membership import filter_bloom_misses, filter_bloom_matches

LEAK_SCHEMA = "item_id long, n_items long, matched_chars long, edit_distance long"
PIECE_SCHEMA = """seed long, item long, offset long, width byte, leftwards boolean, partner long,
    partner_chars byte, allowance byte"""
# Hits are checked in batches to bound memory usage, even on highly repetitive text.
HITS_PER_BATCH = 2**15
BANDS_PER_BATCH = 256
# Size of the context window that the partner check needs around a hit.
CONTEXT_CHARS = LOOKAROUND_CHARS + SEED_CHARS + LOOKAROUND_CHARS


@dataclass(frozen=True)
class MatchRules:
    """Match tolerance and broadcast size limit for a benchmark.

    A match may differ from its item in up to `error_rate` of the item's letters and digits. Every
    item with at least one letter or digit is searched for. `broadcast_chars` does not affect results.
    """

    error_rate: float = 0.1
    broadcast_chars: int = 8_000_000

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.broadcast_chars < 0:
            raise ValueError(f"Invalid rules: {self}")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Find the `benchmark` items (`item_id`, `text`) that occur in `documents` (`doc_id`, `text`).

    Returns a row per document and normalized item text, with the document `key`, the minimum
    `item_id` and count `n_items` of the items sharing that text, its length as `matched_chars`, and
    the minimum `edit_distance`. Null or empty documents never match. Duplicate input rows may
    produce duplicate output rows.
    """
    with Scratch(documents.sparkSession) as scratch:
        items = scratch.write(_deduplicate_items(benchmark))
        texts = documents.select(document_key(documents).alias("key"), "text")
        if matcher := _broadcast_if_small(items, rules):
            schema = f"{_key_column_ddl(texts)}, {LEAK_SCHEMA}"
            return materialize(map_batches(texts, partial(_scan, matcher), schema))
        return materialize(_find_leaks_by_join(texts, items, rules.error_rate, scratch))


def summarize_contamination(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and match details for each document row.

    `item_id` and `edit_distance` describe the closest match, with ties broken by the smaller id.
    `matched_chars` is the length of the longest matched item, which lets callers discount short
    matches. These three columns are null for clean rows.
    """
    by_document = leaks.distinct().groupBy("key")
    leak_stats = by_document.agg(
        F.sum("n_items").alias("n_items"),
        F.min(F.struct("edit_distance", "item_id")).alias("closest"),
        F.max("matched_chars").alias("matched_chars"),
    )
    keys = documents.select(document_key(documents).alias("key"))
    return keys.join(materialize(leak_stats), "key", "left").selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "closest.edit_distance",
        "matched_chars",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no match, preserving all columns."""
    with Scratch(documents.sparkSession) as scratch:
        matcher = _broadcast_if_small(
            scratch.write(_deduplicate_items(benchmark)), rules
        )
    if matcher:
        return documents.filter(
            map_texts(F.col("text"), partial(_compute_clean_mask, matcher), "boolean")
        )
    key_col = unique_column_name(documents, "key")
    leak_keys = find_leaks(documents, benchmark, rules).select(
        F.col("key").alias(key_col)
    )
    keyed_docs = documents.withColumn(key_col, document_key(documents))
    leak_count = leak_keys.count()
    false_positives = filter_bloom_matches(keyed_docs, leak_keys, leak_count).join(
        leak_keys, key_col, "left_anti"
    )
    return (
        filter_bloom_misses(keyed_docs, leak_keys, leak_count)
        .unionByName(false_positives)
        .drop(key_col)
    )


class BenchmarkMatcher:
    """Hash index of item pieces, built from a table of normalized `text` and item metadata."""

    def __init__(self, items: pa.Table, error_rate: float):
        self.items = items.drop_columns("text")
        self._error_rate = error_rate
        self._texts: list[str] = items["text"].to_pylist()

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each matching (text index, item index) pair."""
        letters, min_distances = Letters.of(texts), {}
        get_text = cache(letters.text)
        for candidates in self._candidates(letters):
            starts_by_pair = defaultdict(set)
            for row, item, start in candidates.tolist():
                starts_by_pair[row, item].add(start)
            pairs = list(starts_by_pair)
            queries = (
                (self._texts[item], get_text(row), starts_by_pair[row, item])
                for row, item in pairs
            )
            for i, distance in min_edit_distances(queries, self._error_rate).items():
                min_distances[pairs[i]] = min(
                    distance, min_distances.get(pairs[i], distance)
                )
        return min_distances

    def _candidates(self, letters: Letters) -> Iterator[np.ndarray]:
        """Yield (text, item, start offset) rows for hits that pass the partner and diagonal filters."""
        buffer = CharBuffer(letters.points)
        offsets = self._letters.offsets
        for piece_ids, positions in self._hits_with_partners(buffer):
            rows = np.searchsorted(letters.offsets, positions, "right") - 1
            hits = [
                rows,
                self._pieces.item[piece_ids],
                positions - self._pieces.offset[piece_ids],
            ]
            # Hits from the same passage share a diagonal, so deduplicate to check it only once.
            column_names = ["row", "item", "start"]
            grouped_hits = pa.table(hits, column_names).group_by(
                column_names, use_threads=False
            )
            rows, items, starts = map(np.asarray, grouped_hits.aggregate([]).columns)
            lengths = offsets[items + 1] - offsets[items]
            budgets = (self._error_rate * lengths).astype(int)
            is_candidate = np.zeros(len(rows), bool)
            for budget in np.unique(budgets).tolist():
                same_budget = np.flatnonzero(budgets == budget)
                for indices in np.split(
                    same_budget,
                    range(BANDS_PER_BATCH, len(same_budget), BANDS_PER_BATCH),
                ):
                    item_args = (
                        self._letters.points,
                        offsets[items[indices]],
                        lengths[indices].min(),
                        budget,
                    )
                    is_candidate[indices] = passes_diagonal_filter(
                        *item_args, buffer, starts[indices]
                    )
            yield np.column_stack([rows, items, starts - letters.offsets[rows]])[
                is_candidate
            ]

    def _hits_with_partners(self, buffer: CharBuffer) -> Iterator[np.ndarray]:
        """Yield the `_hits` that pass the partner check, regrouped into full batches."""
        pending = np.zeros((2, 0), np.int64)
        for piece_ids, positions in self._hits(buffer):
            has_partner = self._pieces.partner_fits(piece_ids, buffer, positions)
            pending = np.hstack(
                [pending, [piece_ids[has_partner], positions[has_partner]]]
            )
            if pending.shape[1] >= HITS_PER_BATCH:
                yield pending
                pending = pending[:, :0]
        yield pending

    @cached_property
    def _letters(self) -> Letters:
        return Letters.of(pa.array(self._texts, pa.large_string()))

    @cached_property
    def _pieces(self) -> Pieces:
        pieces = Pieces.of(self._letters, self._error_rate)
        order = np.argsort(pieces.seed)
        return Pieces(*(column[order] for column in pieces))

    @cached_property
    def _slots(self) -> tuple[np.uint64, np.ndarray, np.ndarray]:
        """Return the seed-to-slot bit shift, the slot occupancy mask and each slot's piece offset."""
        bits = max((8 * len(self._pieces.seed)).bit_length(), 20)
        shift = np.uint64(64 - bits)
        sizes = np.bincount(
            (self._pieces.seed >> shift).view(np.int64), minlength=2**bits
        )
        return shift, sizes > 0, sizes_to_offsets(sizes).astype(np.int32)

    @cached_property
    def _widths(self) -> list[int]:
        return np.unique(self._pieces.width).tolist()

    def _hits(self, buffer: CharBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of matching pieces and their positions, in batches of bounded size."""
        shift, is_occupied, slot_offsets = self._slots
        for width in self._widths:
            seeds = buffer.seeds(width)
            slots = (seeds >> shift).view(np.int64)
            positions = np.flatnonzero(is_occupied.take(slots))
            starts = slot_offsets[slots[positions]]
            sizes = slot_offsets[slots[positions] + 1] - slot_offsets[slots[positions]]
            hit_offsets = sizes_to_offsets(sizes)
            split_points = np.searchsorted(
                hit_offsets, range(HITS_PER_BATCH, hit_offsets[-1], HITS_PER_BATCH)
            )
            for batch in np.split(np.arange(len(positions)), split_points):
                probes = np.repeat(batch, sizes[batch])
                piece_ids = (
                    starts[probes]
                    + np.arange(len(probes))
                    - (hit_offsets[probes] - hit_offsets[probes[:1]])
                )
                is_match = self._pieces.seed[piece_ids] == seeds[positions[probes]]
                yield piece_ids[is_match], positions[probes[is_match]]


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Return each distinct, non-empty normalized `text` with its metadata and surrogate key `item`."""
    normalized_text = map_texts(F.col("text"), _normalize_texts, "string").alias("text")
    deduplicated = (
        benchmark.select(normalized_text, F.col("item_id").cast("long"))
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"), F.count("*").alias("n_items"))
    )
    extra_exprs = [
        "bigint(length(text)) AS matched_chars",
        "monotonically_increasing_id() AS item",
    ]
    return deduplicated.selectExpr("*", *extra_exprs).filter("matched_chars > 0")


def _broadcast_if_small(items: DataFrame, rules: MatchRules) -> Broadcast | None:
    if (items.agg(F.sum("matched_chars")).first()[0] or 0) > rules.broadcast_chars:
        return None
    matcher = BenchmarkMatcher(items.drop("item").toArrow(), rules.error_rate)
    return items.sparkSession.sparkContext.broadcast(matcher)


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, error_rate: float, scratch: Scratch
) -> DataFrame:
    """Find leaks for a benchmark of any size. A Bloom filter drops most seeds before the join."""
    key_ddl = _key_column_ddl(texts)
    pieces = scratch.write(
        map_batches(items, partial(_split_into_pieces, error_rate), PIECE_SCHEMA)
    )
    piece_count, widths = pieces.agg(F.count("*"), F.collect_set("width")).first()
    seeds = map_partitions(
        texts,
        partial(_extract_seeds, widths),
        f"{key_ddl}, at long, seed long, context binary",
    )
    hits = filter_bloom_matches(seeds, pieces.select("seed"), piece_count).join(
        pieces, "seed"
    )
    candidate_hits = map_batches(
        hits, _filter_candidate_hits, f"{key_ddl}, item long, start long"
    )
    # The number of start offsets collected per item is bounded by the length of the text.
    candidates = scratch.write(
        candidate_hits.groupBy("key", "item").agg(
            F.collect_set("start").alias("starts")
        )
    )
    candidate_texts = filter_bloom_matches(
        texts, candidates.select("key"), candidates.count()
    )
    pairs = candidate_texts.join(
        candidates.join(items.withColumnRenamed("text", "sought"), "item"), "key"
    )
    verified = map_batches(
        pairs, partial(_verify, error_rate), f"{key_ddl}, {LEAK_SCHEMA}"
    )
    return verified.filter("edit_distance IS NOT NULL")


def _key_column_ddl(texts: DataFrame) -> str:
    return f"key {dict(texts.dtypes)['key']}"


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pa.array(map(Letters.of(texts).text, range(len(texts))), pa.string())


def _compute_clean_mask(matcher: Broadcast, texts: pa.Array) -> pa.Array:
    contaminated_rows = [row for row, _ in matcher.value.matches(texts)]
    return pa.array(np.isin(np.arange(len(texts)), contaminated_rows, invert=True))


def _scan(matcher: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    matches = [
        (*pair, distance)
        for pair, distance in matcher.value.matches(batch["text"]).items()
    ]
    rows, item_indices, distances = np.array(matches, np.int64).reshape(-1, 3).T
    items = matcher.value.items.take(item_indices)
    columns = {name: items[name].combine_chunks() for name in items.column_names}
    return pa.record_batch(
        {"key": batch["key"].take(rows), **columns, "edit_distance": distances}
    )


def _split_into_pieces(error_rate: float, items: pa.RecordBatch) -> pa.RecordBatch:
    pieces = Pieces.of(Letters.of(items["text"]), error_rate)
    signed_columns = {
        name: getattr(pieces, name).view(np.int64) for name in ("seed", "partner")
    }
    return pa.record_batch(
        pieces._asdict() | signed_columns | {"item": items["item"].take(pieces.item)}
    )


def _extract_seeds(widths: list[int], batches: Batches) -> Batches:
    """Yield the `seed` and surrounding `context` for every text position `at` and every width."""
    for batch in batches:
        letters = Letters.of(batch["text"])
        buffer = CharBuffer(letters.points)
        contexts = sliding_window_view(buffer.padded, CONTEXT_CHARS)
        for seeds in map(buffer.seeds, widths):
            for start in range(0, buffer.size, HITS_PER_BATCH):
                positions = np.arange(start, min(start + HITS_PER_BATCH, buffer.size))
                rows = np.searchsorted(letters.offsets, positions, "right") - 1
                arrow_buffers = [
                    None,
                    pa.py_buffer(np.ascontiguousarray(contexts[positions])),
                ]
                context = pa.Array.from_buffers(
                    pa.binary(CONTEXT_CHARS), len(positions), arrow_buffers
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "at": positions - letters.offsets[rows],
                        "seed": seeds[positions].view(np.int64),
                        "context": context.cast(pa.binary()),
                    }
                )


def _filter_candidate_hits(hits: pa.RecordBatch) -> pa.RecordBatch:
    """Return the hits that pass the partner check, each with its item's implied start offset."""
    pieces = Pieces(
        *(hits[name].to_numpy(zero_copy_only=False) for name in Pieces._fields)
    )
    pieces = pieces._replace(partner=pieces.partner.view(np.uint64))
    indices = np.arange(len(hits))
    contexts = CharBuffer(get_bytes_and_offsets(hits["context"])[0])
    has_partner = pieces.partner_fits(
        indices, contexts, indices * CONTEXT_CHARS + LOOKAROUND_CHARS
    )
    starts = pa.array(hits["at"].to_numpy() - pieces.offset)
    return (
        hits.select(["key", "item"]).append_column("start", starts).filter(has_partner)
    )


def _verify(error_rate: float, pairs: pa.RecordBatch) -> pa.RecordBatch:
    columns = (pairs["sought"], _normalize_texts(pairs["text"]), pairs["starts"])
    min_distances = min_edit_distances(
        zip(*(column.to_pylist() for column in columns)), error_rate
    )
    distances = [min_distances.get(i) for i in range(len(pairs))]
    result = pairs.select(["key", "item_id", "n_items", "matched_chars"])
    return result.append_column("edit_distance", pa.array(distances, pa.int64()))
