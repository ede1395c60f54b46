"""Pack documents into training sequences using the minimum bin slack heuristic.

A document is split only where it overflows a sequence. The corpus is then reduced to a histogram of
piece lengths, which has at most `capacity` entries regardless of corpus size. A subset-sum search
turns the histogram into packing patterns, each a multiset of lengths shared by many sequences, and
every piece is assigned a slot based on its rank among the pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from hoopmart.llm.tokens import sizes_to_offsets
from hoopmart.llm.workers import map_batches
from hoopmart.operators.lineage import materialize

SEQUENCE_LENGTH = 2048
# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
BUCKETS_PER_TASK = 16
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each row of `doc_id` and `text`, append `end_id`, and split every `capacity` tokens.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` and `ids` (little-endian uint32). A null or empty text yields only `end_id`. Every
    row is treated as a separate document, even if it is a duplicate or has a null `doc_id`.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id")
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        piece_counts = -(-sizes // capacity)
        doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
        starts = (
            np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
        ) * capacity
        lengths = np.minimum(sizes[doc_indices] - starts, capacity)
        piece_bytes = [
            piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": sizes[doc_indices],
                "ids": pa.array(piece_bytes, pa.binary()),
            }
        )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(texts, tokenize_batch, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign `sequence_id` and `offset` to pieces that have `doc_id`, `start` and `length`.

    Sequences are numbered from 0, and the pieces in a sequence are contiguous from offset 0. Other
    columns are passed through, and duplicate pieces each get their own slot. Raises `ValueError`
    if a length is null or outside 1 to `capacity`.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Each pattern at least halves the remaining count of some length, which then cannot fill a
    # sequence alone, so there are fewer than 4 * capacity patterns, each with at most
    # sqrt(2 * capacity) distinct lengths.
    slot_rows = np.array(list(_slots(histogram, capacity)), np.int64).reshape(
        -1, len(SLOT_COLUMNS)
    )
    slots = F.broadcast(
        spark.createDataFrame(pa.table(list(slot_rows.T), names=SLOT_COLUMNS))
    )
    joined = _rank_within_length(pieces, histogram).join(slots, "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces' `ids` into rows of `sequence_id`, `ids`, `n_tokens` and `pieces`.

    `ids` is padded to `capacity` unless `n_tokens` is a power of two, which is its own batch shape.
    `pieces` lists `offset`, `length`, `doc_id` and `start` for building attention masks.
    """
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, length, doc_id, start, ids)))"
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_hex = np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()
    pad_count = f"IF(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    concat_ids = "aggregate(pieces.ids, X'', (before, ids) -> before || ids)"
    return sequences.select(
        "sequence_id",
        F.expr(f"{concat_ids} || unhex(repeat('{pad_hex}', {pad_count}))").alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield patterns (piece count per length) and their repeat counts until all pieces are packed.

    Each pattern starts with the longest remaining piece, so short ones are not exhausted first, and
    adds the remaining lengths that leave the least slack (Fleszar and Hindi, 2002).
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        available = {**remaining, longest: remaining[longest] - 1}
        pattern = Counter({longest: 1}) + find_best_fill(available, capacity - longest)
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def find_best_fill(available: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset from `available` with the largest sum up to `max_sum`.

    Earlier lengths are preferred. Bit s of `reachable` is set if some multiset sums to s. Each
    piece that reaches a new sum is recorded with the previous bitset, and backtracking through
    that history recovers the counts.
    """
    mask = (1 << max_sum + 1) - 1
    reachable, history = 1, []
    for length in (length for length in available if length <= max_sum):
        for _ in range(available[length]):
            extended = (reachable | reachable << length) & mask
            if extended == reachable:
                break
            history.append((length, reachable))
            reachable = extended
        if reachable >> max_sum:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, previous in reversed(history):
        if not previous >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield a row of `SLOT_COLUMNS` for each length in each pattern."""
    sequence_id, next_rank = 0, Counter()
    for pattern, repeats in plan_packing_patterns(histogram, capacity):
        offset = 0
        for length, copies in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * copies, sequence_id, offset, copies
            next_rank[length] += repeats * copies
            offset += length * copies
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each row as a `piece` struct with its `length` and 0-based `rank` within that length.

    Lengths can be heavily skewed, so rows are numbered within salted buckets, and a running total
    of the bucket sizes gives each bucket's starting offset.
    """
    num_tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = _salt_bucket_count(histogram, BUCKETS_PER_TASK * num_tasks)
    # The materialized row index spreads even duplicate rows and is stable across task retries.
    salt = F.xxhash64(
        "doc_id", "start", pieces.metadataColumn("_metadata")["row_index"]
    )
    salted = pieces.select(
        F.struct("*").alias("piece"),
        "length",
        F.pmod(salt, num_buckets).alias("bucket"),
    )
    bucket_sizes = salted.groupBy("length", "bucket").count()
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY bucket) - count AS before"
    )
    # One row per bucket, so the broadcast size is bounded by the task count and the capacity.
    bucket_offsets = F.broadcast(
        bucket_sizes.selectExpr("length", "bucket", offset_expr)
    )
    window = Window.partitionBy("length", "bucket").orderBy(
        "piece.doc_id", "piece.start"
    )
    numbered = salted.withColumn("number", F.row_number().over(window))
    return numbered.join(bucket_offsets, ["length", "bucket"]).selectExpr(
        "piece", "length", "before + number - 1 AS rank"
    )


def _salt_bucket_count(histogram: Mapping[int, int], total_buckets: int) -> Column:
    """Allocate buckets to each length by its share of pieces or of tokens, whichever is larger."""
    counts = np.bincount([0, *histogram], [0, *histogram.values()])
    loads = (counts, counts * np.arange(len(counts)))
    shares = np.maximum(*(load / max(load.sum(), 1) for load in loads))
    return F.expr(
        f"array({', '.join(map(str, np.ceil(total_buckets * shares).astype(int)))})[length]"
    )
