"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hoopmart.llm.components import connected_components
from hoopmart.llm.gray_index import FINGERPRINT_BITS, GrayIndex
from hoopmart.llm.rows import document_key, unique_column_name
from hoopmart.llm.workers import map_texts
from hoopmart.operators.lineage import Scratch, materialize
from hoopmart.operators.membership import filter_bloom_misses, filter_bloom_matches

# Matches the seed of Spark's built-in `xxhash64`.
HASH_SEED = 42
# Number of shingles per bit-counting batch; the counts must fit in 16 bits.
SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. The text
    is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` consecutive
    words joined by spaces, and duplicate shingles are counted. A shorter text forms one shingle; a
    null text, or one without words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, index: GrayIndex = GrayIndex()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `doc_id` and `text`.

    Fingerprints within the index's Hamming distance are linked, and `component_id` is the smallest
    `doc_id` in the connected component. Texts without words are linked like any other, so they form
    one group. Duplicate rows are preserved. A row with a null `doc_id` still links its neighbours;
    its `component_id` is null only if every id in its group is null.
    """
    fingerprints, representatives = _fingerprints_and_components(
        documents, shingle_words, index
    )
    return fingerprints.join(representatives, "fingerprint").selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, index: GrayIndex = GrayIndex()
) -> DataFrame:
    """Deduplicate to one row per group of `near_duplicate_groups`, preserving all columns.

    Keeps a single copy of the row with the smallest `doc_id`, nulls last. Only rows that a Bloom
    filter flags as possibly dropped or repeated are shuffled.
    """
    fingerprints, representatives = _fingerprints_and_components(
        documents, shingle_words, index
    )
    key_col = unique_column_name(documents, "key")
    flagged_keys = fingerprints.selectExpr(f"key AS {key_col}", "false AS leads").union(
        representatives.selectExpr("leader", "true")
    )
    key_stats = flagged_keys.groupBy(key_col).agg(
        F.bool_or("leads").alias("stays"),
        F.count_if(~flagged_keys.leads).alias("copies"),
    )
    duplicates = materialize(key_stats.filter("NOT stays OR copies > 1"))
    keyed_df = documents.withColumn(key_col, document_key(documents))
    num_keys = duplicates.count()
    candidates = filter_bloom_matches(
        keyed_df, duplicates.select(key_col), num_keys
    ).dropDuplicates([key_col])
    retained = candidates.join(
        duplicates.filter("NOT stays").select(key_col), key_col, "left_anti"
    )
    return (
        filter_bloom_misses(keyed_df, duplicates.select(key_col), num_keys)
        .unionByName(retained)
        .drop(key_col)
    )


def _fingerprints_and_components(
    documents: DataFrame, shingle_words: int, index: GrayIndex
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and each distinct fingerprint's `leader`.

    `leader` is the key of the row that represents the fingerprint's connected component.
    """
    fingerprint = simhash(documents["text"], shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(document_key(documents).alias("key"), fingerprint)
    )
    min_key = F.expr("min(struct(key.doc_id IS NULL, key)).key")
    with Scratch(documents.sparkSession) as scratch:
        # Deduplicate by fingerprint so that exact duplicates are indexed only once.
        distinct = scratch.write(
            fingerprints.groupBy("fingerprint").agg(min_key.alias("key"))
        )
        roots = connected_components(index.links(distinct, scratch), scratch)
        with_roots = scratch.write(
            distinct.join(roots, F.expr("fingerprint = node"), "left").selectExpr(
                "fingerprint", "key", "coalesce(root, fingerprint) AS root"
            )
        )
        representatives = scratch.write(
            with_roots.groupBy("root").agg(min_key.alias("leader"))
        )
        return fingerprints, materialize(
            with_roots.join(representatives, "root").select("fingerprint", "leader")
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
