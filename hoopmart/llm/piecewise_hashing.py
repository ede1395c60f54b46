"""Fuzzy text fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last few bytes determines where each chunk ends, so boundaries are
content-defined and an edit changes only the chunks it touches. Each chunk is hashed to one symbol
of a signature, and text similarity is derived from the edit distance between signatures.

The block size, or mean chunk length, is a power of two that grows with the text. A fingerprint has
the form `size:signature:signature`, with signatures at that block size and at twice that size, so
texts with adjacent block sizes still have one in common.
"""

import math
import string
from collections.abc import Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hoopmart.llm.workers import map_texts, prepare_workers

MIN_BLOCK_BYTES = 4
# The block size is the smallest that splits a text into at most this many chunks on average.
TARGET_PIECES = 64
# Chunk length limits as multiples of the block size. They hold even for highly repetitive text.
SHORTEST_PIECE, LONGEST_PIECE = 1 / 8, 4

# A symbol is two Base64 digits. With 4,096 symbols, unrelated signatures rarely share any.
BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
SYMBOLS = ["".join(digits) for digits in product(BASE64_ALPHABET, repeat=2)]

# The rolling hash shifts each byte into a 64-bit word, so its window is the last eight bytes.
WINDOW_BYTES = 8
# Fibonacci hashing: 2^64 over the golden ratio mixes every bit of a window into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of a text's UTF-8 bytes. Null is treated as empty and yields `4::`.

    Equal texts have equal fingerprints. They are typically about 150 characters, always under 1,600.
    """
    return map_texts(text, _compute_fingerprints, "string")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    Similarity is one minus the fraction of symbols that must be inserted or deleted to turn one
    signature into the other, at their smallest common block size. It is symmetric, and 1 for equal
    texts. It is 0 without a common block size, which requires one text to be more than twice as
    long as the other.
    """
    prepare_workers(SparkSession.active())
    return F.arrow_udf(_compute_similarities, "double")(left, right)


def fingerprint_of(data: bytes) -> str:
    """Compute `fingerprint` locally for a single text."""
    size = block_size(len(data))
    padded = bytes(WINDOW_BYTES - 1) + data
    hashes = np.ndarray(len(data), ">u8", padded, strides=1) * HASH_MULTIPLIER
    # Trigger points for the larger block size are a subset of those for the smaller one.
    triggers = np.flatnonzero(hashes < 2**64 // size)
    coarse_triggers = triggers[hashes[triggers] < 2**63 // size]
    return f"{size}:{_build_signature(data, triggers, size)}:{_build_signature(data, coarse_triggers, 2 * size)}"


def compute_similarity(left: str, right: str) -> float:
    """Compute `fingerprint_similarity` locally for a single pair of fingerprints."""
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    size = min(left_sigs.keys() & right_sigs.keys(), default=None)
    if size is None:
        return 0.0
    symbols = [
        np.frombuffer(sigs[size], np.uint16).tolist()
        for sigs in (left_sigs, right_sigs)
    ]
    return 1 - edit_distance(*symbols) / max(sum(map(len, symbols)), 1)


def block_size(length: int) -> int:
    return max(MIN_BLOCK_BYTES, 1 << (max(length - 1, 0) // TARGET_PIECES).bit_length())


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the insertion/deletion distance between two sequences. A substitution costs two.

    Uses bit-parallel longest common subsequence (Crochemore, Iliopoulos, Pinzon and Reid, 2001):
    bit i of `unmatched` is clear where the LCS grows at row i of the dynamic programming table.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(left):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    unmatched = full_mask = (1 << len(left)) - 1
    for match_mask in filter(None, map(symbol_masks.get, right)):
        unmatched = (
            unmatched + (unmatched & match_mask) | unmatched & ~match_mask
        ) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _build_signature(data: bytes, triggers: np.ndarray, size: int) -> str:
    """Split `data` at the trigger points and hash each chunk to a symbol.

    Triggers too close to the previous one are skipped. Long chunks are split at fixed intervals.
    """
    is_boundary = np.diff(triggers, prepend=-1) >= math.ceil(SHORTEST_PIECE * size)
    max_length = LONGEST_PIECE * size
    return "".join(
        SYMBOLS[
            xxh64_intdigest(data[offset : min(offset + max_length, end)]) % len(SYMBOLS)
        ]
        for start, end in pairwise(
            [0, *(triggers[is_boundary] + 1).tolist(), len(data)]
        )
        for offset in range(start, end, max_length)
    )


def _parse_fingerprint(serialized: str) -> dict[int, bytes]:
    size, fine, coarse = serialized.encode().split(b":")
    return {int(size): fine, 2 * int(size): coarse}


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(fingerprint_of, texts.cast(pa.large_binary()).to_pylist()), pa.string()
    )


def _compute_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(ones.to_pylist(), others.to_pylist())
    return pa.array(
        [None if None in pair else compute_similarity(*pair) for pair in pairs],
        pa.float64(),
    )
