"""Bit-sliced Bloom filter signatures of document terms.

A document's signature is a Bloom filter of its terms. A block of equal-width signatures is stored
transposed: slice b holds bit b of every document. ANDing a term's slices gives a bitmap of the
documents that may contain it, with no false negatives.

A term is inserted once for each of the `FREQUENCY_THRESHOLDS` that its count exceeds, so the same
slices also give an upper bound on its frequency in a document.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

from hoopmart.llm.tokens import Tokens, sizes_to_offsets, hash_terms

FREQUENCY_THRESHOLDS = np.array([0, 1, 2, 4, 8, 16])

# With 12 to 24 bits per entry, the false positive rate is between 1 in 200 and 1 in 4,000.
BITS_PER_ENTRY = 12
NUM_PROBES = 5
MIN_WIDTH_BITS = 10
DOCUMENTS_PER_BLOCK = 256

# Odd multipliers that derive one hash per frequency threshold and probe from a term's hash.
HASH_MULTIPLIERS = np.array(
    [
        xxh64_intdigest(bytes([n])) | 1
        for n in range(len(FREQUENCY_THRESHOLDS) * NUM_PROBES)
    ],
    np.uint64,
).reshape(-1, NUM_PROBES)


class SignatureBlock(NamedTuple):
    """The indices of a block's documents within their batch, and their bit-sliced signatures."""

    documents: np.ndarray
    slices: bytes


def build_signature_blocks(
    tokens: Tokens, doc_indices: np.ndarray, term_ids: np.ndarray, counts: np.ndarray
) -> Iterator[SignatureBlock]:
    """Build signature blocks from per-document term counts, skipping documents without terms.

    Each signature's width is a power of two sized to its own entry count, so a long document
    neither saturates its filter nor widens the filters of other documents.
    """
    levels = np.searchsorted(FREQUENCY_THRESHOLDS, counts)
    entry_counts = np.bincount(doc_indices, levels, len(tokens.sizes))
    log_widths = np.ceil(
        np.log2(np.maximum(entry_counts * BITS_PER_ENTRY, 2**MIN_WIDTH_BITS))
    ).astype(int)
    hashes = hash_terms(tokens.vocabulary)[term_ids]
    offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(entry_counts)))
    for log_width in np.unique(log_widths[entry_counts > 0]).tolist():
        bucket = np.flatnonzero((log_widths == log_width) & (entry_counts > 0))
        for block_docs in np.split(
            bucket, range(DOCUMENTS_PER_BLOCK, len(bucket), DOCUMENTS_PER_BLOCK)
        ):
            postings = np.concatenate(
                [np.arange(offsets[i], offsets[i + 1]) for i in block_docs]
            )
            columns = np.repeat(
                np.arange(len(block_docs)), np.diff(offsets)[block_docs]
            )
            bits = np.zeros((2**log_width, len(block_docs)), bool)
            for level in range(len(FREQUENCY_THRESHOLDS)):
                postings, columns = (
                    postings[levels[postings] > level],
                    columns[levels[postings] > level],
                )
                bits[_probe_positions(hashes[postings], level, log_width), columns] = (
                    True
                )
            yield SignatureBlock(block_docs, np.packbits(bits, axis=1).tobytes())


def count_thresholds_exceeded(
    slices: bytes, num_docs: int, hashes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the number of `FREQUENCY_THRESHOLDS` each term count exceeds.

    The result has one row per term and one column per document in the block.
    """
    bitmaps = np.frombuffer(slices, np.uint8).reshape(-1, -(-num_docs // 8))
    log_width = len(bitmaps).bit_length() - 1
    num_exceeded = np.zeros((len(hashes), num_docs), np.uint8)
    active_terms = np.arange(len(hashes))
    doc_masks = np.uint8(255)
    for level in range(len(FREQUENCY_THRESHOLDS)):
        for slice_indices in _probe_positions(hashes[active_terms], level, log_width):
            doc_masks = doc_masks & bitmaps.take(slice_indices, axis=0)
        has_match = doc_masks.any(axis=1)
        active_terms = active_terms[has_match]
        doc_masks = doc_masks[has_match]
        num_exceeded[active_terms] += np.unpackbits(doc_masks, axis=1, count=num_docs)
    return num_exceeded


def _probe_positions(hashes: np.ndarray, level: int, log_width: int) -> np.ndarray:
    """Return slice indices, with one row per probe and one column per term."""
    return (
        np.outer(HASH_MULTIPLIERS[level], hashes) >> np.uint64(64 - log_width)
    ).view(np.int64)
