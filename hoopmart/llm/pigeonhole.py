"""Approximate string matching with a pigeonhole filter, vectorized over a batch of texts.

A pattern with up to k allowed edits is split into k + 1 pieces, so any occurrence contains at least
one piece exactly. The same holds for groups of pieces (Navarro and Baeza-Yates, 1999): if pieces are
paired, with the last three grouped when the count is odd, some group has fewer edits than pieces.
Some exact piece therefore has a partner with at most one edit, or two for the unpaired piece.
Checking a few partner characters rejects most false positives, and a q-gram count along the hit's
diagonal rejects nearly all the rest. Myers's algorithm verifies the remaining candidates.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hoopmart.llm.tokens import sizes_to_offsets, get_bytes_and_offsets

# A piece is looked up by its seed: a prefix of at most two machine words.
WORD_CHARS = 8
SEED_CHARS = 2 * WORD_CHARS
# Maximum distance the partner check reads from a piece: one machine word plus two insertions.
LOOKAROUND_CHARS = WORD_CHARS + 2
QGRAM_CHARS = 4
# Largest edit budget for which the vectorized diagonal q-gram filter is applied.
MAX_BAND_WIDTH = 64
# Odd hash multipliers for the two machine words of a seed.
HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# Batch size for edit distance computation. Does not affect results.
WINDOWS_PER_BATCH = 128

# A pattern, a text, and the pattern's approximate start positions in that text.
Candidate = tuple[str, str, Iterable[int]]


class Letters(NamedTuple):
    """Texts normalized to lowercase alphanumerics, stored as code points and per-text offsets."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Letters":
        lowered = pc.utf8_lower(texts)
        points = np.frombuffer(
            str(get_bytes_and_offsets(lowered)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        alnum_indices = np.flatnonzero(_build_alphanumeric_table().take(points))
        text_offsets = sizes_to_offsets(pc.utf8_length(lowered).to_numpy())
        return cls(
            points.take(alnum_indices), np.searchsorted(alnum_indices, text_offsets)
        )

    def text(self, index: int) -> str:
        start, end = self.offsets[index : index + 2]
        return self.points[start:end].tobytes().decode("utf-32-le")


class CharBuffer:
    """The low byte of each character, read one machine word at a time. Equal characters always match.

    A reversed copy is appended to the buffer, so a leftward read is a forward read of that copy.
    """

    def __init__(self, points: np.ndarray):
        self.size = len(points)
        self.padded = np.pad(
            points.astype(np.uint8), (LOOKAROUND_CHARS, SEED_CHARS + LOOKAROUND_CHARS)
        )
        mirrored = np.concatenate([self.padded, self.padded[::-1]])
        self._words = np.ndarray(
            len(mirrored) - WORD_CHARS + 1, "<u8", mirrored, strides=1
        ).copy()

    def seeds(self, width: int) -> np.ndarray:
        """Hash the `width` characters starting at each position."""
        words = self._words[LOOKAROUND_CHARS:]
        if width <= WORD_CHARS:
            return (words[: self.size] & np.uint64(256**width - 1)) * (
                HASH_MULTIPLIERS[0] + 2 * width
            )
        last_words = words[width - WORD_CHARS :][: self.size]
        return (
            words[: self.size] * (HASH_MULTIPLIERS[0] + 2 * width)
            + last_words * HASH_MULTIPLIERS[1]
        )

    def beside(
        self, starts: np.ndarray, widths: np.ndarray, leftwards: np.ndarray
    ) -> np.ndarray:
        """Return the positions at which to `read` each piece's adjacent characters, nearest first."""
        return np.where(
            leftwards,
            2 * len(self.padded) - LOOKAROUND_CHARS - starts,
            LOOKAROUND_CHARS + starts + widths,
        )

    def read(self, positions: np.ndarray) -> np.ndarray:
        return self._words.take(positions)

    @cached_property
    def grams(self) -> np.ndarray:
        """The q-gram of `QGRAM_CHARS` characters starting at each position."""
        return self._words[LOOKAROUND_CHARS:][: self.size].astype(np.uint32)


class Pieces(NamedTuple):
    """Columnar table of pieces. `partner` holds the partner's nearest `partner_chars` characters."""

    seed: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    width: np.ndarray
    leftwards: np.ndarray
    partner: np.ndarray
    partner_chars: np.ndarray
    allowance: np.ndarray

    @classmethod
    def of(cls, patterns: Letters, error_rate: float) -> "Pieces":
        """Split each pattern into pieces. Patterns must be non-empty."""
        lengths = np.diff(patterns.offsets)
        counts = (error_rate * lengths).astype(np.int64) + 1
        pattern_idx = np.repeat(np.arange(len(counts)), counts)
        piece_idx = np.arange(len(pattern_idx)) - sizes_to_offsets(counts)[pattern_idx]
        prev_start, start, end, next_end = (
            lengths[pattern_idx]
            * np.maximum(piece_idx + step, 0)
            // counts[pattern_idx]
            for step in range(-1, 3)
        )
        is_unpaired = (piece_idx % 2 == 0) & (end == lengths[pattern_idx])
        leftwards = (piece_idx % 2 == 1) | is_unpaired
        width = np.minimum(end - start, SEED_CHARS)
        # Pieces longer than a seed skip the partner check: they are selective enough and end past the seed.
        partner_chars = np.where(leftwards, start - prev_start, next_end - end) * (
            end - start == width
        )

        buffer = CharBuffer(patterns.points)
        positions = patterns.offsets[pattern_idx] + start
        seed = np.zeros(len(pattern_idx), np.uint64)
        for seed_width in np.unique(width).tolist():
            seed[width == seed_width] = buffer.seeds(seed_width)[
                positions[width == seed_width]
            ]
        partner = buffer.read(buffer.beside(positions, width, leftwards))
        width, partner_chars, max_edits = np.int8(
            [width, np.minimum(partner_chars, WORD_CHARS), 1 + is_unpaired]
        )
        return cls(
            seed,
            pattern_idx,
            start,
            width,
            leftwards,
            partner,
            partner_chars,
            max_edits,
        )

    def partner_fits(
        self, piece_ids: np.ndarray, buffer: CharBuffer, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether each hit's partner matches the adjacent text within the allowed edits."""
        positions = buffer.beside(
            starts, self.width[piece_ids], self.leftwards[piece_ids]
        )
        partners = self.partner[piece_ids]
        min_chars = self.partner_chars[piece_ids]
        is_match = _count_matched_chars(partners, buffer, positions, 1) >= min_chars
        unpaired = np.flatnonzero(self.allowance[piece_ids] == 2)
        is_match[unpaired] = (
            _count_matched_chars(partners[unpaired], buffer, positions[unpaired], 2)
            >= min_chars[unpaired]
        )
        return is_match


def passes_diagonal_filter(
    pattern_points: np.ndarray,
    offsets: np.ndarray,
    length: int,
    max_edits: int,
    text: CharBuffer,
    starts: np.ndarray,
) -> np.ndarray:
    """Check whether each pattern (`length` code points from its offset) could match near its start.

    Each edit breaks at most one non-overlapping q-gram and shifts the others by up to one position.
    """
    if not 0 < max_edits <= MAX_BAND_WIDTH or length < QGRAM_CHARS:
        return np.ones(len(starts), bool)
    covered_chars = length - length % QGRAM_CHARS
    pattern_bytes = sliding_window_view(pattern_points, covered_chars)[offsets].astype(
        np.uint8
    )
    band_offsets = np.arange(-max_edits, covered_chars + max_edits)[:, None]
    # Both arrays have one column per start, so each comparison is vectorized over a long row.
    pattern_grams = pattern_bytes.view("<u4").T.copy()
    text_grams = text.grams.take(starts + band_offsets, mode="clip")
    is_matched = np.zeros(pattern_grams.shape, bool)
    for shift in range(2 * max_edits + 1):
        is_matched |= (
            text_grams[shift : shift + covered_chars : QGRAM_CHARS] == pattern_grams
        )
    return len(pattern_grams) - is_matched.sum(axis=0) <= max_edits


def min_edit_distances(
    candidates: Iterable[Candidate], error_rate: float
) -> dict[int, int]:
    """Map candidate index to minimum edit distance, for candidates that match within `error_rate`."""
    min_distances = {}

    def iter_windows_to_verify() -> Iterator[tuple[int, str, str]]:
        for index, (pattern, text, starts) in enumerate(candidates):
            max_edits = int(error_rate * len(pattern))
            windows = [
                text[low:high]
                for low, high in _merge_search_windows(
                    sorted(starts), len(pattern), max_edits
                )
            ]
            if any(pattern in window for window in windows):
                min_distances[index] = 0
                continue
            for window in set(windows):
                if _passes_qgram_filter(pattern, window, max_edits):
                    yield index, pattern, window

    pending = iter_windows_to_verify()
    while batch := list(islice(pending, WINDOWS_PER_BATCH)):
        indices, patterns, windows = zip(*batch)
        for index, pattern, distance in zip(
            indices, patterns, infix_distances(patterns, windows)
        ):
            if distance <= error_rate * len(pattern):
                min_distances[index] = min(distance, min_distances.get(index, distance))
    return min_distances


def infix_distances(patterns: Sequence[str], texts: Sequence[str]) -> list[int]:
    """Return the minimum edit distance between each non-empty pattern and any substring of its text.

    Pairs are bucketed by length, so padding at most doubles either side.
    """
    buckets = defaultdict(list)
    distances = np.zeros(len(patterns), np.int64)
    for index, (pattern, text) in enumerate(zip(patterns, texts)):
        buckets[len(pattern).bit_length(), len(text).bit_length()].append(index)
    for indices in buckets.values():
        distances[indices] = _batched_myers_distances(
            [patterns[i] for i in indices], [texts[i] for i in indices]
        )
    return distances.tolist()


def _batched_myers_distances(patterns: list[str], texts: list[str]) -> np.ndarray:
    """Run Myers's bit-parallel algorithm (1999) on many pairs, packed as lanes of big integers.

    Each DP matrix column is stored as two bit vectors: its positive and negative vertical deltas.
    Every pattern ends just below its lane's top bit, which stays clear to stop carries between lanes.
    """
    lengths = np.array([len(pattern) for pattern in patterns])
    lane_bytes = int(lengths.max()) // 8 + 1
    pattern_chars = np.full((len(patterns), 8 * lane_bytes), -1, np.int32)
    text_chars = np.full((max(map(len, texts)), len(texts), 1), -2, np.int32)
    for lane, (pattern, text) in enumerate(zip(patterns, texts)):
        pattern_chars[lane, -1 - len(pattern) : -1] = np.frombuffer(
            pattern.encode("utf-32-le"), "<i4"
        )
        text_chars[: len(text), lane, 0] = np.frombuffer(
            text.encode("utf-32-le"), "<i4"
        )

    def to_bitmask(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    row_mask = to_bitmask(pattern_chars >= 0)
    last_row_mask = row_mask & ~(row_mask >> 1)
    vert_pos = row_mask
    vert_neg = 0
    top_bytes = bytearray()
    for chars in text_chars:
        match_mask = to_bitmask(pattern_chars == chars)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        ) & row_mask
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ row_mask
        horiz_neg = vert_pos & diag_zero
        delta_bits = (horiz_pos & last_row_mask) << 1 | horiz_neg & last_row_mask
        top_bytes += delta_bits.to_bytes(pattern_chars.size // 8, "little")[
            lane_bytes - 1 :: lane_bytes
        ]
        horiz_pos_shifted = horiz_pos << 1 & row_mask
        vert_neg = horiz_pos_shifted & diag_zero
        vert_pos = (
            horiz_neg << 1 & row_mask | (horiz_pos_shifted | diag_zero) ^ row_mask
        )
    packed_deltas = np.frombuffer(top_bytes, np.uint8).reshape(-1, len(patterns))
    deltas = (packed_deltas >> 7).view(np.int8) - (packed_deltas >> 6 & 1).view(np.int8)
    return lengths + deltas.cumsum(axis=0, dtype=np.int32).min(axis=0, initial=0)


def _count_matched_chars(
    words: np.ndarray, buffer: CharBuffer, positions: np.ndarray, max_edits: int
) -> np.ndarray:
    """Count each word's leading characters that match within `max_edits` (Landau and Vishkin, 1989).

    Each diagonal of the DP matrix is extended to its next mismatch, one machine word at a time.
    """
    mismatches = {
        shift: words ^ buffer.read(positions + shift)
        for shift in range(-max_edits, max_edits + 1)
    }

    def extend_diagonal(shift: int, matched: np.ndarray) -> np.ndarray:
        remaining = mismatches[shift] >> 8 * matched
        return np.minimum(
            matched + np.bitwise_count(~remaining & remaining - 1) // 8, WORD_CHARS
        )

    furthest = {0: extend_diagonal(0, np.zeros(len(words), np.uint8))}
    for num_edits in range(1, max_edits + 1):
        # An insertion comes from the diagonal below and consumes no character of the word.
        transitions = {
            shift: [
                furthest[prev] + (prev >= shift)
                for prev in furthest
                if abs(prev - shift) <= 1
            ]
            for shift in range(-num_edits, num_edits + 1)
        }
        furthest = {
            shift: extend_diagonal(shift, np.maximum.reduce(counts))
            for shift, counts in transitions.items()
        }
    return np.maximum.reduce(list(furthest.values()))


def _merge_search_windows(
    starts: list[int], length: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield the ranges that could contain a match near the sorted `starts`, merging overlaps."""
    first_start = starts[0]
    for start, next_start in pairwise([*starts, math.inf]):
        if next_start - max_edits > start + length + max_edits:
            yield max(first_start - max_edits, 0), start + length + max_edits
            first_start = next_start


def _passes_qgram_filter(pattern: str, window: str, max_edits: int) -> bool:
    """Check that at most `max_edits` disjoint q-grams are missing, as an edit breaks at most one."""
    grams = (
        pattern[start : start + QGRAM_CHARS]
        for start in range(0, len(pattern), QGRAM_CHARS)
    )
    return sum(gram not in window for gram in grams) <= max_edits


@cache
def _build_alphanumeric_table() -> np.ndarray:
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
