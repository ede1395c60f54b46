"""Dictionary-encoded tokens for a batch of texts, so that each distinct word is processed once."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest


@dataclass(frozen=True)
class Tokens:
    """Text i consists of `vocabulary[j]` for each j in `ids[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Tokens":
        """Build from one list of strings per text, dropping empty strings."""
        strings = token_lists.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        encoded = strings.filter(non_empty).dictionary_encode()
        offsets = sizes_to_offsets(non_empty)[
            sizes_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by text."""
        return np.bincount(self.owners, values, len(self.sizes))

    def counted_by(
        self, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count tokens by group, given a group id per text. Return group ids, token ids, counts."""
        vocab_size = max(len(self.vocabulary), 1)
        keys = np.repeat(group_ids.astype(np.int64), self.sizes) * vocab_size + self.ids
        unique_keys, counts = np.unique(keys, return_counts=True)
        return unique_keys // vocab_size, unique_keys % vocab_size, counts

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of tokens covered by a `width`-gram that repeats within the same text."""
        starts = np.flatnonzero(
            np.arange(len(self.ids)) + width <= self.offsets[1:][self.owners]
        )
        group_ids = self.owners[starts]
        for position in range(width):
            # Refine the groups one token at a time, pruning windows that are already unique.
            keys = (
                group_ids.astype(np.int64) * len(self.vocabulary)
                + self.ids[starts + position]
            )
            group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
            is_repeated = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        covered = np.zeros(len(self.ids), bool)
        covered[starts[:, None] + np.arange(width)] = True
        return covered


def words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace, without normalization."""
    return Tokens.of(pc.ascii_split_whitespace(texts))


def terms(texts: pa.Array) -> Tokens:
    """Split texts into lowercase runs of letters and combining marks, with no length limit."""
    raw_words = words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM]+", " "
    )
    vocab_terms = words(normalized)
    terms_by_word = pa.LargeListArray.from_arrays(
        vocab_terms.offsets, vocab_terms.ids
    ).take(raw_words.ids)
    offsets = terms_by_word.offsets.to_numpy()[raw_words.offsets]
    return Tokens(vocab_terms.vocabulary, terms_by_word.values.to_numpy(), offsets)


def term_spans(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield, per text, the start and end code point offsets of each term's enclosing word."""
    raw_words = words(texts)
    term_counts = terms(raw_words.vocabulary).sizes[raw_words.ids]
    is_word_char = np.array([chr(byte) not in string.whitespace for byte in range(128)])
    for text, counts in zip(
        texts.to_pylist(), np.split(term_counts, raw_words.offsets[1:-1])
    ):
        # ASCII encoding with replacement produces exactly one byte per code point.
        word_mask = is_word_char[
            np.frombuffer(text.encode("ascii", "replace"), np.uint8)
        ]
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
        yield np.repeat(boundaries.reshape(-1, 2), counts, axis=0)


def hash_terms(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(strings))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and each string's offset into them."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
