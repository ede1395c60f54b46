"""Sum over all segmentations of words into vocabulary pieces using the forward algorithm."""

import base64
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoopmart.llm.tokens import sizes_to_offsets, get_bytes_and_offsets

# Edges of long words are built in chunks of this many bytes. The value does not affect results.
STRETCH_BYTES = 4096


class Edges(NamedTuple):
    """Lattice edges: pieces and their byte ranges within words, sorted by start, then by word."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def steps(self) -> list[slice]:
        """Return slices of edges that share a start and can be processed in one vectorized step."""
        boundaries = np.flatnonzero(np.diff(self.starts, prepend=-1, append=-1))
        return [slice(*bounds) for bounds in pairwise(boundaries.tolist())]


class Vocabulary:
    """A trie of byte strings. It includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        self.longest = max(map(len, self.pieces))
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        # Nodes are numbered by length, then content, so the i-th smallest transition leads to node i.
        nodes = {
            prefix: i for i, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        self._steps = np.array([-1, *(256 * nodes[p[:-1]] + p[-1] for p in nodes if p)])
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tiktoken file, in which each line holds a base64-encoded piece and its rank."""
        lines = Path(path).read_bytes().splitlines()
        return cls(base64.b64decode(line.partition(b" ")[0]) for line in lines)

    def __len__(self) -> int:
        return len(self.pieces)

    def occurrences(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find the pieces that begin at each start and end within its limit.

        Returns an array with three rows: index into `starts`, piece length and piece id.
        """
        matches = []
        active = np.arange(len(starts))
        nodes = 0
        while len(active):
            length = len(matches) + 1
            transitions = 256 * nodes + data[starts[active] + length - 1].astype(
                np.int64
            )
            nodes = np.searchsorted(self._steps, transitions, side="right") - 1
            in_trie = self._steps[nodes] == transitions
            active, nodes = active[in_trie], nodes[in_trie]
            candidates = np.stack(
                [active, np.full_like(active, length), self._piece_at[nodes]]
            )
            matches.append(candidates.compress(candidates[2] >= 0, axis=1))
            can_extend = starts[active] + length < limits[active]
            active = active[can_extend]
            nodes = nodes[can_extend]
        pieces = np.hstack(matches)
        return pieces.take(np.argsort(pieces[0], kind="stable"), axis=1)


class Lattice:
    """Segmentation lattice for many words. `log_probs` has a row per piece, a column per model."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self._vocabulary = vocabulary
        self._data, self._offsets = get_bytes_and_offsets(words)
        self._lengths = np.diff(self._offsets)
        self._stretches = range(0, self._lengths.max(initial=0), STRETCH_BYTES)
        self._listed: dict[int, Edges] = {}

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, summed over all segmentations.

        Each word's states live in a ring buffer bounded by the longest piece, not the word length.
        """
        ring_sizes = np.minimum(self._lengths, self._vocabulary.longest) + 1
        offsets = sizes_to_offsets(ring_sizes)
        forward = np.full((offsets[-1], *log_probs.shape[1:]), -np.inf)
        forward[offsets[:-1]] = 0
        for edges in map(self._edges, self._stretches):
            base = offsets[edges.words]
            ring_size = ring_sizes[edges.words]
            sources = base + edges.starts % ring_size
            targets = base + edges.ends % ring_size
            for step in edges.steps():
                incoming = forward.take(sources[step], 0) + log_probs.take(
                    edges.pieces[step], 0
                )
                forward[sources[step]] = -np.inf
                forward[targets[step]] = np.logaddexp(
                    forward.take(targets[step], 0), incoming
                )
        return forward[offsets[:-1] + self._lengths % ring_sizes]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, using forward-backward."""
        offsets = sizes_to_offsets(self._lengths + 1)
        forward, backward = np.full((2, offsets[-1]), -np.inf)

        def get_transitions(edges: Edges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            base = offsets[edges.words]
            return base + edges.starts, base + edges.ends, log_probs[edges.pieces]

        forward[offsets[:-1]] = 0
        for edges in map(self._edges, self._stretches):
            sources, targets, weights = get_transitions(edges)
            for step in edges.steps():
                incoming = forward[sources[step]] + weights[step]
                forward[targets[step]] = np.logaddexp(forward[targets[step]], incoming)

        backward[offsets[1:] - 1] = np.log(word_counts) - forward[offsets[1:] - 1]
        counts = np.zeros(len(log_probs))
        for edges in map(self._edges, reversed(self._stretches)):
            sources, targets, weights = get_transitions(edges)
            is_head = np.diff(sources, prepend=-1) != 0
            for step in reversed(edges.steps()):
                heads = is_head[step].nonzero()[0]
                outgoing = weights[step] + backward[targets[step]]
                backward[sources[step][heads]] = np.logaddexp.reduceat(outgoing, heads)
            edge_counts = np.exp(forward[sources] + weights + backward[targets])
            counts += np.bincount(edges.pieces, edge_counts, len(counts))
        return counts

    def _edges(self, chunk_start: int) -> Edges:
        """Return the edges that start in one chunk of the words. Only the last chunk is cached."""
        if chunk_start not in self._listed:
            sizes = np.clip(self._lengths - chunk_start, 0, STRETCH_BYTES)
            words = np.repeat(np.arange(len(sizes)), sizes)
            starts = (
                chunk_start + np.arange(len(words)) - sizes_to_offsets(sizes)[words]
            )
            order = np.argsort(starts, kind="stable")
            words, starts = words[order], starts[order]
            ranges = self._offsets[words] + starts, self._offsets[words + 1]
            idx, lengths, pieces = self._vocabulary.occurrences(self._data, *ranges)
            self._listed = {
                chunk_start: Edges(
                    words[idx], starts[idx], starts[idx] + lengths, pieces
                )
            }
        return self._listed[chunk_start]
