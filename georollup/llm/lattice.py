"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from georollup.llm.blocks import sizes_to_offsets

#: Longer words are split into consecutive parts of this length. Pieces never span two parts.
PART_BYTES = 48
#: Lower bound on piece probabilities.
MIN_PROBABILITY = 1e-10

#: Per-byte scale factor that keeps a part's scaled probability within [1e-240, 1e240].
_SCALE = MIN_PROBABILITY**-0.5
_END = 256


class PieceTrie:
    """Byte-level trie of subword pieces with vectorised traversal over many words."""

    def __init__(self, pieces: Sequence[bytes]):
        self.lengths = np.array([len(piece) for piece in pieces])
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._branches = pd.Index(
            [nodes[prefix[:-1]] << 9 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding symbol, or 0 (the root) if it has none."""
        return self._branches.get_indexer(nodes << 9 | symbols) + 1

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Convert probabilities with shape (pieces, models) to scaled lattice weights."""
        scales = _SCALE ** np.minimum(self.lengths, PART_BYTES)
        return np.maximum(probabilities, MIN_PROBABILITY) * scales[:, None]


class Lattice:
    """Lattice of the pieces matching at each byte offset in a batch of space-prefixed words."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        encoded = words.cast(pa.large_binary())
        joined_bytes = b" ".join([b"", *encoded.to_numpy(zero_copy_only=False)])
        lengths = pc.binary_length(encoded).to_numpy() + 1
        part_counts = -(-lengths // PART_BYTES)
        self._parts = part_counts
        self._first_parts = sizes_to_offsets(part_counts)[:-1]
        self._sizes = np.full(part_counts.sum(), PART_BYTES)
        self._sizes[self._first_parts + part_counts - 1] = (
            lengths - (part_counts - 1) * PART_BYTES
        )
        symbols = np.frombuffer(joined_bytes, np.uint8).astype(np.int16)
        symbols = np.insert(symbols, sizes_to_offsets(self._sizes)[1:], _END)
        self._places = len(symbols)
        self._starts = sizes_to_offsets(self._sizes + 1)[:-1]
        self._ends = self._starts + self._sizes

        #: Tuples of (start positions, piece length, piece ids), ordered by start offset.
        self._edges: list[tuple[np.ndarray, int, np.ndarray]] = []
        for offset in range(self._sizes.max(initial=0)):
            positions = self._starts[self._sizes > offset] + offset
            nodes = np.zeros(len(positions), np.int64)
            length = 0
            while len(positions):
                nodes = trie.step(nodes, symbols[positions + length])
                active = np.flatnonzero(nodes)
                positions = positions[active]
                nodes = nodes[active]
                length = length + 1
                pieces = trie.piece_at[nodes]
                terminal = np.flatnonzero(pieces >= 0)
                self._edges.append((positions[terminal], length, pieces[terminal]))

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalised over all segmentations."""
        totals = self._forward(weights)[self._ends]
        part_log_probs = np.log(totals) - np.log(_SCALE) * self._sizes[:, None]
        return np.add.reduceat(part_log_probs, self._first_parts)

    def expected_counts(
        self, weights: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, weighting words by ``occurrences``."""
        forward = self._forward(weights)
        backward = np.zeros(self._places)
        backward[self._ends] = 1.0
        norm_factors = np.repeat(occurrences, self._parts) / forward[self._ends]
        norm_factors = np.repeat(norm_factors, self._sizes + 1)
        counts = np.zeros(len(weights))
        for positions, length, pieces in reversed(self._edges):
            suffix_weights = weights[pieces] * backward[positions + length]
            backward[positions] += suffix_weights
            np.add.at(
                counts,
                pieces,
                forward[positions] * suffix_weights * norm_factors[positions],
            )
        return counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._places, *weights.shape[1:]))
        forward[self._starts] = 1.0
        for positions, length, pieces in self._edges:
            forward[positions + length] += forward.take(positions, 0) * weights.take(
                pieces, 0
            )
        return forward
