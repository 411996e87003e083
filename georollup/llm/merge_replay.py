"""Vectorised byte pair encoding (BPE) that applies merges to a batch of words in rank order."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from georollup.llm.blocks import sizes_to_offsets

#: Used as both the rank of an unmergeable pair and the token at an empty position.
_SENTINEL = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge lookup table. Two tokens can merge if their concatenation is also a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        merges.append((_SENTINEL << 32 | _SENTINEL, _SENTINEL))
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([rank for _, rank in merges], np.int32)

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _SENTINEL)

    def encode(self, words: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids for each word."""
        return _MergeState(self, words).run()


class _MergeState:
    """A batch of words stored as one doubly linked list of tokens, separated by sentinels.

    An inverted index maps each pair's rank to its start positions. It uses lazy deletion: entries
    invalidated by an adjacent merge stay in the index and are skipped when popped.
    """

    def __init__(self, table: MergeTable, words: Sequence[bytes]):
        self._table = table
        # A word that is already in the vocabulary is a single token, even if no merges produce it.
        word_tokens = np.array(
            [table.ranks.get(word, _SENTINEL) for word in words], np.int32
        )
        in_vocab = word_tokens != _SENTINEL
        word_bytes = [
            b"?" if is_token else word
            for word, is_token in zip(words, in_vocab.tolist())
        ]
        self._gaps = sizes_to_offsets(
            np.array([len(word) + 1 for word in word_bytes], np.int64)
        )
        self._tokens = table.byte_tokens[
            np.frombuffer(b" ".join([b"", *word_bytes]) + b" ", np.uint8)
        ]
        self._tokens[self._gaps] = _SENTINEL
        self._tokens[self._gaps[:-1][in_vocab] + 1] = word_tokens[in_vocab]

        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._pair_ranks = np.full(len(positions), _SENTINEL, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []
        self._index_pairs(positions[:-1])

    def run(self) -> pa.ListArray:
        while self._queue:
            rank = heapq.heappop(self._queue)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._pair_ranks[positions] == rank])
            if len(positions):
                self._merge(
                    self._until_overtaken(self._without_overlaps(positions), rank), rank
                )
                self._index_pairs(positions[self._pair_ranks[positions] == rank])
        has_token = self._tokens != _SENTINEL
        return pa.ListArray.from_arrays(
            sizes_to_offsets(has_token)[self._gaps], self._tokens[has_token]
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        if not len(positions):
            return
        ranks = self._table.rank_of(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._pair_ranks[positions] = ranks
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank in self._index:
                self._index[rank].append(positions[start:end])
            elif rank != _SENTINEL:
                self._index[rank] = [positions[start:end]]
                heapq.heappush(self._queue, rank)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs, keeping every other one from the left in runs like ``aaaaa``."""
        indices = np.arange(len(positions))
        run_starts = indices.copy()
        run_starts[1:][self._next[positions[:-1]] == positions[1:]] = 0
        return positions[(indices - np.maximum.accumulate(run_starts)) % 2 == 0]

    def _until_overtaken(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Defer a word's remaining merges once a merge in it creates a pair of lower rank."""
        word_ids = np.searchsorted(self._gaps, positions)
        non_final = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        if not len(non_final):
            return positions
        before = self._previous[positions[non_final]]
        after = self._next[self._next[positions[non_final]]]
        left_merged = self._next[positions[non_final - 1]] == before
        min_new_ranks = np.minimum(
            self._table.rank_of(
                np.where(left_merged, rank, self._tokens[before]), rank
            ),
            self._table.rank_of(rank, self._tokens[after]),
        )
        preempting = non_final[min_new_ranks < rank]
        if not len(preempting):
            return positions
        deferred_word_ids = np.zeros_like(word_ids)
        deferred_word_ids[preempting + 1] = word_ids[preempting]
        return positions[np.maximum.accumulate(deferred_word_ids) != word_ids]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._next[positions]
        after = self._next[right_positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._pair_ranks[right_positions] = _SENTINEL
        self._next[positions], self._previous[after] = after, positions
        non_adjacent = np.concatenate([[True], after[:-1] != positions[1:]])
        self._index_pairs(
            np.concatenate([positions, self._previous[positions[non_adjacent]]])
        )
