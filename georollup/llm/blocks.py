"""Helpers for running numpy code over texts inside Spark tasks, in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from georollup.llm.corpus import text_or_empty

#: Bytes of text per block. Working memory is tens of times larger.
BLOCK_BYTES = 2 << 20


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It never receives nulls or invalid UTF-8."""

    @arrow_udf(return_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts, block_bytes):
                yield func(block)
                # Workers are reused across tasks, and Arrow's pool would retain freed memory.
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return map_blocks.asNondeterministic()(make_valid_utf8(text_or_empty()))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    for block_slice in slice_by_size(pc.binary_length(texts).to_numpy(), block_bytes):
        yield texts[block_slice]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous layout, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def hash_strings(strings: pa.Array, seed: int, num_buckets: int) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )
    return (hashes % np.uint64(num_buckets)).astype(np.int64)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a block of texts, so each distinct word is processed once."""

    distinct: pa.Array
    #: Index into ``distinct`` for every word, flattened across texts.
    codes: np.ndarray
    #: Start offset of each text in ``codes``, followed by the end offset of the last.
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> EncodedWords:
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(non_empty).dictionary_encode()
        offsets = sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def lower_case(cls, texts: pa.Array, char_class: str) -> EncodedWords:
        """Tokenize texts into lowercased runs of a regex character class."""
        cleaned = pc.replace_substring_regex(texts, f"[^{char_class} ]+", " ")
        return cls.between_spaces(pc.utf8_lower(cleaned))

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.codes, self.offsets[1:-1])
