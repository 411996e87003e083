"""Byte-level BPE encoding and decoding, with token ids that match tiktoken.

Each task collects the distinct words in several megabytes of documents and applies the merges to
them in one batch. No text or word is shuffled, and a failed task can simply be retried.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from georollup.llm.blocks import map_texts, sizes_to_offsets, slice_by_size
from georollup.llm.corpus import with_struct_fields
from georollup.llm.merge_replay import MergeTable
from georollup.llm.vocabulary import read_ranks

#: Pre-tokenization pattern of the GPT-2 family. Merges never cross the resulting word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Bytes of text per merge batch. Larger values trade memory for speed and do not affect the ids.
REPLAY_BYTES = 4 << 20

_DECODE_BATCH_TOKENS = 1 << 18


class Tokenizer:
    """A BPE tokenizer over Arrow arrays, defined by a vocabulary and its split pattern."""

    def __init__(self, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(ranks_path)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._merges = MergeTable(ranks)
        self._splitter = regex.compile(pattern)
        self._unknown = max(id_to_token) + 1
        self._spellings = pa.array(
            map(id_to_token.get, range(self._unknown + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        word_to_id: dict[str, int] = defaultdict(count().__next__)
        word_ids = [
            np.fromiter(
                map(word_to_id.__getitem__, self._splitter.findall(text.as_py())),
                np.int32,
            )
            for text in texts
        ]
        tokens_by_word = self._merges.encode([word.encode() for word in word_to_id])
        tokens = tokens_by_word.take(np.concatenate(word_ids))
        offsets = tokens.offsets.take(
            sizes_to_offsets(np.array([len(ids) for ids in word_ids]))
        )
        return pa.ListArray.from_arrays(offsets, tokens.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = []
        for batch in slice_by_size(lengths, _DECODE_BATCH_TOKENS):
            ids = id_lists[batch].flatten().fill_null(self._unknown).to_numpy()
            in_range = (ids >= 0) & (ids < self._unknown)
            token_bytes = self._spellings.take(np.where(in_range, ids, self._unknown))
            offsets = sizes_to_offsets(lengths[batch])
            null_mask = id_lists[batch].is_null()
            grouped = pa.ListArray.from_arrays(offsets, token_bytes, mask=null_mask)
            decoded.append(pc.binary_join(grouped, b""))
        return pa.concat_arrays(decoded)

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def encode(
    docs: DataFrame, tokenizer: Tokenizer | None = None, block_bytes: int = REPLAY_BYTES
) -> DataFrame:
    """Add a ``token_ids`` column; null or empty text produces an empty array.

    Special-token strings are encoded as ordinary text. When a pair occurs more than once in a
    word, the leftmost occurrence merges first.
    """
    ids = map_texts((tokenizer or Tokenizer()).encode, "array<int>", block_bytes)
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Decode ``token_ids`` to bytes and add them as a ``decoded`` column.

    The column is binary because a partial sequence may end inside a multi-byte character. The
    result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    tokenizer = tokenizer or Tokenizer()

    @arrow_udf("binary")
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return df.withColumn("decoded", to_bytes("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` with one Python worker per task instead of two."""
    return_type = "struct<token_ids: array<int>, decoded: binary>"
    round_trip = map_texts(
        (tokenizer or Tokenizer()).encode_and_decode, return_type, REPLAY_BYTES
    )
    return with_struct_fields(docs, round_trip)
