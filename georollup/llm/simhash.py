"""Near-duplicate detection with SimHash (Charikar 2002) and bit-block search (Manku et al. 2007).

Fingerprints are deduplicated before the search, so any number of exact duplicates costs one row.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from georollup.llm.blocks import map_texts
from georollup.llm.corpus import document_key, pack_documents, unpack_documents
from georollup.llm.lookup import skew_aware_lookup
from georollup.operators.components import connected_components
from georollup.operators.ordering import top_k
from georollup.operators.skew import SkewedKeys
from georollup.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_KEYS = ["mask", "bits"]


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of ``text`` as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. Every shingle, including repeats,
    is hashed with XXH64, and a bit is set if it is set in more than half of the hashes. A text
    shorter than a shingle is treated as one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in encoded],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, "long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    blocks_per_key: int = 3,
    max_bucket_rows: int = 256,
) -> DataFrame:
    """Return all pairs ``node`` < ``other`` within Hamming distance ``max_distance``.

    The distinct ``fingerprint`` values are split into ``max_distance + blocks_per_key`` blocks.
    Near duplicates match on at least ``blocks_per_key`` blocks, so each combination of that many is
    a join key. The defaults give ten keys of at least 38 bits, which keeps random collisions rare
    among tens of billions of fingerprints. A bucket larger than ``max_bucket_rows`` is not joined
    directly, but split in the same way on the bits outside its key. This bounds the comparisons
    per row without missing any pair. The output may contain duplicate pairs.
    """
    if not 0 <= max_distance < 64 or blocks_per_key < 1:
        raise ValueError(
            "the distance must be from 0 to 63, and a key at least one block"
        )
    # A bucket with only `max_distance` unmasked bits cannot be split, and all its pairs match.
    bucket_limit = max(max_bucket_rows, 2**max_distance)
    initial_masks = lit(_extend_mask(0, max_distance, blocks_per_key)).cast(
        "array<long>"
    )
    masked_df = fingerprints_df.select(
        "fingerprint", explode(initial_masks).alias("mask")
    )
    small_bucket_dfs = []
    while True:
        keyed_df = masked_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        bucket_sizes_df = keyed_df.groupBy(*_BUCKET_KEYS).agg(count("*").alias("size"))
        skewed_keys = SkewedKeys.among(bucket_sizes_df, _BUCKET_KEYS, bucket_limit)
        if skewed_keys is None:
            return _verify_candidate_pairs(
                reduce(DataFrame.unionByName, small_bucket_dfs, keyed_df), max_distance
            )
        large_buckets_df, small_buckets_df = skewed_keys.split(keyed_df)
        small_bucket_dfs.append(small_buckets_df)
        masked_df = _split_buckets(
            materialize(large_buckets_df), max_distance, blocks_per_key
        )


def _split_buckets(df: DataFrame, max_distance: int, blocks_per_key: int) -> DataFrame:
    # Safe to collect: the mask count is bounded by the block combinations, regardless of row count.
    masks = df.agg(collect_set("mask")).first()[0]
    extended_masks = [
        _extend_mask(mask, max_distance, blocks_per_key) for mask in masks
    ]
    mask_lookup_df = df.sparkSession.createDataFrame(
        pa.table({"mask": masks, "wider": extended_masks})
    )
    joined_df = df.join(broadcast(mask_lookup_df), "mask")
    return materialize(
        joined_df.select("fingerprint", explode("wider").alias("mask")).distinct()
    )


def _extend_mask(mask: int, max_distance: int, blocks_per_key: int) -> list[int]:
    """Split the unmasked bits into blocks and return all masks omitting ``max_distance`` blocks."""
    unmasked_bits = [
        1 << bit if bit < 63 else -1 << 63 for bit in range(64) if not mask >> bit & 1
    ]
    n_blocks = min(max_distance + blocks_per_key, len(unmasked_bits))
    blocks = [sum(unmasked_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [~sum(excluded) for excluded in combinations(blocks, max_distance)]


def _verify_candidate_pairs(keyed_df: DataFrame, max_distance: int) -> DataFrame:
    node, other = col("node"), col("other")
    right_df = keyed_df.withColumnRenamed("fingerprint", "other").hint("merge")
    return (
        keyed_df.withColumnRenamed("fingerprint", "node")
        .join(right_df, _BUCKET_KEYS)
        .filter((node < other) & (bit_count(node.bitwiseXOR(other)) <= max_distance))
        .select("node", "other")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints within Hamming distance ``max_distance`` share an edge. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Texts with no
    words are duplicates of each other. Sharing an id does not connect two documents.
    """
    return _assign_group_representatives(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`near_duplicate_groups`.

    The smallest id is kept, with nulls last. Ties are broken by the smallest text hash, then the
    smallest row hash. Documents are shuffled once, with map-side deduplication of repeated rows.
    """
    representatives_df = _assign_group_representatives(
        docs, shingle_words, max_distance
    ).filter("document = leader")
    # Match the join keys' nullability, or the join would cast them and shuffle the texts again.
    packed_df = pack_documents(
        docs,
        document=document_key().cast(representatives_df.schema["document"].dataType),
    )
    deduplicated_df = top_k(
        packed_df, ["document"], [xxhash64(col("doc").cast("string"))], 1
    )
    return unpack_documents(
        deduplicated_df.join(
            representatives_df.select("document").distinct(), "document"
        )
    )


def _assign_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and group's minimum key (``leader``)."""
    fingerprints_df = materialize(
        docs.select(
            document_key().alias("document"),
            simhash(shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("document.doc_id").isNull().alias("nameless"), "document")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("least"), count("*").alias("occurrences")
        )
    )
    components_df = connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance)
    )
    members_df = materialize(
        distinct_df.join(
            components_df, col("fingerprint") == col("node"), "left"
        ).select(
            *distinct_df.columns, coalesce("component", "fingerprint").alias("key")
        )
    )
    groups_df = members_df.groupBy("key").agg(
        F.min("least").alias("value"), F.sum("occurrences").alias("occurrences")
    )
    duplicates_df = (
        skew_aware_lookup(
            members_df,
            groups_df.filter(col("occurrences") > 1),
            salt=col("fingerprint"),
        )
        .filter(col("value").isNotNull())
        .select(col("fingerprint").alias("key"), "value", "occurrences")
    )
    joined_df = skew_aware_lookup(
        fingerprints_df.withColumn("key", col("fingerprint")),
        duplicates_df,
        col("document"),
    )
    representative = coalesce("value.document", "document").alias("leader")
    return joined_df.select("document", "fingerprint", representative)
