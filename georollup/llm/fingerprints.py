"""I-Match fingerprints (Chowdhury et al. 2002) with randomised lexicons (Kolcz et al. 2004).

The lexicon holds terms with mid-range inverse document frequency (IDF). The primary signature is
the hash of a text's sorted distinct lexicon terms, so it is insensitive to word order, case,
punctuation, stop words and rare typos. Secondary signatures hash the terms in random subsets of the
lexicon and are unaffected by edits outside their subset. Only the DataFrame API is used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    lit,
    lower,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from georollup.llm.corpus import evaluate_once, to_hex, text_or_empty, extract_words
from georollup.llm.lookup import skew_aware_lookup

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
#: Selects terms that appear in 0.01% to 10% of documents.
IDF_BAND = (math.log(10), math.log(10_000))
#: With fewer in-band terms, primary signatures of unrelated texts would collide too often.
MIN_TERMS = 3

_SEPARATOR = "-"


@dataclass(frozen=True)
class LexiconSubsets:
    """Settings for randomly splitting the lexicon into ``sizes`` tiers of ``per_size`` subsets.

    The first tier covers half of the lexicon, the next a quarter, and so on. Both short and long
    texts therefore get subsets that are non-empty but small enough to be robust to edits.
    """

    sizes: int = 8
    per_size: int = 6
    seed: int = 0


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return each ``term`` hash and its ``document_count``, dropping terms too rare for the band.

    ``in_band`` is false for overly common terms, unless they appear in at most two documents.
    IDF is ln(total rows / rows containing the term). Regardless of corpus size, the row count is
    bounded by the mean number of terms per document times ``exp(idf_band[1])``.
    """
    if not 0 <= idf_band[0] <= idf_band[1]:
        raise ValueError(f"{idf_band} is no band of inverse document frequencies")
    num_docs = docs.count()
    doc_freq = col("document_count")
    max_doc_freq, min_doc_freq = (
        round(num_docs * math.exp(-idf), 6) for idf in idf_band
    )
    return (
        docs.select(explode(_distinct_term_hashes()).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("document_count"))
        .filter(doc_freq >= min_doc_freq)
        .withColumn("in_band", doc_freq <= max(max_doc_freq, 2))
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame | None = None,
    subsets: LexiconSubsets = LexiconSubsets(),
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of dash-separated hex signatures for each row.

    The lexicon is built from ``docs`` by default. Fingerprints are only comparable if they use the
    same lexicon. A subset containing none of the text's terms has an empty signature. With fewer
    than ``MIN_TERMS`` in-band terms, the primary signature falls back to the raw text hash, so a
    text with none (e.g. null or empty) only matches exact duplicates. Duplicate rows and null keys
    are preserved, other columns are ignored, and empty input produces empty output.

    No shuffle is needed if ``docs`` is partitioned by some of the keys and the lexicon is small.
    """
    lexicon = build_lexicon(docs) if lexicon is None else lexicon
    lookup_df = lexicon.select(
        col("term").alias("key"),
        col("in_band").alias("value"),
        col("document_count").alias("occurrences"),
    )
    key_aliases = {f"key_{i}": key for i, key in enumerate(keys)}
    # Group duplicate rows per input partition to avoid sending them all to one task.
    group_cols = [*key_aliases, "text_hash", "partition"]
    hashed_df = docs.select(
        *[col(key).alias(alias) for alias, key in key_aliases.items()],
        xxhash64(text_or_empty()).alias("text_hash"),
        spark_partition_id().alias("partition"),
        _distinct_term_hashes().alias("terms"),
    )
    terms_df = hashed_df.select(
        *group_cols, posexplode_outer("terms").alias("place", "key")
    )
    # Always keep a row's first term so that every input row is counted.
    is_first_term = coalesce("place", lit(0)) == 0
    in_band = col("value")
    grouped_df = (
        skew_aware_lookup(terms_df, lookup_df, salt=struct(*group_cols))
        .filter(is_first_term | in_band)
        .groupBy(*group_cols)
        .agg(
            collect_set(when(in_band, col("key"))).alias("terms"),
            count_if(is_first_term).alias("rows"),
        )
    )
    fingerprint = evaluate_once(
        sort_array("terms"),
        lambda terms: _build_signatures(terms, col("text_hash"), subsets),
    )
    return (
        grouped_df.select(*key_aliases, "rows", fingerprint.alias("fingerprint"))
        .select("*", explode(sequence(lit(1), "rows")))
        .select(
            *[col(alias).alias(key) for alias, key in key_aliases.items()],
            "fingerprint",
        )
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both fingerprints."""
    matches = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda x, y: when((x != "") | (y != ""), x == y),
    )
    return evaluate_once(
        array_compact(matches),
        lambda match_flags: size(array_remove(match_flags, False)) / size(match_flags),
    )


def _distinct_term_hashes() -> Column:
    words = extract_words(lower(text_or_empty()), TERM_PATTERN)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _build_signatures(
    terms: Column, text_hash: Column, subsets: LexiconSubsets
) -> Column:
    def hash_subset(members: Column) -> Column:
        hash32 = shiftrightunsigned(xxhash64(members), 32)
        return when(size(members) > 0, to_hex(hash32, 8)).otherwise("")

    def hash_tier(members: Column) -> Column:
        return transform(
            lit(list(range(subsets.per_size))),
            lambda i: evaluate_once(
                F.filter(members, lambda t: t % subsets.per_size == i), hash_subset
            ),
        )

    def hash_all_tiers(seeded_hashes: Column) -> Column:
        return transform(
            lit([1 << 62 - tier for tier in range(subsets.sizes)]),
            lambda bit: evaluate_once(
                F.filter(seeded_hashes, lambda t: t.bitwiseXOR(bit) < bit), hash_tier
            ),
        )

    # The highest set bit of a term's hash selects its tier; modulo selects the subset within it.
    seed = lit(subsets.seed)
    seeded_hashes = transform(
        terms, lambda term: shiftrightunsigned(xxhash64(term, seed), 1)
    )
    primary_hash = when(size(terms) >= MIN_TERMS, xxhash64(terms)).otherwise(text_hash)
    return concat_ws(
        _SEPARATOR,
        to_hex(primary_hash, 16),
        flatten(evaluate_once(seeded_hashes, hash_all_tiers)),
    )
