"""Text statistics as column expressions. Each is at most O(n log n) in the text length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from georollup.llm.corpus import WORD_PATTERN, evaluate_once

SYMBOL_PATTERN = r"[#*$%&|<>]"


def count_word_chars(words: Column) -> Column:
    return length(array_join(words, "")).cast("long")


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def count_matching_items(items: Column, pattern: str) -> Column:
    """Count the strings in ``items`` that contain a match for ``pattern``."""
    return size(F.filter(items, lambda item: item.rlike(pattern))).cast("long")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def duplicates(items: Column) -> Column:
    """Count duplicate items, excluding the first occurrence of each."""
    return evaluate_once(
        items, lambda values: size(values) - size(array_distinct(values))
    ).cast("long")


def count_repeated_ngram_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once.

    The n-grams are sorted by a 64-bit hash so that duplicates are adjacent.
    """

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        starts = F.filter(sorted_ngrams, is_repeated)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + (ngram_size - 1))
        )
        return size(array_distinct(flatten(positions)))

    def count_repeated_words(tokens: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            ngram_hash = xxhash64(
                *[tokens[start + offset] for offset in range(ngram_size)]
            )
            return struct(ngram_hash.alias("hash"), start.alias("start"))

        ngrams = transform(sequence(lit(0), size(tokens) - ngram_size), hash_ngram)
        return when(
            size(tokens) > ngram_size,
            evaluate_once(sort_array(ngrams), count_covered_words),
        ).otherwise(0)

    return evaluate_once(words, count_repeated_words).cast("long")
