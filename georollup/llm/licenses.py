"""License notice detection using an exact set-similarity join of text blocks and templates.

A block (a sentence by default) matches if it contains a given fraction of a template's distinct
words. The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), with words ordered by corpus frequency. Its filters produce no false negatives.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from georollup.llm.corpus import evaluate_once, text_or_empty, extract_words
from georollup.llm.license_texts import PHRASES, TEMPLATES
from georollup.scratch import materialize

#: (label, text) pairs.
LabelledTexts = Sequence[tuple[str, str]]

#: Matches runs of digits, a-z and non-ASCII characters. Applied after ASCII lowercasing.
TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A single newline does not end a sentence, so notices can be line-wrapped or in code comments.
SENTENCE_END_PATTERN = r"[.!?]\s|\n[ \t\r]*\n"
MIN_CONTAINMENT = 0.9

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_notices(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    block_end: str = SENTENCE_END_PATTERN,
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``block``, ``template``, ``label``, ``containment``.

    Block and template indices are zero-based. A block may match several templates. For
    multi-sentence templates, set ``block_end`` to a pattern that splits on larger units, such as
    paragraphs. The pattern must only match between words.
    """
    return _match_templates(
        _scan_documents(docs, templates, (), block_end), templates, min_containment
    ).drop("row")


def scan_licenses(
    docs: DataFrame,
    phrases: LabelledTexts = PHRASES,
    templates: LabelledTexts = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    block_end: str = SENTENCE_END_PATTERN,
) -> DataFrame:
    """Return each document's ``doc_id`` and a summary of the licenses it mentions.

    ``n_words`` is the word count and ``n_base`` the number of phrase matches. ``first_word`` and
    ``last_word`` are the zero-based word offsets of the first and last phrase match (null if none).
    ``base_labels`` lists the phrase labels, and ``labels`` adds those of the ``n_matches`` template
    matches; both are sorted and comma-separated. ``score`` is 1 if a phrase matches, otherwise the
    highest containment of a template match. With no match (e.g. null text), the labels are empty
    and the score is 0. There is one output row per input row regardless of id, so empty input
    produces empty output. Other columns are ignored.
    """
    scanned_df = _scan_documents(docs, templates, phrases, block_end)
    matches_df = (
        _match_templates(scanned_df, templates, min_containment)
        .groupBy("row")
        .agg(
            collect_set("label").alias("found"),
            F.max("containment").alias("best"),
            count("*").alias("n_matches"),
        )
    )
    starts = col("places.start")
    base_labels = col("places.label")
    return scanned_df.join(matches_df, "row", "left").select(
        "doc_id",
        "n_words",
        size(starts).cast("long").alias("n_base"),
        array_min(starts).alias("first_word"),
        array_max(starts).alias("last_word"),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(concat(base_labels, coalesce("found", array()))).alias("labels"),
        coalesce(when(size(starts) > 0, 1.0), "best", lit(0.0)).alias("score"),
        coalesce("n_matches", lit(0)).alias("n_matches"),
    )


def _tokens(text: str) -> list[str]:
    tokens = re.findall(TOKEN_PATTERN, text.translate(_LOWER_CASE))
    if not tokens:
        raise ValueError(f"{text!r} has no word")
    return tokens


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _scan_documents(
    docs: DataFrame, templates: LabelledTexts, phrases: LabelledTexts, block_end: str
) -> DataFrame:
    """Scan the texts in one pass, storing only the template vocabulary words of each block."""
    vocabulary = sorted({token for _, text in templates for token in _tokens(text)})

    def filter_to_vocabulary(words: Column) -> Column:
        return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    def build_scan_struct(blocks: Column) -> Column:
        return evaluate_once(
            flatten(blocks),
            lambda words: struct(
                size(words).cast("long").alias("n_words"),
                _phrase_positions(words, phrases).alias("places"),
                transform(blocks, filter_to_vocabulary).alias("blocks"),
            ),
        )

    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    blocks = transform(
        split(lowercased, block_end), lambda block: extract_words(block, TOKEN_PATTERN)
    )
    scanned_df = docs.select(
        "doc_id", evaluate_once(blocks, build_scan_struct).alias("scan")
    )
    # The generated row ids are only safe to use as a join key once materialized.
    return materialize(
        scanned_df.select(
            monotonically_increasing_id().alias("row"), "doc_id", "scan.*"
        )
    )


def _phrase_positions(words: Column, phrases: LabelledTexts) -> Column:
    def find_phrase(label: str, tokens: list[str]) -> Column:
        def match_at(word: Column, start: Column) -> Column:
            is_match = (word == tokens[0]) & (
                F.slice(words, start + 1, len(tokens)) == lit(tokens)
            )
            return when(
                is_match, struct(start.alias("start"), lit(label).alias("label"))
            )

        return when(
            array_contains(words, tokens[0]), array_compact(transform(words, match_at))
        )

    matches = array(*[find_phrase(label, _tokens(text)) for label, text in phrases])
    typed_matches = matches.cast("array<array<struct<start: long, label: string>>>")
    return flatten(array_compact(typed_matches))


def _match_templates(
    scanned_df: DataFrame, templates: LabelledTexts, min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    token_order = _sort_tokens_by_frequency(scanned_df, templates)
    prefixes = _build_prefix_index(templates, token_order, min_containment)
    index_df = scanned_df.sparkSession.createDataFrame(
        prefixes, "token int, template int, label string, wanted array<int>, needed int"
    )
    # Apply the loosest length and prefix filters first to prune most blocks before sorting.
    min_block_size = min((min_overlap for *_, min_overlap in prefixes), default=1)
    prefix_words = sorted({token_order[token] for token, *_ in prefixes})
    ranks = transform(
        "words", lambda word: array_position(lit(token_order), word).cast("int") - 1
    )
    blocks_df = (
        scanned_df.select("row", "doc_id", posexplode("blocks").alias("block", "words"))
        .filter(
            (size("words") >= min_block_size)
            & exists("words", lambda word: word.isin(prefix_words))
        )
        .select("row", "doc_id", "block", sort_array(ranks).alias("tokens"))
    )
    min_overlap = col("needed")
    overlap = array_intersect("tokens", "wanted")
    length_filter = size("tokens") >= min_overlap
    positional_filter = size("tokens") - col("position") >= min_overlap
    # Deduplicate pairs that share several prefix tokens by matching only on the rarest one.
    is_match = (size(overlap) >= min_overlap) & (array_min(overlap) == col("token"))
    containment = (size(overlap) / size("wanted")).alias("containment")
    return (
        blocks_df.select("*", posexplode("tokens").alias("position", "token"))
        .join(broadcast(index_df), "token")
        .filter(length_filter & positional_filter & is_match)
        .select("row", "doc_id", "block", "template", "label", containment)
    )


def _sort_tokens_by_frequency(
    scanned_df: DataFrame, templates: LabelledTexts
) -> list[str]:
    """Sort the template vocabulary by ascending block frequency, then lexicographically."""
    words_df = scanned_df.select(explode(flatten("blocks")).alias("word"))
    counts = dict(words_df.groupBy("word").count().collect())
    vocabulary = {token for _, text in templates for token in _tokens(text)}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    templates: LabelledTexts, token_order: Sequence[str], min_containment: float
) -> list[tuple]:
    """Index each template's k + 1 rarest tokens, where a matching block may be missing up to k."""
    ranks = {word: rank for rank, word in enumerate(token_order)}
    entries = []
    for template_id, (label, text) in enumerate(templates):
        template_tokens = sorted({ranks[token] for token in _tokens(text)})
        min_overlap = math.ceil(round(min_containment * len(template_tokens), 9))
        prefix = template_tokens[: len(template_tokens) - min_overlap + 1]
        entries += [
            (token, template_id, label, template_tokens, min_overlap)
            for token in prefix
        ]
    return entries
