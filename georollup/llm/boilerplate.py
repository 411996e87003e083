"""Remove boilerplate lines that appear on many different sites, such as menus and cookie notices.

Lines are scored by their distinct site count, so no single site can make a line boilerplate by
repeating it. Counting shuffles only hashes and sketches. Everything uses the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
)

from georollup.llm.corpus import (
    WORD_PATTERN,
    document_key,
    evaluate_once,
    pack_documents,
    unpack_documents,
    extract_words,
)
from georollup.llm.lookup import skew_aware_lookup
from georollup.operators.ordering import top_k
from georollup.scratch import materialize

MIN_SITES = 10
#: A text with at least this many words is content, regardless of how many sites it appears on.
MIN_ARTICLE_WORDS = 50

#: Sketches have up to 2^12 registers, and a standard error of 1.6%.
_SKETCH_BITS = 12
#: Lines with at least this many occurrences always get a lookup entry, to prevent join skew.
_FREQUENT_LINE_THRESHOLD = 1000
_WHITE_SPACE = " \t\x0b\x0c\r"


def compute_line_frequencies(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    margin: float = 0.25,
) -> DataFrame:
    """Count ``occurrences`` and ``sites`` for each ``line_hash`` that is frequent or on many sites.

    Every task builds a HyperLogLog sketch of each line's sites, and the aggregation merges the
    sketches. Where the estimate is within ``margin`` of ``min_sites`` (by default fifteen standard
    errors), it is replaced by an exact distinct count, and ``exact`` is true.
    """
    if min_sites < 1 or not 0 <= margin <= 1:
        raise ValueError("min_sites must be positive, and the margin from 0 to 1")
    lines = _explode_line_hashes(docs, xxhash64(site).alias("site"))
    sites = col("sites")
    occurrences = col("occurrences")
    approx_counts = materialize(
        lines.groupBy("key")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("site", _SKETCH_BITS)).alias("sites"),
            count("*").alias("occurrences"),
        )
        .filter(
            (sites >= min_sites * (1 - margin))
            | (occurrences >= _FREQUENT_LINE_THRESHOLD)
        )
    )
    near_threshold = sites.between(min_sites * (1 - margin), min_sites * (1 + margin))
    exact_counts = (
        skew_aware_lookup(
            lines,
            approx_counts.withColumn("value", near_threshold),
            salt=col("document"),
        )
        .filter("value")
        .groupBy("key")
        .agg(count_distinct("site").alias("counted"))
    )
    return approx_counts.join(exact_counts, "key", "left").select(
        col("key").alias("line_hash"),
        occurrences,
        coalesce("counted", sites).alias("sites"),
        col("counted").isNotNull().alias("exact"),
    )


def remove_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source"
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from every ``text``.

    Adds ``n_lines`` (before removal) and ``n_removed_lines``; sets ``n_chars`` to the new length.
    Lines are split on line feeds and compared after trimming whitespace. Blank lines are always
    kept, and retained lines are unmodified and in their original order. An all-boilerplate text
    becomes empty; a null text stays null and has no lines. All null sites count as one site.
    Rows with null or duplicate ids are cleaned like any other, other columns pass through unless
    they share an output column's name, and empty input produces empty output.
    """
    boilerplate_flags = compute_line_frequencies(docs, min_sites, site).select(
        col("line_hash").alias("key"),
        "occurrences",
        (col("sites") >= min_sites).alias("value"),
    )
    matches = skew_aware_lookup(
        _explode_line_hashes(docs), boilerplate_flags, salt=col("document")
    ).filter("value")
    # Add a null-line sentinel row per document so the same aggregation can count duplicate rows.
    with_sentinels = matches.select(col("document").alias("key"), "line").unionByName(
        docs.select(document_key().alias("key")), allowMissingColumns=True
    )
    removals = (
        with_sentinels.groupBy("key")
        .agg(
            collect_set("line").alias("value"),
            count_if(col("line").isNull()).alias("occurrences"),
        )
        .filter((size("value") > 0) | (col("occurrences") >= _FREQUENT_LINE_THRESHOLD))
    )
    packed = pack_documents(docs, key=document_key())
    # Duplicate rows are identical in every column, so only the input partition id can salt them.
    packed = skew_aware_lookup(
        packed, removals, salt=spark_partition_id(), width=size("value") + 1
    )

    lines = split("doc.text", "\n")
    num_removed = coalesce(array_size("value"), lit(0))
    cleaned_text = evaluate_once(
        lines, lambda all_lines: _without(all_lines, col("value"))
    )
    packed = packed.withColumn(
        "text", when(num_removed > 0, cleaned_text).otherwise(col("doc.text"))
    )
    return unpack_documents(
        packed,
        text=col("text"),
        n_chars=length("text").cast("long"),
        n_lines=coalesce(array_size(lines), lit(0)).cast("long"),
        n_removed_lines=num_removed.cast("long"),
    )


def drop_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    min_article_words: int = MIN_ARTICLE_WORDS,
) -> DataFrame:
    """Apply :func:`remove_boilerplate` and drop the documents that lose all their words.

    A widely syndicated article looks like pure boilerplate and would be lost entirely. Emptied
    texts that had at least ``min_article_words`` words are therefore deduplicated instead: the row
    with the lowest id (nulls last, ties broken by lowest row hash) keeps its original text.
    Texts that had no words to begin with are kept. Only ``text`` and ``n_chars`` change.
    """
    text = col("text")
    packed = pack_documents(docs, doc_id=col("doc_id"), text=text, site=col(site))
    cleaned = remove_boilerplate(packed, min_sites, "site")
    is_emptied = (col("n_removed_lines") > 0) & ~text.rlike(WORD_PATTERN)
    emptied_docs = cleaned.filter(is_emptied).select(
        "doc", xxhash64("doc.text").alias("text_hash")
    )
    order_by = [col("doc.doc_id").asc_nulls_last(), xxhash64(col("doc").cast("string"))]
    deduplicated = top_k(emptied_docs, ["text_hash"], order_by, 1).select(
        "doc", "doc.text"
    )
    articles = deduplicated.filter(size(extract_words(text)) >= min_article_words)
    retained_docs = (
        cleaned.filter(~is_emptied).select("doc", "text").unionByName(articles)
    )
    return unpack_documents(retained_docs, text=text, n_chars=length(text).cast("long"))


def _explode_line_hashes(docs: DataFrame, *columns: Column) -> DataFrame:
    """Return one row per non-blank line: its ``document``, index (``line``) and hash (``key``)."""
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    hashes = transform(trimmed, lambda line: when(line != "", xxhash64(line)))
    hashed_docs = docs.select(
        document_key().alias("document"), hashes.alias("hashes"), *columns
    )
    lines = hashed_docs.select("*", posexplode_outer("hashes").alias("line", "key"))
    return lines.drop("hashes").filter(col("key").isNotNull())


def _without(lines: Column, drop_indices: Column) -> Column:
    keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
    return array_join(transform(keep_indices, lambda index: lines[index]), "\n")
