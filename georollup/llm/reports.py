"""Report jobs, one per operator. Each reads a corpus directory and returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, struct, when

from georollup.llm import bpe, text_measures
from georollup.llm.boilerplate import remove_boilerplate
from georollup.llm.corpus import (
    in_fold,
    evaluate_once,
    read_documents,
    read_labels,
    to_hex,
    text_or_empty,
    extract_words,
)
from georollup.llm.fingerprints import fingerprint_documents
from georollup.llm.grading import fit_grades, grade_documents
from georollup.llm.language import fit_languages, identify_languages
from georollup.llm.licenses import scan_licenses
from georollup.llm.mixing import plan_mix, word_count
from georollup.llm.quality_rules import (
    MAX_REPEATED_SHARE,
    MIN_WORDS,
    PROSE_RULES,
    apply_rules,
)
from georollup.llm.simhash import near_duplicate_groups
from georollup.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic
from georollup.scratch import materialize

#: Grades derived from the ``quality`` and ``toxic`` labels.
JUNK, TOXIC_PROSE, CLEAN_PROSE = range(3)


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's I-Match fingerprint, using a lexicon built from the whole corpus."""
    return fingerprint_documents(read_documents(spark, source))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each text's counts, whether it fails a base rule, and whether it passes all rules.

    The counts are reported for every text and are enough to evaluate the base rules, so the
    cascade only runs the prose rules.
    """
    text = text_or_empty()

    def compute_counts(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            text_measures.count_word_chars(words).alias("word_chars"),
            text_measures.count_matches(text, text_measures.SYMBOL_PATTERN).alias(
                "n_symbols"
            ),
            text_measures.duplicates(text_measures.non_blank_lines(text)).alias(
                "n_dup_lines"
            ),
            text_measures.count_repeated_ngram_words(words).alias("n_repeat_words"),
        )

    evaluated_df = apply_rules(read_documents(spark, source), PROSE_RULES)
    counts_df = evaluated_df.select(
        "doc_id",
        "kept",
        evaluate_once(extract_words(text), compute_counts).alias("counts"),
    )
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        n_repeat_words > MAX_REPEATED_SHARE * n_words
    )
    passes_all_rules = (~base_failed & col("kept")).alias("kept")
    return counts_df.select(
        "doc_id", "counts.*", base_failed.alias("base_failed"), passes_all_rules
    )


def token_digests(
    spark: SparkSession, source: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded bytes."""
    decoded_df = bpe.encode_and_decode(
        read_documents(spark, source), bpe.Tokenizer(ranks_path)
    )
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return decoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, source))
    return groups_df.withColumn("fingerprint", to_hex(col("fingerprint"), 16))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the default mix, where ``taken`` is a document's word count across all its copies."""
    sizes_df = read_documents(spark, source).select(
        "doc_id", "source", word_count().alias("size")
    )
    plan_df = plan_mix(materialize(sizes_df), size=col("size"))
    sampled_size = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score toxicity, with the labels of a quarter of the ids ``held_out`` from training.

    ``predicted`` uses a global threshold, and ``flagged`` uses the per-language threshold.
    """
    held_out = in_fold(2, folds=4)
    scored_df = flag_toxic(
        read_documents(spark, source), read_labels(spark, source).filter(~held_out)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def language_predictions(
    spark: SparkSession, source: str, ranks_path: str | None = None
) -> DataFrame:
    """Predict languages, with a third of the documents ``held_out`` from training."""
    docs_df = read_documents(spark, source)
    held_out = in_fold(1, folds=3)
    predictions_df = identify_languages(
        docs_df, fit_languages(docs_df.filter(~held_out), ranks_path)
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "kept"
    )


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines shared by many sources from each text and report how many were removed."""
    cleaned_df = remove_boilerplate(
        read_documents(spark, source).select("doc_id", "text", "source")
    )
    return cleaned_df.select("doc_id", "text", "n_chars", "n_lines", "n_removed_lines")


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licenses in each document using the default phrases and templates."""
    return scan_licenses(read_documents(spark, source))


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Return expected grades on an ordinal scale: junk (0), toxic prose (1), clean prose (2).

    A document is kept if it is more likely prose than junk. The labels of a fifth of the ids are
    ``held_out`` from training.
    """
    docs_df = read_documents(spark, source)
    held_out = in_fold(0, folds=5)
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 1), TOXIC_PROSE)
        .when((quality == 1) & (toxic == 0), CLEAN_PROSE)
    )
    train_labels_df = (
        read_labels(spark, source)
        .filter(~held_out)
        .select("doc_id", grade.alias("grade"))
    )
    graded_df = grade_documents(
        docs_df, fit_grades(docs_df, train_labels_df), min_grade=TOXIC_PROSE
    )
    return graded_df.select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "kept",
        held_out.alias("held_out"),
    )
