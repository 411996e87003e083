"""Quality rules applied as a cascade that short-circuits on a document's first failure.

Each rule's cost and rejection rate are profiled on a sample, and the rules with the most
rejections per unit cost run first. Rule order affects runtime and which failure is reported, never
which documents are kept. Uses only the DataFrame API and does not shuffle documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    java_method,
    lit,
    size,
    try_divide,
    when,
)

from georollup.llm import text_measures as measures
from georollup.llm.corpus import evaluate_once, text_or_empty, extract_words

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5


@dataclass(frozen=True)
class Rule:
    name: str
    #: Predicate over a non-null text and its words. A null result does not reject the document.
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with the statistics measured on the sample."""

    rule: Rule
    #: Mean evaluation time per document.
    nanoseconds: float
    #: Fraction of the sample that passes all earlier steps and fails this one.
    rejected_share: float


def _ratio_per_word(count: Column, words: Column) -> Column:
    return try_divide(count, size(words))


def _ratio_per_line(text: Column, count_fn: Callable[[Column], Column]) -> Column:
    non_blank_lines = measures.non_blank_lines(text)
    return evaluate_once(
        non_blank_lines, lambda lines: try_divide(count_fn(lines), size(lines))
    )


def _is_too_short(text: Column, words: Column) -> Column:
    return size(words) < MIN_WORDS


def _has_repeated_phrases(text: Column, words: Column) -> Column:
    return (
        _ratio_per_word(measures.count_repeated_ngram_words(words), words)
        > MAX_REPEATED_SHARE
    )


def _has_abnormal_word_length(text: Column, words: Column) -> Column:
    return evaluate_once(
        _ratio_per_word(measures.count_word_chars(words), words),
        lambda mean: ~mean.between(3, 10),
    )


def _has_high_symbol_ratio(text: Column, words: Column) -> Column:
    return (
        _ratio_per_word(measures.count_matches(text, measures.SYMBOL_PATTERN), words)
        > 0.1
    )


def _has_low_alpha_ratio(text: Column, words: Column) -> Column:
    return _ratio_per_word(measures.count_matching_items(words, r"\p{L}"), words) < 0.8


def _is_mostly_uppercase(text: Column, words: Column) -> Column:
    return 2 * measures.count_matches(text, r"\p{Lu}") > measures.count_word_chars(
        words
    )


def _has_high_duplicate_line_ratio(text: Column, words: Column) -> Column:
    return _ratio_per_line(text, measures.duplicates) > 0.3


def _has_high_bullet_line_ratio(text: Column, words: Column) -> Column:
    return (
        _ratio_per_line(
            text, lambda lines: measures.count_matching_items(lines, r"^[ \t]*[-*•]")
        )
        > 0.9
    )


def _has_high_ellipsis_line_ratio(text: Column, words: Column) -> Column:
    ellipsis_pattern = r"(\.\.\.|…)[ \t\r]*\z"
    return (
        _ratio_per_line(
            text, lambda lines: measures.count_matching_items(lines, ellipsis_pattern)
        )
        > 0.3
    )


#: Reject texts that are too short or too repetitive.
BASE_RULES = (
    Rule("too_short", _is_too_short),
    Rule("repeated_phrases", _has_repeated_phrases),
)
#: Reject texts that do not look like prose. Most thresholds follow Rae et al. (2021), appendix A.
PROSE_RULES = (
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("many_symbols", _has_high_symbol_ratio),
    Rule("few_letters", _has_low_alpha_ratio),
    Rule("shouting", _is_mostly_uppercase),
    Rule("duplicate_lines", _has_high_duplicate_line_ratio),
    Rule("bullet_lines", _has_high_bullet_line_ratio),
    Rule("unfinished_lines", _has_high_ellipsis_line_ratio),
)
DEFAULT_RULES = BASE_RULES + PROSE_RULES


def apply_rules(
    docs_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule in the cascade that a document fails.

    With the default rules, a null or empty text fails only ``too_short``, and there is no maximum
    length. Rules are ordered using a sample of about ``sample_rows`` documents, then applied to
    every document, including duplicates. Other columns pass through unless they collide with an
    output column, and empty input produces empty output.
    """
    return run_cascade(
        docs_df, [step.rule for step in plan_cascade(docs_df, rules, sample_rows)]
    )


def run_cascade(docs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Like :func:`apply_rules`, but in the given order. Evaluation stops at the first failure."""

    def find_first_failure(words: Column) -> Column:
        failures = [
            when(rule.rejects(text_or_empty(), words), rule.name) for rule in rules
        ]
        return coalesce(*failures, lit(None).cast("string"))

    evaluated_df = docs_df.withColumn(
        "rejected_by", evaluate_once(extract_words(text_or_empty()), find_first_failure)
    )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def plan_cascade(
    docs_df: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000
) -> list[CascadeStep]:
    """Profile the rules on a sample, timed on the executors, and order them by the results."""
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def trace_rules(words: Column) -> Column:
        """Return an array of timestamps interleaved with the rule results."""
        results = [rule.rejects(text_or_empty(), words).cast("long") for rule in rules]
        return array(
            nano_time, *[entry for result in results for entry in (result, nano_time)]
        )

    sample_df = docs_df.select("text").sample(
        min(1.0, sample_rows / max(docs_df.count(), 1)), seed=0
    )
    trace = col("trace")
    rule_indices = range(len(rules))
    failed_rules = array_compact(
        array(*[when(trace[2 * i + 1] == 1, i) for i in rule_indices])
    )
    stats = (
        sample_df.select(
            evaluate_once(extract_words(text_or_empty()), trace_rules).alias("trace")
        )
        .groupBy(failed_rules.alias("failed"))
        .agg(
            F.count("*").alias("rows"),
            array(
                *[F.sum(trace[2 * i + 2] - trace[2 * i]) for i in rule_indices]
            ).alias("times"),
        )
        .collect()
    )
    sample_size = max(sum(row.rows for row in stats), 1)
    costs_ns = [sum(row.times[i] for row in stats) / sample_size for i in rule_indices]
    return order_rules(
        rules, costs_ns, {frozenset(row.failed): row.rows for row in stats}
    )


def order_rules(
    rules: Sequence[Rule],
    costs_ns: Sequence[float],
    failure_counts: Mapping[frozenset[int], int],
) -> list[CascadeStep]:
    """Order rules greedily by the number of remaining documents rejected per unit cost.

    ``failure_counts`` maps each set of failed rule indices to its document count, so a rule gets no
    credit for documents already rejected. Ties are broken by lower cost, then by original order.
    """
    total = max(sum(failure_counts.values()), 1)
    remaining, steps = list(range(len(rules))), []
    while remaining:
        rejections = {
            i: sum(count for failed, count in failure_counts.items() if i in failed)
            for i in remaining
        }
        best = min(
            remaining, key=lambda i: (-rejections[i] / max(costs_ns[i], 1), costs_ns[i])
        )
        steps.append(CascadeStep(rules[best], costs_ns[best], rejections[best] / total))
        remaining.remove(best)
        failure_counts = {
            failed: count
            for failed, count in failure_counts.items()
            if best not in failed
        }
    return steps
