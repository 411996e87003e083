import re

import pytest
from pyspark.sql.functions import assert_true, col, size

from georollup.llm import text_measures
from georollup.llm.corpus import extract_words
from georollup.llm.quality_rules import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    apply_rules,
    order_rules,
    plan_cascade,
    run_cascade,
)
from georollup.llm.reports import quality_verdicts
from georollup.llm.reports_sql import TEXT_COUNTS_AND_VERDICTS
from tests.llm.corpora import (
    assert_matches_sql,
    collect_by_doc_id,
    documents_from_texts,
    physical_plan,
    generate_text,
)

CLEAN_TEXT = generate_text(0, 100)
LINES = [generate_text(seed, 20) for seed in range(10)]
#: Synthetic low-quality texts, keyed by the rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "odd_word_length": CLEAN_TEXT.replace(" ", "longending "),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letters": CLEAN_TEXT + "".join(f" {number}" for number in range(1000, 1040)),
    "shouting": CLEAN_TEXT.upper(),
    "duplicate_lines": "\nRead more\n".join(LINES),
    "bullet_lines": "\n".join(f"• {line}" for line in LINES),
    "unfinished_lines": "...\n".join(LINES),
}


def test_report_matches_sql(spark, corpus):
    result = quality_verdicts(spark, corpus)
    assert not re.search("Exchange|Python|Arrow", physical_plan(result))
    assert_matches_sql(result, corpus, TEXT_COUNTS_AND_VERDICTS)


def test_counts_words_in_repeated_ngrams(spark):
    expected = {
        "a a a": 0,
        "a a a a": 4,
        "a b c x a b c": 6,
        "a b a b a y": 5,
        "ab c d a bc d": 0,
    }
    repeated_count = text_measures.count_repeated_ngram_words(
        extract_words(col("text"))
    )
    assert collect_by_doc_id(
        documents_from_texts(spark, expected).withColumn("n", repeated_count), "n"
    ) == list(expected.values())


@pytest.mark.parametrize(
    "rules", [DEFAULT_RULES, DEFAULT_RULES[::-1]], ids=["forward", "backward"]
)
def test_each_rule_rejects_its_low_quality_text_regardless_of_order(spark, rules):
    result = run_cascade(
        documents_from_texts(
            spark, [CLEAN_TEXT, generate_text(0, 50), None, *LOW_QUALITY_TEXTS.values()]
        ),
        rules,
    )
    assert collect_by_doc_id(result, "rejected_by") == [
        None,
        None,
        "too_short",
        *LOW_QUALITY_TEXTS,
    ]


def test_cascade_short_circuits_on_first_failure(spark):
    raising_rule = Rule(
        "alarm", lambda text, words: assert_true(size(words) >= 50).isNotNull()
    )
    docs = documents_from_texts(spark, ["too short", CLEAN_TEXT]).repartition(1)
    assert collect_by_doc_id(
        run_cascade(docs, [BASE_RULES[0], raising_rule]), "kept"
    ) == [False, True]


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("slow", "fast", "shadowed", "idle")]
    failure_counts = {frozenset({0}): 50, frozenset({1, 2}): 10, frozenset(): 40}
    steps = order_rules(rules, [1000, 10, 20, 15], failure_counts)
    assert [(step.rule.name, step.rejected_share) for step in steps] == [
        ("fast", 0.1),
        ("slow", 0.5),
        ("idle", 0),
        ("shadowed", 0),
    ]


def test_estimates_cost_and_selectivity_from_sample(spark):
    texts = [generate_text(seed, 300) for seed in range(100)] + [
        "short",
        LOW_QUALITY_TEXTS["repeated_phrases"],
    ] * 50
    cheap, expensive = plan_cascade(
        documents_from_texts(spark, texts).repartition(1), BASE_RULES[::-1]
    )
    assert (
        cheap.rule,
        expensive.rule,
    ) == BASE_RULES and cheap.nanoseconds < expensive.nanoseconds
    assert cheap.rejected_share == expensive.rejected_share == 0.25


def test_applies_rules_to_unsampled_documents(spark):
    docs = documents_from_texts(spark, [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    assert collect_by_doc_id(apply_rules(docs, sample_rows=0), "kept") == [True] + [
        False
    ] * len(LOW_QUALITY_TEXTS)
    assert all(collect_by_doc_id(apply_rules(docs, rules=[]), "kept"))
