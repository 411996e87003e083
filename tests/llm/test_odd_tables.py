"""Test every operator and stage on empty input, edge-case rows and conflicting column names."""

import pytest

from corpus_pipeline import STAGES
from georollup.llm import bpe
from georollup.llm.boilerplate import remove_boilerplate
from georollup.llm.fingerprints import fingerprint_documents
from georollup.llm.grading import fit_grades, grade_documents
from georollup.llm.language import fit_languages, identify_languages
from georollup.llm.licenses import scan_licenses
from georollup.llm.mixing import plan_mix
from georollup.llm.quality_rules import apply_rules
from georollup.llm.simhash import near_duplicate_groups
from georollup.llm.toxicity import flag_toxic
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows


def make_ratings(docs):
    return docs.selectExpr(
        "doc_id", "pmod(doc_id, 2) AS toxic", "pmod(doc_id, 3) AS grade"
    )


OPERATORS = {
    "fingerprints": fingerprint_documents,
    "rules": lambda docs: apply_rules(docs).drop("rejected_by"),
    "bpe": lambda docs: bpe.decode(bpe.encode(docs)),
    "simhash": near_duplicate_groups,
    "mixing": plan_mix,
    "toxicity": lambda docs: flag_toxic(
        docs, make_ratings(docs).filter("doc_id >= 9100")
    ),
    "language": lambda docs: identify_languages(
        docs, fit_languages(docs, iterations=1)
    ),
    "boilerplate": lambda docs: remove_boilerplate(docs, min_sites=2),
    "licenses": scan_licenses,
    "grading": lambda docs: grade_documents(
        docs, fit_grades(docs, make_ratings(docs), steps=5), 1
    ),
}


def run_and_check_invariance(spark, transform):
    """Return the edge-case output rows after checking conflicting columns and empty input."""
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS).coalesce(2)
    baseline_df = transform(docs)
    conflicting_df = transform(with_conflicting_columns(docs))
    rows = baseline_df.collect()
    passthrough_cols = [
        name for name in conflicting_df.columns if name not in baseline_df.columns
    ]
    assert set(passthrough_cols) <= set(CONFLICTING_COLUMN_NAMES)
    quoted_cols = [
        f"`{name.replace('`', '``')}`"
        for name in [*baseline_df.columns, *passthrough_cols]
    ]
    assert_rows(
        conflicting_df.select(*quoted_cols),
        [(*row, *["own"] * len(passthrough_cols)) for row in rows],
    )

    empty_df = transform(create_documents_df(spark, []))
    assert empty_df.dtypes == baseline_df.dtypes and not empty_df.collect()
    return rows


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_input_row(spark, name):
    ids = [row.doc_id for row in run_and_check_invariance(spark, OPERATORS[name])]
    assert sorted(ids, key=str) == sorted(
        (row[0] for row in EDGE_CASE_DOCUMENTS), key=str
    )


@pytest.mark.parametrize("stage", dict(STAGES).values(), ids=dict(STAGES))
def test_stages_handle_edge_cases(spark, stage):
    assert run_and_check_invariance(spark, lambda docs: stage(spark, docs, "unused"))
