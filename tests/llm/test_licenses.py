import random
import re

import pytest

from georollup.llm.license_texts import PHRASES, TEMPLATES
from georollup.llm.licenses import SENTENCE_END_PATTERN, find_notices, scan_licenses
from georollup.llm.reports import license_labels
from tests.llm.corpora import collect_by_doc_id, documents_from_texts, read_parquet_rows
from tests.support import assert_rows


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_matches(text, templates, threshold):
    """Find matches by brute force, comparing every sentence with every template."""
    tokenized_templates = [
        (label, set(tokenize(template))) for label, template in templates
    ]
    sentences = [
        set(tokenize(part))
        for part in re.split(SENTENCE_END_PATTERN, text or "", flags=re.ASCII)
    ]
    return [
        (
            sentence_idx,
            template_idx,
            label,
            len(template_tokens & sentence_tokens) / len(template_tokens),
        )
        for sentence_idx, sentence_tokens in enumerate(sentences)
        for template_idx, (label, template_tokens) in enumerate(tokenized_templates)
        if len(template_tokens & sentence_tokens) / len(template_tokens) >= threshold
    ]


def reference_scan(doc_id, text):
    tokens = tokenize(text)
    matches = reference_matches(text, TEMPLATES, 0.9)
    phrase_hits = [
        (start, label)
        for label, phrase in [
            (label, tokenize(phrase_text)) for label, phrase_text in PHRASES
        ]
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in phrase_hits]
    phrase_labels = {label for _, label in phrase_hits}
    labels = [
        ",".join(sorted(label_set))
        for label_set in (
            phrase_labels,
            phrase_labels | {match[2] for match in matches},
        )
    ]
    score = 1.0 if phrase_hits else max((match[3] for match in matches), default=0.0)
    start_bounds = min(starts, default=None), max(starts, default=None)
    return (
        doc_id,
        len(tokens),
        len(phrase_hits),
        *start_bounds,
        *labels,
        score,
        len(matches),
    )


def test_report_matches_reference_scan(spark, corpus):
    expected = [
        reference_scan(row["doc_id"], row["text"]) for row in read_parquet_rows(corpus)
    ]
    assert_rows(license_labels(spark, corpus), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(25)]

    def generate_sentence(max_words):
        return " ".join(
            rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(1, max_words))
        )

    templates = [(f"label{i}", generate_sentence(14)) for i in range(15)]
    texts = [". ".join(generate_sentence(30) for _ in range(4)) for _ in range(60)]
    matches = [reference_matches(text, templates, threshold) for text in texts]
    expected = [
        (doc_id, *match)
        for doc_id, doc_matches in enumerate(matches)
        for match in doc_matches
    ]
    assert expected
    assert_rows(
        find_notices(documents_from_texts(spark, texts), templates, threshold), expected
    )


def test_detects_wrapped_or_reworded_notices(spark):
    # Synthetic documents based on standard license notices.
    labels_by_text = {
        "/* Licensed under the Apache\n * License, Version 2.0 */": "apache-2.0",
        "Permission is granted, free of charge, to any person obtaining a copy of this software\n"
        "and its associated documentation files.": "mit",
        "Licensed under CC BY-NC 4.0. All rights reserved.": "cc-by,cc-by-nc,reserved",
        "She studied at MIT. Her license lay under the seat.": "",
    }
    docs = documents_from_texts(spark, labels_by_text)
    assert collect_by_doc_id(scan_licenses(docs), "labels") == list(
        labels_by_text.values()
    )
    assert collect_by_doc_id(scan_licenses(docs, templates=[]), "labels") == [
        "",
        "",
        "cc-by,reserved",
        "",
    ]


def test_multi_sentence_template_matches_paragraph(spark):
    license_text = "You may copy this. You may not sell it."
    docs = documents_from_texts(spark, [f"A heading\n\n{license_text} Thank you."])
    assert find_notices(docs, [("own", license_text)]).isEmpty()
    assert_rows(
        find_notices(docs, [("own", license_text)], block_end="\n\n"),
        [(0, 1, 0, "own", 1.0)],
    )
