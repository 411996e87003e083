import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from georollup.llm.language import fit_languages, identify_languages
from georollup.llm.lattice import MIN_PROBABILITY, Lattice, PieceTrie
from georollup.llm.reports import language_predictions
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    documents_from_texts,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abab", b"bbb"]
WORDS = ["a", "abab", "bbbb", "babababa"]
#: Syllables for two synthetic languages.
SYLLABLES = {"xa": "ka lo mi nu pe ra", "xb": "sch ung ei tz ver ö"}


def segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word_bytes[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=2).T
    trie = PieceTrie(PIECES)
    word_counts = np.array([3, 1, 2, 5])
    likelihoods = []
    piece_counts = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts):
        paths = list(segmentations(f" {word}".encode()))
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        likelihoods.append(path_probs.sum(axis=0))
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            np.add.at(piece_counts, path, count * posterior)
    lattice = Lattice(trie, pa.array(WORDS))
    weights = trie.weights(probabilities)
    assert lattice.log_likelihoods(weights) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(weights[:, 0], word_counts) == pytest.approx(
        piece_counts
    )


def test_scores_every_byte_of_long_word_without_overflow():
    trie = PieceTrie([b" ", b"a"])
    weights = trie.weights(np.array([[0.0, 1.0], [0.0, 1.0]]))
    log_likelihoods = Lattice(trie, pa.array(["a" * 9_999])).log_likelihoods(weights)
    assert log_likelihoods[0] == pytest.approx(
        [10_000 * math.log(MIN_PROBABILITY), 0], abs=1e-6
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    true_langs = {row["doc_id"]: row["lang"] for row in read_parquet_rows(corpus_dir)}
    rows = language_predictions(spark, str(corpus_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )
    assert len(rows) == len(true_langs) and all(
        0.5 <= row.score <= 1 and row.kept for row in rows
    )


def test_classifies_on_full_text_and_rejects_unrecognized_text(spark):
    rows = [
        (i, generate_text(i, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(40)
    ]
    model = fit_languages(create_documents_df(spark, rows), documents_per_language=20)
    xa_text, xb_text = (
        generate_text(99, 30, syllables) for syllables in SYLLABLES.values()
    )
    mostly_xb_text = f"{xa_text} " * 200 + f"{xb_text} " * 900
    texts = [xa_text.upper(), xb_text, mostly_xb_text, None, "", "12 + 3 \u0301"]
    result = identify_languages(
        documents_from_texts(spark, [*texts, "совсем другой язык " * 3]), model
    )
    assert collect_by_doc_id(result, "lang_pred")[:-1] == [
        "xa",
        "xb",
        "xb",
        "und",
        "und",
        "und",
    ]
    assert collect_by_doc_id(result, "lang_pred")[-1] in SYLLABLES
    assert collect_by_doc_id(result, "kept") == [True] * 3 + [False] * 4
    assert collect_by_doc_id(result, "score") == pytest.approx(
        [1] * 3 + [0] * 4, abs=1e-6
    )


def test_ties_break_alphabetically_and_empty_model_keeps_texts_with_words(spark):
    tied_docs = create_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")]
    )
    assert collect_by_doc_id(
        identify_languages(tied_docs, fit_languages(tied_docs)), "lang_pred"
    ) == ["aa", "aa"]
    unlabelled_docs = documents_from_texts(spark, ["words", "123"])
    result = identify_languages(unlabelled_docs, fit_languages(unlabelled_docs))
    expected = [(0, "und", 0.0, True), (1, "und", 0.0, False)]
    assert_rows(result.select("doc_id", "lang_pred", "score", "kept"), expected)
