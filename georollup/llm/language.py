"""Language identification using unigram models over a fixed public subword vocabulary.

Each language is modelled as a distribution over subword pieces. A word's likelihood is summed over
all its segmentations (Kudo 2018), so each language can favour different ones. The probabilities
are fitted by expectation maximisation (EM), with one Spark job per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from georollup.llm.blocks import EncodedWords, map_texts, slice_by_size
from georollup.llm.corpus import with_struct_fields, extract_words
from georollup.llm.lattice import Lattice, PieceTrie
from georollup.llm.vocabulary import read_ranks
from georollup.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.5
#: Caps memory use, since every task holds the full piece-by-language probability matrix.
MAX_LANGUAGES = 500

_LETTERS = r"\p{L}\p{M}"
_PSEUDO_COUNT = 0.01
#: Size limits, in bytes times languages, for distinct words per lattice and text per block.
_LATTICE_CELLS = 1 << 20
_BLOCK_CELLS = 20 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    trie: PieceTrie
    #: Shape (pieces, languages).
    probabilities: np.ndarray
    #: Fraction of labelled documents in each language.
    priors: np.ndarray


def fit_languages(
    labelled_df: DataFrame,
    ranks_path: str | None = None,
    documents_per_language: int = 4000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a unigram model per language on the rows with non-null ``lang`` and ``text``.

    Languages with more than ``documents_per_language`` rows are downsampled by hash to about that
    many. The full sampled texts are aggregated into word counts, which stay on the cluster.
    """
    labelled_df = labelled_df.select("doc_id", "lang", "text").dropna(
        subset=["lang", "text"]
    )
    lang_counts = sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [name for name, _ in lang_counts]
    counts = [count for _, count in lang_counts]
    trie = PieceTrie(sorted(piece for piece in read_ranks(ranks_path) if piece))
    probabilities = np.full((len(trie.lengths), len(languages)), 1 / len(trie.lengths))
    if languages:
        lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        sample_bucket = pmod(xxhash64("doc_id", "text"), lit(counts)[lang_index])
        words = extract_words(lower(make_valid_utf8("text")), f"[{_LETTERS}]+")
        word_counts = materialize(
            labelled_df.filter(sample_bucket < documents_per_language)
            .select(lang_index.alias("language"), "text")
            .select("language", explode(words).alias("word"))
            .groupBy("language", "word")
            .count()
        )
        for _ in range(iterations):
            smoothed_counts = (
                _expected_counts(word_counts, trie, probabilities) + _PSEUDO_COUNT
            )
            probabilities = smoothed_counts / smoothed_counts.sum(axis=0)
    return LanguageModel(
        tuple(languages), trie, probabilities, np.divide(counts, sum(counts))
    )


def _expected_counts(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    weights = trie.weights(probabilities)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(weights)
        for batch in batches:
            for lang_index in pc.unique(batch["language"]).to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], lang_index))
                words = lang_batch["word"]
                occurrences = lang_batch["count"].to_numpy()
                for chunk in slice_by_size(
                    pc.binary_length(words).to_numpy(), _LATTICE_CELLS
                ):
                    lattice = Lattice(trie, words[chunk])
                    counts[:, lang_index] += lattice.expected_counts(
                        weights[:, lang_index], occurrences[chunk]
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "expected": counts.ravel()[flat_indices]}
        )

    partial_df = word_counts.mapInArrow(
        compute_partial_counts, "cell long, expected double"
    )
    totals = (
        partial_df.groupBy("cell").agg(F.sum("expected").alias("expected")).toArrow()
    )
    counts = np.zeros(weights.size)
    counts[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
    # Round for reproducibility: floating-point sums depend on summation order.
    return counts.reshape(weights.shape).round(4)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the most likely language as ``lang_pred``, its probability as ``score``, and ``kept``.

    Only the lowercased letters of the text are used. Ties go to the language that sorts first.
    A uniform background model is scored alongside the languages, so text in an unseen language
    scores near 0. ``kept`` is true if the score is at least ``min_score``.

    Text that is null or has no letters gets ``und`` with score 0 and is not kept. A model with no
    languages also returns ``und`` and 0, but keeps any text that contains letters.
    """
    trie = model.trie
    num_languages = len(model.languages)
    labels = np.array([*model.languages, UNDETERMINED], object)
    uniform = np.full((len(trie.lengths), 1), 1 / len(trie.lengths))
    weights = trie.weights(np.hstack([model.probabilities, uniform]))
    log_priors = np.log([*model.priors, model.priors.min(initial=1.0)])

    def predict_batch(texts: pa.Array) -> pa.Array:
        log_joint = _compute_log_likelihoods(texts, trie, weights) + log_priors
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        best = np.where(
            has_letters,
            log_joint[:, : max(num_languages, 1)].argmax(axis=1),
            num_languages,
        )
        scores = (
            (best < num_languages)
            * odds[np.arange(len(texts)), best]
            / odds.sum(axis=1)
        )
        keep_mask = has_letters & ((scores >= min_score) | (num_languages == 0))
        columns = [
            pa.array(labels[best], pa.string()),
            pa.array(scores),
            pa.array(keep_mask),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "kept"])

    return_type = "struct<lang_pred: string, score: double, kept: boolean>"
    return with_struct_fields(
        docs,
        map_texts(
            predict_batch, return_type, _BLOCK_CELLS // max(num_languages + 1, 5)
        ),
    )


def _compute_log_likelihoods(
    texts: pa.Array, trie: PieceTrie, weights: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods with shape (texts, models)."""
    words = EncodedWords.lower_case(texts, _LETTERS)
    num_models = weights.shape[1]
    word_log_probs = np.zeros((num_models, len(words.distinct)))
    for chunk in slice_by_size(
        pc.binary_length(words.distinct).to_numpy(), _LATTICE_CELLS // num_models
    ):
        word_log_probs[:, chunk] = (
            Lattice(trie, words.distinct[chunk]).log_likelihoods(weights).T
        )
    text_ids = words.owners()
    return np.column_stack(
        [np.bincount(text_ids, row[words.codes], len(texts)) for row in word_log_probs]
    )
