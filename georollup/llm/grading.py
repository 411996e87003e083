"""Ordinal quality classifier using cumulative-link regression (McCullagh 1980).

A linear model over hashed text features gives each text a latent score, and ordered thresholds
map the score to grades: P(grade > k-th grade) = sigmoid(score - threshold k). The model is fitted
on a bounded sample, and inference takes a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from georollup.llm.blocks import EncodedWords, hash_strings, map_texts, iter_text_blocks
from georollup.llm.corpus import with_struct_fields
from georollup.llm.training import (
    NesterovOptimizer,
    SampleLimits,
    collect_labelled_sample,
    sigmoid,
)

#: Regex replacements that reduce a word to its shape, e.g. "Hello," becomes "Aa,".
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
)


@dataclass(frozen=True)
class SparseFeatures:
    """Sparse COO feature matrix with ``texts`` rows and one column per hash bucket."""

    texts: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights.take(self.columns), self.texts
        )

    def transposed_times(self, vector: np.ndarray, num_buckets: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector.take(self.rows), num_buckets
        )


@dataclass(frozen=True)
class OrdinalModel:
    #: Grades seen in training, in ascending order.
    grades: np.ndarray
    #: Cut points between adjacent grades, in ascending order.
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with shape (texts, grades)."""
        scores = extract_hashed_features(texts, len(self.weights)).times(self.weights)
        tail_probs = sigmoid(
            scores[:, None] - np.array([-np.inf, *self.thresholds, np.inf])
        )
        return tail_probs[:, :-1] - tail_probs[:, 1:]


def extract_hashed_features(texts: pa.Array, num_buckets: int) -> SparseFeatures:
    """Hash each word's normalised form, shape and distance from its previous occurrence.

    Feature values are sqrt(count / words in the text), so texts of any length are comparable.
    """
    words = EncodedWords.between_spaces(texts)
    normalised_words = pc.utf8_lower(pc.utf8_trim(words.distinct, ".,;:!?\"'()"))
    shapes = words.distinct
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    distance_bins = pa.array([str(bits) for bits in range(64)])
    text_ids = words.owners()
    bucket_ids = [
        hash_strings(normalised_words, 0, num_buckets)[words.codes],
        hash_strings(shapes, 1, num_buckets)[words.codes],
        hash_strings(distance_bins, 2, num_buckets)[
            np.frexp(_compute_repeat_distances(words.codes, text_ids))[1]
        ],
    ]
    flat_indices, counts = np.unique(
        text_ids * num_buckets + np.array(bucket_ids), return_counts=True
    )
    rows, columns = np.divmod(flat_indices, num_buckets)
    return SparseFeatures(
        len(texts), rows, columns, np.sqrt(counts / words.counts()[rows])
    )


def _compute_repeat_distances(codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in its text, or 0 if none."""
    order = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    previous, current = order[:-1], order[1:]
    is_repeat = (codes[previous] == codes[current]) & (
        text_ids[previous] == text_ids[current]
    )
    distances = np.zeros(len(codes))
    distances[current] = (current - previous) * is_repeat
    return distances


def fit_grades(
    docs: DataFrame,
    ratings: DataFrame,
    limits: SampleLimits = SampleLimits(),
    num_buckets: int = 1 << 18,
    l2_penalty: float = 0.03,
    steps: int = 300,
) -> OrdinalModel:
    """Fit a model to the integer ``grade`` in ``ratings`` on a sample capped by ``limits``.

    Null grades and ids are ignored, and an id with several ratings uses its lowest grade. Training
    minimises the summed log loss plus ``l2_penalty`` times half the squared weights. With only one
    distinct grade the model always predicts it; with none it predicts 0.
    """
    ratings_df = ratings.select("doc_id", col("grade").cast("long")).dropna()
    labels_df = ratings_df.groupBy("doc_id").agg(F.min("grade").alias("label"))
    return fit_ordinal(
        *collect_labelled_sample(docs, labels_df, limits),
        num_buckets,
        l2_penalty,
        steps,
    )


def fit_ordinal(
    texts: pa.Array,
    ratings: np.ndarray,
    num_buckets: int,
    l2_penalty: float,
    steps: int,
) -> OrdinalModel:
    grades, levels, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    weights = np.zeros(num_buckets)
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1), np.empty(0), weights
        )
    blocks = [
        extract_hashed_features(block, num_buckets) for block in iter_text_blocks(texts)
    ]
    block_ends = np.cumsum([block.texts for block in blocks])

    # Parameterise by the first threshold and the log gaps to keep the thresholds ordered.
    cumulative_counts = np.cumsum(counts)[:-1]
    initial_thresholds = np.log(cumulative_counts / (len(texts) - cumulative_counts))
    first_threshold = initial_thresholds[:1]
    log_gaps = np.log(np.diff(initial_thresholds))

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)]))

    optimizer = NesterovOptimizer([weights, first_threshold, log_gaps], inertia=0.98)
    for _ in range(steps):
        scores = np.concatenate([block.times(weights) for block in blocks])
        score_grad, threshold_grad = loss_gradients(
            scores, compute_thresholds(), levels
        )
        weight_grad = l2_penalty * weights
        for block, block_grad in zip(blocks, np.split(score_grad, block_ends[:-1])):
            weight_grad += block.transposed_times(block_grad, num_buckets)
        grad_suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        # Damp log-space updates for wide gaps to avoid overshooting.
        gap_grad = grad_suffix_sums[1:] * np.exp(-np.abs(log_gaps))
        optimizer.step(
            [weight_grad, grad_suffix_sums[:1], gap_grad], rate=0.7 / len(texts)
        )
    return OrdinalModel(grades, compute_thresholds(), weights)


def loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the summed log loss with respect to the scores and thresholds."""
    bounds = np.array([-np.inf, *thresholds, np.inf])
    lower, upper = bounds[levels], bounds[levels + 1]
    gap_term = 1 / np.expm1(upper - lower)
    lower_grad = sigmoid(lower - scores) + gap_term
    upper_grad = -sigmoid(scores - upper) - gap_term
    bound_grad = np.bincount(levels, lower_grad, len(bounds))
    bound_grad += np.bincount(levels + 1, upper_grad, len(bounds))
    return -(lower_grad + upper_grad), bound_grad[1:-1]


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of grade >= ``min_grade``) and ``kept``.

    ``kept`` is true if that probability is at least ``min_probability``. Only the text is scored.
    Null or blank text gets the lowest grade with probability 1. The row count is preserved, even
    for empty input, and other columns pass through unless an output column has the same name.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.grade_probabilities(texts)
        is_blank = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() == 0
        probs[is_blank] = model.grades == model.grades[0]
        expected_grades = (probs * model.grades).sum(axis=1)
        tail_probs = np.clip(probs[:, model.grades >= min_grade].sum(axis=1), 0.0, 1.0)
        columns = [
            pa.array(expected_grades),
            pa.array(tail_probs),
            pa.array(tail_probs >= min_probability),
        ]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability", "kept"]
        )

    return_type = (
        "struct<expected_grade: double, tail_probability: double, kept: boolean>"
    )
    return with_struct_fields(docs, map_texts(predict_batch, return_type))
