"""Shared training utilities for the text classifiers: bounded sampling and gradient descent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)

from georollup.llm.corpus import text_or_empty
from georollup.operators.ordering import top_k
from georollup.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on the training sample, regardless of corpus size.

    Texts are never truncated, so any text larger than a tenth of ``text_bytes`` is excluded.
    """

    rows: int = 6000
    text_bytes: int = 32 << 20


def collect_labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of texts and their labels to the driver in a deterministic order.

    ``labels_df`` must have one ``label`` per ``doc_id``. The ids with the smallest hashes are
    selected before any text is read, and the byte limit is applied before any text is collected.
    The sample is deduplicated by id and by text.
    """
    order_by = [xxhash64("doc_id"), col("doc_id")]
    matched_labels_df = labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(*order_by).limit(limits.rows)
    texts_df = (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .withColumn("text", make_valid_utf8(text_or_empty()))
    )
    candidates_df = materialize(
        top_k(texts_df, ["doc_id"], [xxhash64("text")], 1)
        .withColumn("size", octet_length("text"))
        .filter(col("size") <= limits.text_bytes // 10)
    )
    sample_window = Window.orderBy(*order_by)
    ranked_df = candidates_df.select(
        "doc_id",
        row_number().over(sample_window).alias("turn"),
        (F.sum("size").over(sample_window) <= limits.text_bytes).alias("fits"),
    )
    within_limit_df = candidates_df.join(broadcast(ranked_df.filter("fits")), "doc_id")
    sample = within_limit_df.select("turn", "text", "label").toArrow().sort_by("turn")
    encoded = sample["text"].combine_chunks().dictionary_encode()
    first_indices = np.unique(encoded.indices.to_numpy(), return_index=True)[1]
    return encoded.dictionary, sample["label"].to_numpy()[first_indices]


class NesterovOptimizer:
    """Gradient descent with Nesterov momentum. Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], inertia: float):
        self._parameters = parameters
        self._inertia = inertia
        self._velocities = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        for parameter, velocity, gradient in zip(
            self._parameters, self._velocities, gradients
        ):
            velocity *= self._inertia
            velocity += gradient
            parameter -= rate * (gradient + self._inertia * velocity)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))
