"""Score documents for toxicity and flag them using per-language thresholds.

The model is trained on a bounded sample. Scoring is a single pass with no shuffle, and thresholds
are calibrated on the scores of all labelled documents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from georollup.llm.blocks import map_texts
from georollup.llm.convnet import ConvNet, ConvNetConfig, fit_convnet
from georollup.llm.lookup import skew_aware_lookup
from georollup.llm.training import SampleLimits, collect_labelled_sample
from georollup.scratch import materialize

DEFAULT_THRESHOLD = 0.3

#: Number of score bins. Thresholds are multiples of the bin width.
_THRESHOLD_STEPS = 100


def flag_toxic(
    docs_df: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: ConvNetConfig = ConvNetConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and ``flagged``.

    Runs :func:`fit_toxicity`, :func:`score_toxicity` and :func:`calibrate_thresholds` in order.
    Scores at or above the threshold are flagged. Each input row yields one output row, regardless
    of its id or text length. Other columns are ignored, and empty input produces empty output.
    """
    model = fit_toxicity(docs_df, labels_df, limits, config)
    scored_df = materialize(
        score_toxicity(docs_df, model).select("doc_id", "lang", "score")
    )
    thresholds_df = calibrate_thresholds(scored_df, labels_df).select(
        struct("lang").alias("key"),
        col("threshold").alias("value"),
        col("documents").alias("occurrences"),
    )
    joined_df = skew_aware_lookup(
        scored_df.withColumn("key", struct("lang")),
        thresholds_df,
        struct("doc_id", "score"),
    )
    flagged = (col("score") >= col("value")).alias("flagged")
    return joined_df.select(
        "doc_id", "lang", "score", col("value").alias("threshold"), flagged
    )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: ConvNetConfig = ConvNetConfig(),
) -> ConvNet:
    """Train a classifier for the ``toxic`` label (0 or 1) on a sample bounded by ``limits``.

    Labels are joined to texts by id. Null labels and ids are ignored, and an id with conflicting
    labels is treated as toxic. With no toxic examples, every text scores near 0.
    """
    return fit_convnet(
        *collect_labelled_sample(docs_df, _deduplicate_labels(labels_df), limits),
        config,
    )


def score_toxicity(docs_df: DataFrame, model: ConvNet) -> DataFrame:
    """Add a ``score`` in [0, 1] based only on the text. Null text is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(model.embedding_rows(texts)), pa.float64())

    return docs_df.withColumn("score", map_texts(score_batch, "double"))


def calibrate_thresholds(
    scored_df: DataFrame,
    labels_df: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    min_examples: int = 10,
) -> DataFrame:
    """Return the ``documents`` count and best-F1 ``threshold`` per ``lang``, including null.

    Ties go to the threshold closest to ``default``. A language with fewer than ``min_examples``
    labelled documents in either class falls back to the default.
    """
    score_bin = col("level")
    n_toxic = col("toxic")
    n_clean = col("clean")
    bin_expr = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("level")
    histogram_df = materialize(
        scored_df.groupBy("doc_id", "lang", bin_expr)
        .count()
        .join(_deduplicate_labels(labels_df), "doc_id", "left")
        .groupBy("lang", "level")
        .agg(
            F.sum("count").alias("documents"),
            count_if(col("label") == 1).alias("toxic"),
            count_if(col("label") == 0).alias("clean"),
        )
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(score_bin.desc())
    true_positives = F.sum(n_toxic).over(desc_window)
    predicted_positives = F.sum(n_toxic + n_clean).over(desc_window)
    # All thresholds from just above the next lower non-empty bin up to this bin flag the same rows.
    min_threshold = (
        lead(score_bin, default=-1).over(desc_window) + 1
    ) / _THRESHOLD_STEPS
    candidates_df = histogram_df.withColumns(
        {
            "f1": try_divide(
                2 * true_positives,
                predicted_positives + F.sum(n_toxic).over(lang_window),
            ),
            "threshold": greatest(
                min_threshold, least(score_bin / _THRESHOLD_STEPS, lit(default))
            ),
        }
    )
    ranking_key = struct("f1", -F.abs(col("threshold") - default), "threshold")
    has_enough_examples = least(F.sum(n_toxic), F.sum(n_clean)) >= min_examples
    return candidates_df.groupBy("lang").agg(
        F.sum("documents").alias("documents"),
        when(has_enough_examples, max_by("threshold", ranking_key))
        .otherwise(default)
        .alias("threshold"),
    )


def _deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    non_null_df = labels_df.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    return non_null_df.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
