"""Mix sources to target weights by upsampling and downsampling their documents.

Aggregation produces only one row per source. Documents look up their source's sampling rate and
are sampled by hash, so the result is deterministic across reruns and partitionings.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from georollup.llm.corpus import (
    pack_documents,
    unpack_documents,
    text_or_empty,
    extract_words,
)
from georollup.llm.lookup import skew_aware_lookup
from georollup.operators.ordering import with_running_totals
from georollup.scratch import materialize

#: Weights keyed by source name, or a sequence assigned round-robin to the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3.0


def word_count() -> Column:
    return F.size(extract_words(text_or_empty())).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    *,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
    attempts: int = 32,
) -> DataFrame:
    """Add ``size``, the ``source_size`` and ``target`` of the source, and the ``copies`` to emit.

    ``size`` defaults to the word count but can be another measure, such as a token count; null is
    treated as 0. The budget, ``budget_share`` of the total size, is allocated to sources by weight.
    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed
    to sources still below their cap.

    The sampling rate is target / source size. Its integer part is the base copy count, and its
    fractional part is the probability of one extra copy. Rows with the same id, source and size
    get the same random value. Sampling variance can leave a small source far from its target, so
    each source uses the best of ``attempts`` seeds. With one attempt, a document's random value is
    independent of all other documents.

    A null source is treated as a regular source and sorts last. A source with no weight or zero
    size gets a target of 0 and no copies. Null ids are allowed, other columns pass through unless
    they collide with an output column, and empty input produces empty output.
    """
    if budget_share < 0 or max_repeats < 0 or attempts < 1:
        raise ValueError(
            "the budget and the repeats cannot be negative, nor the attempts zero"
        )
    size = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    packed_df = pack_documents(docs, key=struct("source"), size=size)
    packed_df = packed_df.withColumn(
        "hashed", xxhash64(lit(seed), "doc.doc_id", "key", "size")
    )
    sizes_df = materialize(packed_df.drop("doc"))
    sources_df = sizes_df.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("occurrences")
    )
    targets_df = _allocate_source_budgets(
        _with_source_weights(materialize(sources_df), weights),
        budget_share,
        max_repeats,
    )
    source_plan_df = targets_df.join(
        _select_best_attempts(_join_source_stats(sizes_df, targets_df), attempts), "key"
    )
    return unpack_documents(
        _join_source_stats(packed_df, source_plan_df),
        size=col("size"),
        source_size=col("value.source_size"),
        target=col("value.target"),
        copies=_sample_copy_count(col("value.attempt")),
    )


def replicate_rows(plan_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    packed_df = pack_documents(
        plan_df, copies=array_repeat(lit(True), col("copies").cast("int"))
    )
    return unpack_documents(packed_df.select("doc", explode("copies")))


def _join_source_stats(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    stats = struct(*sources_df.drop("key", "occurrences").columns).alias("value")
    return skew_aware_lookup(
        df, sources_df.select("key", "occurrences", stats), salt=col("hashed")
    )


def _sample_copy_count(attempt: Column) -> Column:
    rate = coalesce(try_divide("value.target", "value.source_size"), lit(0.0))
    random_value = shiftrightunsigned(xxhash64("hashed", attempt), 11) / float(1 << 53)
    return floor(rate) + (random_value < rate - floor(rate)).cast("long")


def _select_best_attempts(df: DataFrame, attempts: int) -> DataFrame:
    """Return the first ``attempt`` per source whose sampled size is closest to the target."""
    abs_error = F.abs(
        F.sum(col("size") * _sample_copy_count(col("attempt"))) - F.max("value.target")
    )
    return (
        df.withColumn("attempt", explode(sequence(lit(1), lit(attempts))))
        .groupBy("key", "attempt")
        .agg(abs_error.alias("miss"))
        .groupBy("key")
        .agg(min_by("attempt", struct("miss", "attempt")).alias("attempt"))
    )


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("there must be weights, all finite and none negative")
    if isinstance(weights, Mapping):
        entries = [((name,), float(weight)) for name, weight in weights.items()]
        schema = "key struct<source: string>, weight double"
        weights_df = sources_df.sparkSession.createDataFrame(entries, schema)
        return sources_df.join(weights_df, "key", "left").fillna({"weight": 0.0})
    order_by = [col("key.source").asc_nulls_last()]
    ranked_df = with_running_totals(
        sources_df.withColumn("weight", lit(1)), [], order_by
    )
    weight_index = (col("before") % len(values)).cast("int")
    return ranked_df.select(
        *sources_df.columns, lit(list(map(float, values)))[weight_index].alias("weight")
    )


def _allocate_source_budgets(
    sources_df: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Allocate by water-filling: raise the size per unit weight until no new source is capped."""
    sources_df = materialize(sources_df)
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= cap)
        remaining_budget, uncapped_weight = sources_df.agg(
            F.sum("source_size") * budget_share
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            return sources_df.withColumn("target", least(cap, weight * size_per_weight))
        size_per_weight = remaining_budget / uncapped_weight
