"""A model that predicts prices from attributes and location.

The log price is the sum of two components. A ridge regression estimates the effects of attributes
such as star rating. Its residuals are averaged by area, from coarsest to finest, and each area's
mean is shrunk toward the estimate from the coarser levels. A city with thousands of prices
therefore stays close to its own mean, while a village with one stays close to its region's.

The model is stored as a table with one row per attribute value and per area, so there is no limit
on their cardinality.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    rint,
    sort_array,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from georollup.operators.quantiles import compute_exact_quantiles
from georollup.operators.skew import SkewedKeys, salted_join
from georollup.scratch import materialize
from georollup.session import BROADCAST_ROWS
from georollup.sources.files import SharedPath

log = logging.getLogger(__name__)

#: Number of prices at which an area's mean has the same weight as the prior from coarser areas.
PRIOR_WEIGHT = 3.0
#: A price above or below its peer group's median by more than this factor is an outlier.
OUTLIER_FACTOR = 20.0
MIN_PEERS = 3

_RIDGE_PENALTY = 5.0
_BACKFIT_ITERATIONS = 2
_GROUP_KEYS = ["level", "value"]
#: Safety margin well above the floating-point error in the standard deviation of log prices.
_ROUNDING = 1e-2


def shrunk_mean(total: Column, count: Column, prior: Column) -> Column:
    """Shrink ``total / count`` toward the prior. Return the prior if either operand is null."""
    return coalesce((total + PRIOR_WEIGHT * prior) / (count + PRIOR_WEIGHT), prior)


def with_log_price(
    df: DataFrame, price_col: str, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``log_price``, replacing outliers such as amounts entered in cents with the peer median.

    ``group_cols`` are nullable ids, coarsest first. A row's peer group is its finest group with
    enough prices, so an expensive resort in a cheap country is compared with local prices.

    ``df`` is read more than once, so it should be materialized, ideally clustered by location.
    """
    df = df.withColumn("_groups", array(*group_cols).cast("array<bigint>"))
    candidates = materialize(_find_outlier_candidates(df, price_col))
    peer_groups = SkewedKeys(
        candidates.select(*_GROUP_KEYS, "size").distinct(), _GROUP_KEYS
    )
    peers = peer_groups.split(
        df.select(_explode_groups(), col(price_col).alias("price"))
    )[0]
    price_counts = peers.groupBy(*_GROUP_KEYS, "price").agg(
        F.count("*").alias("weight")
    )
    medians = candidates.join(
        compute_exact_quantiles(price_counts, _GROUP_KEYS), _GROUP_KEYS
    )
    log_medians = medians.select("_groups", "size", F.log("median").alias("_usual"))
    is_outlier = F.abs(F.log(price_col) - col("_usual")) > math.log(OUTLIER_FACTOR)
    return (
        SkewedKeys(log_medians, ["_groups"])
        .attach(df)
        .withColumn(
            "log_price", when(is_outlier, col("_usual")).otherwise(F.log(price_col))
        )
        .drop("_groups", "_usual")
    )


def _find_outlier_candidates(df: DataFrame, price_col: str) -> DataFrame:
    """Return the ``_groups`` values that may contain outliers, with their peer group and its size.

    The median is within one standard deviation of the mean, so cheap aggregates rule out nearly
    all prices. Exact medians are needed only for the peer groups of the remaining candidates.
    """
    log_price = F.log("price")
    price_col = col(price_col).alias("price")
    members = df.select("_groups", price_col, _explode_groups()).filter(
        col("value").isNotNull()
    )
    mean = F.sum(log_price) / F.count("*")
    stddev = (
        sqrt(F.abs(F.sum(log_price * log_price) / F.count("*") - mean * mean))
        + _ROUNDING
    )
    margin = math.log(OUTLIER_FACTOR) - stddev
    bounds = [(mean - margin).alias("floor"), (mean + margin).alias("ceiling")]
    all_inliers = (F.log(F.min("price")) > mean - margin) & (
        F.log(F.max("price")) < mean + margin
    )
    group_stats = materialize(
        members.groupBy(*_GROUP_KEYS)
        .agg(F.count("*").alias("size"), *bounds, all_inliers.alias("all_cleared"))
        .filter(col("size") >= MIN_PEERS)
    )
    is_inlier = (log_price > col("floor")) & (log_price < col("ceiling"))
    flagged = SkewedKeys(group_stats.filter(~col("all_cleared")), _GROUP_KEYS)
    candidates = (
        flagged.split(members)[0]
        .filter(~is_inlier)
        .select("_groups", "price")
        .distinct()
    )
    finest = max_by(struct(*_GROUP_KEYS, "size", "floor", "ceiling"), "level").alias(
        "group"
    )
    return (
        candidates.select("*", _explode_groups())
        .join(group_stats, _GROUP_KEYS)
        .groupBy("_groups", "price")
        .agg(finest)
        .select("_groups", "price", "group.*")
        .filter(~is_inlier)
        .select("_groups", *_GROUP_KEYS, "size")
        .distinct()
    )


def train_price_model(
    examples: DataFrame, attributes: Sequence[str], areas: Sequence[str], path: str
) -> None:
    """Fit the model on examples with a positive ``label_price`` and save it to a new directory.

    Args:
        attributes: categorical columns; null is treated as a separate category.
        areas: id columns of the areas containing an example, coarsest first; null if unknown.
    """
    examples = examples.select(
        "label_price", _encode_terms(attributes).alias("kind"), *areas
    )
    examples = with_log_price(examples, "label_price", [xxhash64("kind"), *areas])
    examples = materialize(examples.drop("label_price"))
    mean = examples.agg(avg("log_price")).first()[0]
    if mean is None:
        log.warning("there is no price to learn from; every prediction will be 1")
    examples = examples.withColumn("log_price", col("log_price") - (mean or 0.0))

    combos = _fit_attributes(examples, len(attributes))
    effects = combos.select(inline(arrays_zip("kind", "effects"))).toDF(
        "term", "effect"
    )
    total_effect = _array_sum(col("effects")).alias("explained")
    lookup = SkewedKeys(
        combos.select("kind", total_effect, col("n").alias("size")), ["kind"]
    )
    area_terms = [
        when(col(area).isNotNull(), _encode_terms([area])[0]) for area in areas
    ]
    exploded_terms = explode(array_compact(array(*area_terms).cast("array<string>")))
    sums = (
        lookup.split(examples)[0]
        .withColumn("term", exploded_terms)
        .groupBy("term")
        .agg(
            F.sum(col("log_price") - col("explained")).alias("total"),
            F.count("*").alias("n"),
        )
    )
    effects.distinct().unionByName(sums, allowMissingColumns=True).write.parquet(
        f"{path}/terms"
    )
    metadata = {
        "attributes": list(attributes),
        "areas": list(areas),
        "mean": mean or 0.0,
    }
    SharedPath(examples.sparkSession, f"{path}/model.json").write_text(
        json.dumps(metadata)
    )


def predict_prices(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Score ``df`` with the saved model, adding a ``predicted_price`` that is always positive.

    ``df`` is read more than once, so it should be materialized or cheap to recompute.
    """
    model = json.loads(SharedPath(spark, f"{path}/model.json").read_text())
    terms = spark.read.parquet(f"{path}/terms")
    # Look up attributes and areas separately, since their combined cardinality is much higher.
    keyed_df = df.withColumn("_kind", _combination_key(model["attributes"]))
    combos = _lookup_model_terms(
        keyed_df, "_kind", model["attributes"], terms.filter("effect IS NOT NULL")
    )
    combos = combos.select(
        "_kind", "size", _array_sum(col("steps.effect")).alias("_explained")
    )
    effects_df = SkewedKeys(combos, ["_kind"]).split(keyed_df)[0]
    scored_df = _with_local_mean(
        effects_df, model["areas"], terms.filter("effect IS NULL")
    )
    # Floating-point sums depend on row order, so round to keep predictions reproducible.
    log_price = rint((model["mean"] + col("_explained") + col("_local")) * 1e6) / 1e6
    return scored_df.select(*df.columns, exp(log_price).alias("predicted_price"))


def _with_local_mean(
    df: DataFrame, areas: Sequence[str], terms: DataFrame
) -> DataFrame:
    """Add ``_local``, the contribution of the row's areas to its log price.

    Low-cardinality area columns use broadcast joins. The rest share a single shuffle of ``df``.
    """
    area_name = substring_index("term", "=", 1)
    max_rows = BROADCAST_ROWS.of(df.sparkSession)
    cardinalities = dict(terms.groupBy(area_name).count().collect())
    broadcast_cols = [
        area for area in areas if 0 < cardinalities.get(area, 0) <= max_rows
    ]
    shuffle_cols = [area for area in areas if area not in broadcast_cols]
    area_stats = {area: col("_steps")[i] for i, area in enumerate(shuffle_cols)}
    if shuffle_cols:
        df = df.withColumn("_where", _combination_key(shuffle_cols))
        combos = _lookup_model_terms(
            df, "_where", shuffle_cols, terms.filter(~area_name.isin(broadcast_cols))
        )
        df = salted_join(
            df, combos.select("_where", col("steps").alias("_steps")), "_where"
        )
    for i, area in enumerate(broadcast_cols):
        term, stats = f"_term_{i}", f"_step_{i}"
        lookup = (
            terms.filter(area_name == area)
            .select("term", struct("total", "n"))
            .toDF(term, stats)
        )
        df = df.withColumn(term, _encode_terms([area])[0]).join(
            broadcast(lookup), term, "left"
        )
        area_stats[area] = col(stats)
    df = df.withColumn("_local", lit(0.0))
    for stats in map(area_stats.get, areas):
        df = df.withColumn(
            "_local", shrunk_mean(stats["total"], stats["n"], col("_local"))
        )
    return df


def _combination_key(columns: Sequence[str]) -> Column:
    return struct(*columns or [lit(0)])


def _lookup_model_terms(
    df: DataFrame, key: str, columns: Sequence[str], terms: DataFrame
) -> DataFrame:
    """Return each distinct ``key`` struct with its row count (``size``) and terms (``steps``)."""
    combos = df.groupBy(key).agg(F.count("*").alias("size"))
    combos = materialize(combos.withColumn("_number", monotonically_increasing_id()))
    exploded_terms = posexplode_outer(_encode_terms(columns)).alias("at", "term")
    combo_terms = combos.select("_number", f"{key}.*").select("_number", exploded_terms)
    # Each combination has one term per column, which bounds the size of the collected list.
    sorted_terms = sort_array(collect_list(struct("at", "effect", "total", "n"))).alias(
        "steps"
    )
    joined_df = (
        salted_join(combo_terms, terms, "term").drop("term").repartition("_number")
    )
    return combos.join(joined_df.groupBy("_number").agg(sorted_terms), "_number")


def _explode_groups() -> Column:
    return posexplode("_groups").alias(*_GROUP_KEYS)


def _encode_terms(columns: Sequence[str]) -> Column:
    """Encode each column as a ``name=value`` term, or just ``name`` if the value is null."""
    terms = [concat_ws("=", lit(name), col(name).cast("string")) for name in columns]
    return array(*terms).cast("array<string>")


def _array_sum(values: Column) -> Column:
    return aggregate(array_compact(values), lit(0.0), lambda acc, x: acc + x)


def _fit_attributes(examples: DataFrame, num_attributes: int) -> DataFrame:
    """Return each combination of attribute values (``kind``) with its fitted ``effects``.

    Uses backfitting: each attribute in turn is fitted to the residuals of the others. Attributes
    with low cardinality are fitted first, so that an unseen type inherits its category's effect.
    """
    combos = materialize(
        examples.groupBy("kind")
        .agg(F.sum("log_price").alias("total"), F.count("*").alias("n"))
        .withColumn("effects", array_repeat(lit(0.0), num_attributes))
    )
    cardinalities = (
        combos.select(posexplode("kind")).distinct().groupBy("pos").count().collect()
    )
    for attr_index, _ in (
        sorted(cardinalities, key=lambda row: row[::-1]) * _BACKFIT_ITERATIONS
    ):
        combos = materialize(_refit_attribute(combos, attr_index))
    return combos


def _refit_attribute(combos: DataFrame, attr_index: int) -> DataFrame:
    effects = col("effects")
    residual = col("total") - col("n") * (_array_sum(effects) - effects[attr_index])
    keyed_df = combos.withColumn("term", col("kind")[attr_index])
    fitted = keyed_df.groupBy("term").agg(
        (F.sum(residual) / (F.sum("n") + _RIDGE_PENALTY)).alias("effect")
    )
    updated = transform(
        effects, lambda x, i: when(i == attr_index, col("effect")).otherwise(x)
    )
    return (
        salted_join(keyed_df, fitted, "term")
        .withColumn("effects", updated)
        .select(*combos.columns)
    )
