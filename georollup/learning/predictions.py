"""Jobs that train price models, evaluate them on a holdout set and predict missing prices.

Each job saves its model to a new directory under ``models/`` in its output, scores with the saved
model, and appends its holdout error to the ``model_errors`` table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    when,
)

from georollup.functions import geo
from georollup.functions.paths import (
    ancestor_chain_with_fallback,
    get_parent_id,
    get_root_id,
    try_path_ids,
)
from georollup.learning.price_model import predict_prices, train_price_model
from georollup.operators.changes import PLACE_COLUMNS
from georollup.operators.pricing import PRICE_COLUMN, compute_subtree_prices
from georollup.operators.skew import bloom_semi_join, bloom_anti_join
from georollup.plans.inputs import read_members, read_hotels
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.tables import Source, read_table

log = logging.getLogger(__name__)

PLACE_ATTRIBUTES = ("place_type", "place_category", "place_group")
AREAS = ("root_id", "region_id", "wide_cube", "narrow_cube", "parent_id")

#: Labelled rows whose id is divisible by this are held out to test the model.
HOLDOUT_MODULUS = 5

_CUBE_SIDES_KM = {"wide_cube": 64.0, "narrow_cube": 16.0}


def learn_price_from_attributes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each place's price from its type, category and group alone."""
    places = read_table(spark, source, "places", "place_id", *PLACE_ATTRIBUTES)
    examples = _with_place_labels(spark, source, places)
    return _train_and_predict(
        examples, "place_id", PLACE_ATTRIBUTES, (), Output(spark, output)
    )


def learn_price_from_location(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each place's price from its attributes, ancestors and coordinates."""
    examples = _with_cube_ids(
        _with_place_labels(spark, source, _build_place_features(spark, source))
    )
    return _train_and_predict(
        examples, "place_id", PLACE_ATTRIBUTES, AREAS, Output(spark, output)
    )


def learn_missing_hotel_prices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each hotel's price from its star rating, place and location."""
    raw_hotels = read_hotels(
        spark, source, "hotel_id", "stars", "latitude", "longitude"
    ).select(
        "hotel_id",
        "place_id",
        "stars",
        geo.valid_point().alias("own_point"),
        _price_label("nightly_price"),
    )
    places = materialize(
        _deduplicate_by_key(_build_place_features(spark, source), "place_id")
    )
    hotels = (
        _deduplicate_by_key(raw_hotels, "hotel_id")
        .join(places, "place_id", "left")
        .withColumn("point", coalesce("own_point", "point"))
    )
    attributes = ("stars", *PLACE_ATTRIBUTES)
    areas = (*AREAS, "place_id")
    return _train_and_predict(
        _with_cube_ids(hotels), "hotel_id", attributes, areas, Output(spark, output)
    )


def compute_holdout_errors(predictions: DataFrame) -> DataFrame:
    """Compute test-set mean absolute log error for the model and a training-median baseline."""
    train_df, test_df = (
        predictions.filter(col("role") == role) for role in ("train", "test")
    )
    train_median = train_df.agg(approx_percentile("label_price", 0.5)).first()[0]

    def mean_abs_log_error(prediction: Column) -> Column:
        return avg(F.abs(F.log(prediction / col("label_price"))))

    return test_df.agg(
        count("*").alias("test_count"),
        mean_abs_log_error(col("predicted_price")).alias("error"),
        mean_abs_log_error(lit(train_median).cast("double")).alias("baseline_error"),
    )


def _train_and_predict(
    examples: DataFrame,
    key: str,
    attributes: Sequence[str],
    areas: Sequence[str],
    output: Output,
) -> DataFrame:
    role = (
        when(col("label_price").isNull(), "unlabelled")
        .when(col(key) % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
        .alias("role")
    )
    examples = materialize(
        examples.select(key, role, "label_price", *attributes, *areas)
    )
    model_path = output.path(f"models/{uuid4().hex}")
    train_price_model(
        examples.filter(col("role") == "train"), attributes, areas, model_path
    )
    predictions = predict_prices(output.spark, model_path, examples)
    predictions = materialize(
        predictions.select(key, "role", "label_price", "predicted_price")
    )

    errors = materialize(
        compute_holdout_errors(predictions).withColumn("model", lit(model_path))
    )
    output.table("model_errors").append(errors)
    log.info("held-out errors: %s", errors.first().asDict())
    return predictions


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key, with the minimum non-null value of each other column."""
    min_exprs = [F.min(name).alias(name) for name in df.columns if name != key]
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*min_exprs)


def _price_label(price_col: str) -> Column:
    return when(col(price_col) > 0, col(price_col)).alias("label_price")


def _with_place_labels(
    spark: SparkSession, source: Source, places: DataFrame
) -> DataFrame:
    """Deduplicate places and add their price labels.

    The shuffle is mostly limited to rows with a label or a duplicate id.
    """
    keys = ["place_id"]
    places = places.filter(col("place_id").isNotNull())
    prices = compute_subtree_prices(
        read_members(spark, source), read_hotels(spark, source)
    )
    labels = materialize(prices.select("place_id", _price_label(PRICE_COLUMN)).dropna())
    duplicate_ids = places.groupBy(keys).count().filter(col("count") > 1)
    ids_to_shuffle = materialize(labels.select(keys).union(duplicate_ids.select(keys)))
    deduped_df = _deduplicate_by_key(
        bloom_semi_join(places, ids_to_shuffle, keys), "place_id"
    )
    remaining_df = bloom_anti_join(places, ids_to_shuffle, keys)
    return deduped_df.join(labels, keys, "left").unionByName(
        remaining_df, allowMissingColumns=True
    )


def _build_place_features(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "places", *PLACE_COLUMNS, *PLACE_ATTRIBUTES)
        .withColumn("ids", try_path_ids(col("navigation_path")))
        .withColumn("chain", ancestor_chain_with_fallback(col("ids"), col("place_id")))
        .select(
            "place_id",
            *PLACE_ATTRIBUTES,
            geo.valid_point(),
            get_root_id("chain").alias("root_id"),
            get("chain", 1).alias("region_id"),
            get_parent_id("chain").alias("parent_id"),
        )
    )


def _with_cube_ids(df: DataFrame) -> DataFrame:
    position = geo.to_cartesian_km(col("point"))
    return df.withColumns(
        {
            name: geo.position_to_cube_id(position, side_km)
            for name, side_km in _CUBE_SIDES_KM.items()
        }
    )
