"""Streaming jobs for supplier quotes. Each returns the final snapshot of its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, timestamp_add, to_date, when

from georollup.functions.prices import quote_price, nullify_placeholder
from georollup.operators.hierarchy import expand_to_ancestors
from georollup.operators.quantiles import compute_exact_quantiles
from georollup.plans.inputs import read_closure
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.tables import Source
from georollup.streaming.runner import for_each_batch

_PLACE_DAY = ["place_id", "quote_day"]


def ingest_quotes(
    quotes: DataFrame, output: str, *, every: str | None = None
) -> DataFrame:
    """Write deduplicated valid quotes to ``clean_quotes`` and invalid ones to ``rejected_quotes``.

    ``clean_quotes`` is partitioned by day. Each batch is deduplicated against the IDs in its own
    partitions, so duplicates are dropped however late they arrive, without any streaming state.
    """
    tables = Output(quotes.sparkSession, output)
    clean_table = tables.table_starting_empty(
        "clean_quotes",
        "quote_id bigint, hotel_id bigint, place_id bigint, stay_date date, price double,"
        " quote_day date",
        partition_by=["quote_day"],
    )
    columns = clean_table.read().columns
    reason = (
        when(col("hotel_id").isNull(), "null_hotel")
        .when(col("stay_date").isNull(), "null_stay_date")
        .when(col("price").isNull(), "no_readable_price")
    )

    def process_batch(batch_df: DataFrame) -> None:
        priced_df = _deduplicate_and_price(batch_df)
        rejected_df = priced_df.filter(reason.isNotNull()).select(
            *batch_df.columns, reason.alias("reason")
        )
        tables.table("rejected_quotes").merge(rejected_df, ["quote_id"])
        clean_table.append_new(
            priced_df.filter(reason.isNull()).select(*columns), "quote_id"
        )

    for_each_batch(quotes, tables, process_batch, every)
    return clean_table.read()


def follow_daily_medians(
    quotes: DataFrame,
    source: Source,
    output: str,
    *,
    every: str | None = None,
    max_delay_hours: int = 24,
) -> DataFrame:
    """Maintain the exact median quote price per subtree and day in ``daily_medians``.

    Lateness is determined by each quote's ``quoted_at`` and ``received_at`` rather than a
    watermark, so batch boundaries do not affect the result. Late quotes go to ``late_quotes``.
    On-time quotes are stored in ``counted_quotes``, partitioned by day with one row per ancestor.
    Each batch uses that table to recompute the affected places and days.
    """
    tables = Output(quotes.sparkSession, output)
    closure_df = read_closure(tables.spark, source)
    closure_table = tables.table_starting_as(
        "closure", closure_df, bucket_by=["place_id"]
    )
    counted_table = tables.table("counted_quotes", partition_by=["quote_day"])
    medians_table = tables.table_starting_empty(
        "daily_medians",
        "place_id bigint, quote_day date, quote_count bigint, median_price double",
    )
    is_late = col("received_at") > timestamp_add(
        "HOUR", lit(max_delay_hours), "quoted_at"
    )

    def process_batch(batch_df: DataFrame) -> None:
        priced_df = _deduplicate_and_price(batch_df)
        tables.table("late_quotes").merge(
            priced_df.filter(is_late).select(*batch_df.columns), ["quote_id"]
        )
        on_time_df = (
            priced_df.filter(~is_late).select("quote_id", *_PLACE_DAY, "price").dropna()
        )
        expanded_df = materialize(
            expand_to_ancestors(on_time_df, closure_table.rows_like(on_time_df))
        )
        counted_table.append_new(expanded_df, "quote_id")
        medians_table.upsert(
            _recompute_affected_medians(
                expanded_df, counted_table.rows_like(expanded_df)
            ),
            _PLACE_DAY,
        )

    for_each_batch(quotes, tables, process_batch, every)
    return medians_table.read()


def _deduplicate_and_price(batch_df: DataFrame) -> DataFrame:
    derived_cols = {"price": quote_price(), "quote_day": to_date("quoted_at")}
    return materialize(batch_df.distinct().withColumns(derived_cols))


def _recompute_affected_medians(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    affected_keys = batch_df.select(*_PLACE_DAY).distinct()
    price_counts = stored_df.groupBy(*_PLACE_DAY, "price").agg(
        count("*").alias("weight")
    )
    return compute_exact_quantiles(
        price_counts.join(affected_keys, _PLACE_DAY), _PLACE_DAY
    ).select(
        *_PLACE_DAY,
        col("priced_count").alias("quote_count"),
        nullify_placeholder("median").alias("median_price"),
    )
