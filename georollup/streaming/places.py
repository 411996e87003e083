"""Streaming jobs for the place change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from georollup.functions.geo import has_coordinates, point
from georollup.functions.prices import nullify_placeholder
from georollup.operators.changes import is_accepted, is_delete
from georollup.operators.pricing import (
    FILL_RADIUS_KM,
    PRICE_COLUMN,
    compute_donor_medians,
)
from georollup.operators.spatial import (
    REGION_COLUMN,
    pairs_within,
    nearby_regions,
    with_region,
)
from georollup.plans.inputs import read_pricing
from georollup.plans.merges import check_place_changes
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.stored import StoredTable
from georollup.sources.tables import Source
from georollup.streaming.runner import for_each_batch


def price_new_places(
    edits: DataFrame,
    source: Source,
    output: str,
    *,
    every: str | None = None,
    radius_km: float = FILL_RADIUS_KM,
) -> DataFrame:
    """Impute a price for each accepted edit from the priced places near its new coordinates.

    Prices are upserted into ``provisional_prices``, which is returned. Invalid edits are written to
    ``rejected_place_changes``. Priced places are snapshotted to ``donors`` on the first run, so an
    edit's price does not depend on when it is processed. Each batch reads only nearby regions.
    """
    tables = Output(edits.sparkSession, output)
    donors_table = tables.table("donors", bucket_by=[REGION_COLUMN])
    if not donors_table.exists():
        donors_table.replace(with_region(read_pricing(tables.spark, source).donors))
    prices_table = tables.table_starting_empty(
        "provisional_prices",
        "change_id bigint, place_id bigint, donor_count bigint, provisional_price double",
    )

    def process_batch(batch_df: DataFrame) -> None:
        accepted_df = check_place_changes(batch_df, tables).filter(
            is_accepted() & ~is_delete()
        )
        prices_table.upsert(
            _provisional_prices(accepted_df, donors_table, radius_km), ["change_id"]
        )

    for_each_batch(edits, tables, process_batch, every)
    return prices_table.read()


def _provisional_prices(
    edits: DataFrame, donors_table: StoredTable, radius_km: float
) -> DataFrame:
    centres = edits.filter(has_coordinates()).select("change_id", "place_id", point())
    donors = materialize(donors_table.rows_like(nearby_regions(centres, radius_km)))
    self_matches = materialize(
        pairs_within(donors, centres, radius_km, on=["place_id"])
        .select(
            "change_id",
            col("place_id").alias("donor_id"),
            col(PRICE_COLUMN).alias("price"),
        )
        .distinct()
    )
    medians = compute_donor_medians(
        centres, donors, radius_km, keys=["change_id"], without=self_matches
    )
    return edits.join(medians, "change_id", "left").select(
        "change_id",
        "place_id",
        coalesce("donor_count", lit(0)).alias("donor_count"),
        nullify_placeholder("median").alias("provisional_price"),
    )
