"""Registry of the jobs available from the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from georollup.learning import predictions, segments, zones
from georollup.plans import (
    audits,
    enrich,
    estimates,
    evaluation,
    fills,
    geography,
    history,
    merges,
    quotes,
    repair,
    reports,
    stages,
    warehouse,
)
from georollup.streaming.hotels import follow_prices, mirror_hotels, watch_price_jumps
from georollup.streaming.places import price_new_places
from georollup.streaming.quotes import follow_daily_medians, ingest_quotes

Job = Callable[..., DataFrame]

BATCH_JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        enrich.enrich_places_validated,
        enrich.enrich_places_by_stars,
        stages.parse_paths,
        stages.list_chains,
        stages.explode_ancestors,
        stages.ancestor_closure,
        stages.hotels_by_ancestor,
        stages.grouped_median,
        stages.subtree_median,
        stages.attach_coordinates,
        stages.radius_join,
        stages.neighbour_median,
        stages.candidate_prices,
        stages.fill_from_neighbours,
        fills.nearest_priced_places,
        fills.fill_from_nearest,
        fills.fill_distance_weighted,
        fills.fill_within_root,
        fills.fill_expanding_radius,
        fills.fill_until_stable,
        fills.fill_from_ancestors,
        audits.path_audit,
        audits.missing_ancestors,
        audits.parent_conflicts,
        audits.distance_to_parent,
        audits.distance_to_place,
        audits.uncounted_hotels,
        audits.key_audit,
        audits.coordinate_audit,
        audits.duplicate_places,
        audits.hotel_price_outliers,
        repair.rebuild_paths,
        repair.repair_hierarchy,
        evaluation.price_provenance,
        evaluation.price_coverage,
        evaluation.radius_sweep,
        evaluation.neighbour_holdout_error,
        reports.subtree_price_quartiles,
        reports.subtree_sizes,
        reports.place_breadcrumbs,
        reports.cheapest_hotels_per_place,
        reports.hotel_price_rank,
        reports.price_against_parent,
        geography.locate_places_from_descendants,
        geography.hotel_circle_median,
        geography.attach_orphan_hotels,
        geography.price_map_cells,
        geography.price_markets,
        quotes.price_to_double,
        quotes.monthly_place_prices,
        warehouse.warehouse_diff,
        warehouse.uncorrected_prices,
        warehouse.preview_price_corrections,
        warehouse.apply_price_corrections,
        warehouse.warehouse_cleanup,
        merges.merge_hotel_changes,
        merges.validate_place_changes,
        merges.merge_place_changes,
        merges.refresh_closure,
        merges.refresh_prices,
        history.hotel_price_history,
        history.weekly_price_backfill,
        estimates.approx_subtree_median,
        estimates.approx_quoted_hotels,
        estimates.approx_weekly_quote_percentiles,
        estimates.approx_wide_circle_median,
        predictions.learn_price_from_attributes,
        predictions.learn_price_from_location,
        predictions.learn_missing_hotel_prices,
        segments.learn_price_segments,
        zones.learn_price_zones,
    )
}

#: Maps each streaming job name to its function and input feed.
STREAM_JOBS: dict[str, tuple[Job, str]] = {
    job.__name__: (job, feed)
    for job, feed in (
        (follow_prices, "hotel_changes"),
        (mirror_hotels, "hotel_changes"),
        (watch_price_jumps, "hotel_changes"),
        (price_new_places, "place_changes"),
        (ingest_quotes, "rate_quotes"),
        (follow_daily_medians, "rate_quotes"),
    )
}
