"""Tests for the tables that jobs persist and how reruns affect them."""

from collections import Counter
from datetime import date

import pytest

from georollup.plans import history, merges, merges_sql, warehouse, warehouse_sql
from georollup.plans.enrich_sql import PLACE_PRICES
from georollup.plans.shared_sql import MERGED_HOTELS, MERGED_PLACES, substitute_tables
from georollup.plans.stages_sql import ANCESTOR_CLOSURE
from georollup.sources.stored import StoredTable
from tests.odd_rows import HOTEL_CHANGES, EDGE_CASE_ROWS, PLACE_CHANGES, timestamp_at
from tests.support import assert_matches_sql, assert_rows, write_tables


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_ROWS)


def on_merged_tables(statement):
    subquery = substitute_tables(
        statement, places="merged_places", hotels="merged_hotels"
    )
    return f"WITH {MERGED_PLACES}, {MERGED_HOTELS} SELECT * FROM {subquery}"


@pytest.mark.parametrize(
    "job, statement",
    [
        (merges.merge_hotel_changes, merges_sql.CURRENT_HOTELS),
        (merges.merge_place_changes, merges_sql.CURRENT_PLACES),
    ],
    ids=["hotels", "places"],
)
def test_merge_is_idempotent(spark, source, tmp_path, job, statement):
    job(spark, source, str(tmp_path))
    assert_matches_sql(job(spark, source, str(tmp_path)), source, statement)


def test_validation_stores_each_change_once_and_unmodified(spark, source, tmp_path):
    for _ in range(2):
        merges.validate_place_changes(spark, source, str(tmp_path))
    accepted_df = StoredTable(spark, tmp_path / "accepted_place_changes").read()
    rejected_df = StoredTable(spark, tmp_path / "rejected_place_changes").read()
    assert_rows(
        accepted_df.drop("ancestor_ids").union(rejected_df.drop("verdict")),
        set(PLACE_CHANGES),
    )
    assert Counter(row.verdict for row in rejected_df.collect()) == Counter(
        null_id=1, null_path=1, bad_segment=2, own_id_missing=1, bad_coordinates=1
    )


def test_closure_refresh_matches_full_recompute(spark, source, tmp_path):
    merges.refresh_closure(spark, source, str(tmp_path))
    assert merges.refresh_closure(spark, source, str(tmp_path)).isEmpty()
    closure_df = StoredTable(spark, tmp_path / "closure").read()
    assert_matches_sql(closure_df, source, on_merged_tables(ANCESTOR_CLOSURE))


def test_price_refresh_recovers_from_failure_between_writes(
    spark, source, tmp_path, monkeypatch
):
    original_upsert = StoredTable.upsert

    def fail_on_prices_upsert(table, *args, **kwargs):
        if str(table).endswith("/place_prices"):
            raise InterruptedError
        original_upsert(table, *args, **kwargs)

    # The change log grows between the two runs, and the new changes revert some earlier ones.
    initial_tables = {
        **EDGE_CASE_ROWS,
        "hotel_changes": [row for row in HOTEL_CHANGES if row[2] != "delete"],
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "upsert", fail_on_prices_upsert)
        merges.refresh_prices(
            spark, write_tables(tmp_path / "earlier", **initial_tables), str(tmp_path)
        )
    merges.refresh_prices(spark, source, str(tmp_path))
    assert merges.refresh_prices(spark, source, str(tmp_path)).isEmpty()
    for table_name, statement in {
        "place_prices": on_merged_tables(PLACE_PRICES),
        "basis/places": merges_sql.CURRENT_PLACES,
        "basis/hotels": merges_sql.CURRENT_HOTELS,
    }.items():
        assert_matches_sql(
            StoredTable(spark, tmp_path / table_name).read(), source, statement
        )


def test_cleanup_archives_removed_rows_and_is_idempotent(spark, source, tmp_path):
    warehouse.warehouse_cleanup(spark, source, str(tmp_path))
    cleaned_df = warehouse.warehouse_cleanup(spark, source, str(tmp_path))
    assert_matches_sql(cleaned_df, source, warehouse_sql.CLEANED_PRICES)
    removals = StoredTable(spark, tmp_path / "warehouse_removals").read().collect()
    assert Counter(row.reason for row in removals) == Counter(
        null_id=2, retired_place=1, conflicting_prices=2, repeated_place=3
    )


def test_backfill_overwrites_only_requested_week(spark, source, tmp_path):
    week_start = date(2025, 3, 10)
    output_path = str(tmp_path / "output")
    initial_rows = history.weekly_price_backfill(spark, source, output_path).collect()
    corrected_source = write_tables(
        tmp_path / "new", places=[(-4, "/-4/")], hotel_changes=HOTEL_CHANGES
    )
    result_df = history.weekly_price_backfill(
        spark, corrected_source, output_path, weeks=[week_start]
    )
    assert_rows(
        result_df,
        [row for row in initial_rows if row.week_start != week_start]
        + [(week_start, -4, 1, 100.0)],
    )
    with pytest.raises(ValueError, match="Monday"):
        history.weekly_price_backfill(
            spark, source, output_path, weeks=[date(2025, 3, 11)]
        )
