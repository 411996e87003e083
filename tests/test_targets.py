"""Tests for write semantics shared by stored and database tables, and StoredTable-specific behaviour."""

import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from georollup.operators.upsert import upsert_rows
from georollup.sources.stored import StoredTable
from georollup.sources.targets import write
from tests.support import assert_rows, create_df

PRICE_SCHEMA = "id bigint, price double"
EXISTING_ROWS = [(1, 1.0), (1, 1.0), (2, 2.0), (2, 2.5), (3, 3.0), (None, 9.0)]
BATCH_ROWS = [(2, 20.0), (2, 21.0), (3, None), (4, 4.0), (4, 4.0), (None, 8.0)]
UPSERTED_ROWS = [(1, 1.0), (1, 1.0), (None, 9.0), *BATCH_ROWS]


def test_upsert_between_dataframes(spark):
    existing_df = create_df(spark, EXISTING_ROWS, PRICE_SCHEMA)
    batch_df = create_df(spark, BATCH_ROWS, PRICE_SCHEMA)
    assert_rows(upsert_rows(existing_df, batch_df, ["id"]), UPSERTED_ROWS)


@pytest.mark.parametrize(
    "mode, expected",
    [("upsert", UPSERTED_ROWS), ("append", EXISTING_ROWS + BATCH_ROWS)],
)
def test_retry_after_failed_commit_writes_exactly_once(
    spark, tmp_path, monkeypatch, mode, expected
):
    table = StoredTable(spark, tmp_path)
    batch_df = create_df(spark, BATCH_ROWS, PRICE_SCHEMA)
    table.create(create_df(spark, EXISTING_ROWS, PRICE_SCHEMA))
    monkeypatch.setattr(table, "_commit", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        write(batch_df, table, mode, ["id"])
    assert len(table.obsolete_folders()) == 1 and table.has_staged()
    before_retry_df = table.read()

    write(batch_df, StoredTable(spark, tmp_path), mode, ["id"])
    assert_rows(before_retry_df, EXISTING_ROWS)
    assert_rows(table.read(), expected)
    assert not list((tmp_path / "staging").iterdir())


def test_concurrent_write_conflict_fails_without_data_loss(
    spark, tmp_path, monkeypatch
):
    slow_writer = StoredTable(spark, tmp_path)
    slow_writer.create(create_df(spark, EXISTING_ROWS, PRICE_SCHEMA))
    original_write = slow_writer._write

    def write_after_concurrent_append(*args):
        StoredTable(spark, tmp_path).append(create_df(spark, [(7, 7.0)], PRICE_SCHEMA))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_append)
    with pytest.raises(RuntimeError, match="another writer"):
        slow_writer.upsert(create_df(spark, BATCH_ROWS, PRICE_SCHEMA), ["id"])
    assert_rows(slow_writer.read(), [*EXISTING_ROWS, (7, 7.0)])


@pytest.mark.parametrize("bucket_by", [[], ["id"]], ids=["undivided", "in_buckets"])
@pytest.mark.parametrize("kept", [0, 1], ids=["rewriting", "merging_batches"])
def test_repeated_appends_and_upserts_with_compaction(
    spark, tmp_path, monkeypatch, kept, bucket_by
):
    rng = random.Random(5)
    table = StoredTable(spark, tmp_path, bucket_by=bucket_by)
    monkeypatch.setattr(
        table, "_first_outgrown", lambda folders: kept if folders[3:] else 3
    )
    expected = [(key, -1.0) for key in range(20)]
    table.create(create_df(spark, expected, PRICE_SCHEMA))
    for step in range(8):
        batch_rows = [(rng.choice([None, *range(20)]), float(step)) for _ in range(4)]
        if step % 3 == 1:
            table.append(create_df(spark, batch_rows, PRICE_SCHEMA))
        else:
            deleted_id = rng.randrange(20)
            table.upsert(
                create_df(spark, batch_rows, PRICE_SCHEMA),
                ["id"],
                create_df(spark, [(deleted_id,)], "id int"),
            )
            affected_ids = {deleted_id, *dict(batch_rows)} - {None}
            expected = [row for row in expected if row[0] not in affected_ids]
        expected += batch_rows
    assert_rows(table.read(), expected)
    if bucket_by:
        matched_df = table.rows_like(
            create_df(spark, [(3,), (3,), (8,), (None,)], "id int")
        )
        assert_rows(matched_df, [row for row in expected if row[0] in (3, 8)])

    table.upsert(create_df(spark, [(99, -1.0)], PRICE_SCHEMA), ["price"])
    assert_rows(table.read(), [row for row in expected if row[1] != -1] + [(99, -1.0)])
    obsolete_names = {Path(folder).name for folder in table.obsolete_folders()}
    assert obsolete_names
    assert not any(
        name in file for name in obsolete_names for file in table.read().inputFiles()
    )


def test_small_appends_have_bounded_write_amplification(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.create(spark.range(-400_000, 0, 1, 1))
    for start in range(0, 50_000, 1_000):
        table.append(spark.range(start, start + 1_000, 1, 1))
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert (
        table.read().distinct().count() == 450_000
        and len(table.read().inputFiles()) <= 10
    )
    assert rows_written - 400_000 <= 4 * 50_000
