from datetime import datetime, timezone
from decimal import Decimal
from types import SimpleNamespace

import pytest

from georollup.scratch import iterate, materialize, scratch_path, scratch_scope
from georollup.sources.files import SharedPath
from georollup.sources.tables import conform_to_schema
from tests.support import create_df, settings


def test_columns_are_cast_to_declared_types(spark):
    df = create_df(
        spark, [(Decimal(7), 0.1)], "PLACE_ID decimal(20,0), nightly_price float"
    )
    hotels_df = conform_to_schema(df, "hotels", ["place_id", "nightly_price"])
    assert hotels_df.dtypes == [("place_id", "bigint"), ("nightly_price", "double")]
    assert hotels_df.first() == (7, 0.1)


def test_timestamps_convert_to_utc_regardless_of_session_timezone(spark):
    timestamp = datetime(2025, 3, 30, 1, 30, 0, 7)
    df = create_df(
        spark, [(timestamp.replace(tzinfo=timezone.utc),)], "changed_at timestamp"
    )
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        assert (
            conform_to_schema(df, "hotel_changes", ["changed_at"]).first()[0]
            == timestamp
        )


@pytest.mark.parametrize(
    "schema, message",
    [
        ("id bigint", "no column place_id"),
        ("place_id double", "is double, expected bigint"),
    ],
)
def test_incompatible_schemas_are_rejected(spark, schema, message):
    with pytest.raises(ValueError, match=message):
        conform_to_schema(create_df(spark, [], schema), "places", ["place_id"])


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert not any(SharedPath(spark, file).exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_iterate_deletes_intermediate_results(spark):
    files = []

    def halve_ids(df):
        halved_df = materialize(df.selectExpr("id div 2 AS id").distinct())
        files.extend(df.inputFiles() + halved_df.inputFiles())
        return halved_df

    result_df = iterate(spark.range(8), halve_ids, done=lambda df: df.count() == 1)
    assert files and not any(SharedPath(spark, file).exists() for file in files)
    assert result_df.collect() == [(0,)]


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "step")


def test_existing_directory_is_rejected_as_temporary_path(spark, tmp_path):
    with pytest.raises(FileExistsError), SharedPath(spark, tmp_path):
        pass
    assert tmp_path.exists()
