import shutil

import pytest

from georollup.catalog import BATCH_JOBS, STREAM_JOBS
from georollup.cli import main
from georollup.sources.stored import StoredTable
from tests.odd_rows import timestamp_at
from tests.support import assert_rows, write_tables


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("source"),
        places=[(1, "/1/", 1.0, 1.0), (2, "/2/", 1.0, 1.1)],
        hotels=[(1, 1, 10.0), (2, 1, 30.0)],
        warehouse_prices=[(1, 5.0), (3, 6.0)],
        hotel_changes=[(1, 2, "delete", None, None, timestamp_at(1), timestamp_at(1))],
    )


def run(command):
    main(command.split())


def test_enrich_and_export_write_prices(spark, source, tmp_path):
    run(f"enrich --source {source} --target {tmp_path}/prices --radius-km 12")
    run(f"export {tmp_path}/prices {tmp_path}/plain")
    assert_rows(spark.read.parquet(f"{tmp_path}/plain"), [(1, 20.0), (2, 20.0)])


def test_run_applies_job_option(spark, source, tmp_path):
    run(
        f"run cheapest_hotels_per_place --source {source} --set k=1 --result {tmp_path}/best"
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/best"), [(1, 1, 1, 10.0)])


def test_stream_applies_changes_to_mirror(spark, source, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{source}/hotel_changes.parquet", tmp_path / "inbox")
    run(
        f"stream mirror_hotels --inbox {tmp_path}/inbox --source {source} --output {tmp_path}"
    )
    run(f"export {tmp_path}/hotel_mirror {tmp_path}/plain")
    assert_rows(spark.read.parquet(f"{tmp_path}/plain"), [(1, 1, 10.0, None)])


def test_list_describes_every_job(capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == 2 * (
        len(BATCH_JOBS) + len(STREAM_JOBS)
    )


@pytest.mark.parametrize(
    "command, message",
    [
        ("run refresh_prices --source in", "needs --output"),
        ("run path_audit --source in --output out", "takes no --output"),
        ("run path_audit --source in --set k=1", "no option k"),
        ("copy --source in --target out --mode upsert", "needs --keys"),
        ("enrich --source-engine paper --target out", "invalid choice"),
        ("enrich --source-engine mysql --target out", "needs --source-host"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, command, message):
    with pytest.raises(SystemExit):
        run(command)
    assert message in capsys.readouterr().err


def test_lists_obsolete_directories_without_deleting_them(spark, tmp_path, capsys):
    table = StoredTable(spark, tmp_path)
    table.create(spark.range(3))
    [old_data_dir] = (tmp_path / "data").iterdir()
    table.replace(spark.range(5))
    run(f"obsolete {tmp_path}")
    assert capsys.readouterr().out == f"{old_data_dir}\n" and old_data_dir.exists()
