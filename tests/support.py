"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from georollup.session import BLOCK_ROWS, BROADCAST_ROWS, CIRCLE_ROWS, GROUP_ROWS
from georollup.sources.tables import SCHEMAS

POINT_FIELD = "point struct<latitude: double, longitude: double>"

#: Force small inputs through the skew-handling code paths, across multiple partitions.
LOW_THRESHOLD_SETTINGS = {
    GROUP_ROWS.setting: "6",
    CIRCLE_ROWS.setting: "4",
    BLOCK_ROWS.setting: "5",
    BROADCAST_ROWS.setting: "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples in schema order; omitted trailing columns are null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, parsed_schema), parsed_schema)


def write_tables(
    output_dir: Path, base: Path | None = None, **rows: Sequence[Sequence]
) -> str:
    """Write each source table as Parquet, appending ``rows`` to any rows read from ``base``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(rows.get(name, []), schema)
        if base is not None:
            base_table = pq.read_table(base / f"{name}.parquet", columns=schema.names)
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(source: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def sql_rows(source: str | Path, statement: str) -> list[tuple]:
    return run_sql(source, statement)[1]


def assert_matches_sql(result: DataFrame, source: str | Path, statement: str) -> None:
    columns, expected = run_sql(source, statement)
    assert result.columns == columns, f"{result.columns} != {columns}"
    assert_rows(result, expected)


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(result.collect(), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def distance_km(start: Sequence[float], end: Sequence[float]) -> float:
    """Compute great-circle distance from chord length, independently of the library's formula."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1.0, math.dist(to_unit_vector(*start), to_unit_vector(*end)) / 2)
        )
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the number of rows each stage read from files."""
    counts = []
    with _capture_stages(spark) as stages:
        yield counts
    counts += [stage.inputRecords() for stage in stages]


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with the total shuffle write ``rows`` and ``bytes``."""
    totals = {}
    with _capture_stages(spark) as stages:
        yield totals
    totals["rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
    totals["bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)


@contextmanager
def _capture_stages(spark: SparkSession) -> Iterator[list]:
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    stage_attempts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_attempts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stage_attempts += [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        () if v is None else (float(f"{v:.8g}") if isinstance(v, float) else v,)
        for v in row
    ]


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float | int):
        return math.isclose(value, other, rel_tol=1e-11, abs_tol=1e-9)
    return value == other
