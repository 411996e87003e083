"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that several steps read is written once and read back. Unlike a cache it survives the
loss of executors, and its size on disk lets Spark choose join strategies from facts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from georollup.session import is_local_mode
from georollup.sources.files import SharedPath

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(
    spark: SparkSession, prefix: str, base_folder: str | None = None
) -> str:
    """Return a unique shared path, cleaned up when the enclosing scope or the application ends.

    ``base_folder`` overrides the parent folder, in which case the caller must handle cleanup.
    """
    parent = base_folder or _scope_folder.get() or _application_folder(spark)
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back in its own session or ``target_session``."""
    spark = target_session or df.sparkSession
    return _write_and_reload(df, scratch_path(spark, "step"), spark)


class ResultCollector:
    """Stores the results of a loop and returns them as one scan to avoid query plan growth.

    The results remain available until the scope in which the collector was created ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = scratch_path(spark, "parts")
        self._paths: list[str] = []
        self._reader: DataFrameReader | None = None

    def add(self, df: DataFrame) -> DataFrame:
        """Add ``df`` and return it as :func:`materialize` does. All inputs must share a schema."""
        self._paths.append(f"{self._folder}/{len(self._paths)}")
        df.write.parquet(self._paths[-1])
        self._reader = df.sparkSession.read.schema(df.schema)
        return self._reader.parquet(self._paths[-1])

    def rows(self) -> DataFrame:
        if self._reader is None:
            raise ValueError("nothing was collected")
        return self._reader.parquet(*self._paths)


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``done``, materializing each iteration and deleting the previous one."""
    spark = df.sparkSession
    previous_stack = ExitStack()
    while True:
        with previous_stack, ExitStack() as current_stack:
            folder = current_stack.enter_context(
                SharedPath(spark, scratch_path(spark, "iteration"))
            )
            df = _write_and_reload(df, f"{folder}/rows", spark)
            previous_stack = current_stack.pop_all()
        if done(df):
            return df
        with _use_scratch_folder(folder):
            df = step(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not exhaust storage."""
    with SharedPath(spark, scratch_path(spark, "scope")) as folder, _use_scratch_folder(
        folder
    ):
        yield


@contextmanager
def _use_scratch_folder(folder: SharedPath) -> Iterator[None]:
    token = _scope_folder.set(str(folder))
    try:
        yield
    finally:
        _scope_folder.reset(token)


def _write_and_reload(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        folder = SharedPath(spark, checkpoint_dir) / f"georollup-{uuid4().hex}"
        folder.create_for_application()
        _application_folders[key] = str(folder)
    return _application_folders[key]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="georollup-"))
    return sc.getCheckpointDir()
