"""Access to the tables in a job's output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from georollup.scratch import scratch_path
from georollup.sources.stored import StoredTable


class Output:
    """Named tables stored under ``output_dir``, which defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self._folder = output_dir or scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def table(
        self, name: str, partition_by: Sequence[str] = (), bucket_by: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(name), partition_by, bucket_by)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored result."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def publish_by_key(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`publish`, but upsert by key and delete keys that are missing from ``df``."""
        table = self.table(name)
        table.merge(df, keys, delete=table.read() if table.exists() else None)
        return table.read()

    def table_starting_as(
        self, name: str, df: DataFrame, **layout: Sequence[str]
    ) -> StoredTable:
        """Return an incrementally updated table, initializing it from ``df`` on the first run."""
        table = self.table(name, **layout)
        if not table.exists():
            table.replace(df)
        return table

    def table_starting_empty(
        self, name: str, schema: str, **layout: Sequence[str]
    ) -> StoredTable:
        """Return an incrementally updated table, creating it empty on the first run."""
        null_cols = [
            lit(None).cast(c.dataType).alias(c.name) for c in StructType.fromDDL(schema)
        ]
        return self.table_starting_as(
            name, self.spark.range(0).select(*null_cols), **layout
        )
