"""A merge-on-read Parquet table with atomic upserts whose cost scales with the batch size.

Upserting into plain Parquet requires a full rewrite, which exposes partial results to readers.
Here each write goes to a new directory under ``data/`` and is committed by renaming a small
manifest from ``staging/`` into ``log/``. The manifest lists the table's data directories. An upsert
writes its rows plus a tombstone for each key, and reads filter out older rows with those keys.

A table supports one writer at a time. A write interrupted before its commit has no effect, so it
is safe to retry. Files are never deleted, so readers of earlier snapshots are unaffected.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from georollup.operators.skew import bloom_semi_join
from georollup.operators.upsert import check_columns, check_keys
from georollup.session import TABLE_BUCKETS
from georollup.sources.files import SharedPath
from georollup.sources.targets import MissingTableError, TableExistsError

#: Number of similarly sized data directories that are compacted into one.
MERGE_FACTOR = 4

_BUCKET = "key_bucket"


@dataclass(frozen=True)
class _TableVersion:
    """A table snapshot: its data directories, oldest first, and their tombstone key columns."""

    schema_json: dict
    partition_by: list[str]
    number: int
    folders: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    #: If positive, files are hash-bucketed on ``partition_by`` instead of partitioned by value.
    buckets: int = 0

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json).toNullable()

    def schema_of(self, columns: Sequence[str]) -> StructType:
        return StructType([self.schema[name] for name in columns])

    def dividers(self, columns: Sequence[str]) -> list[str]:
        """Return the physical partition columns for files with the given columns.

        Files are partitioned only if ``columns`` includes all of ``partition_by`` and at least one
        data column remains.
        """
        if self.buckets:
            return [_BUCKET] if set(self.partition_by) <= set(columns) else []
        return self.partition_by if set(self.partition_by) < set(columns) else []

    def with_bucket(self, df: DataFrame) -> DataFrame:
        if self.dividers(df.columns) != [_BUCKET]:
            return df
        return df.withColumn(_BUCKET, pmod(xxhash64(*self.partition_by), self.buckets))


class StoredTable:
    """A versioned Parquet table stored under ``path``.

    A table created by this instance is either partitioned by ``partition_by``, which should have
    low cardinality, or hash-bucketed on ``bucket_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        if partition_by and bucket_by:
            raise ValueError("a table is divided by values or by a hash, not by both")
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._partition_by = list(partition_by or bucket_by)
        self._buckets = TABLE_BUCKETS.of(spark) if bucket_by else 0

    def __str__(self) -> str:
        return f"table {self._root}"

    def exists(self) -> bool:
        return self._entry(1).exists()

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        version = self._current()
        return self._live_rows(version, version.folders).select(*version.schema.names)

    def rows_like(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows that match ``batch_df`` on the table's partition or bucket columns.

        Only the matching partitions are scanned. Null keys never match.
        """
        version = self._current()
        lookup_cols = version.partition_by
        partition_cols = version.dividers(version.schema.names)
        if not lookup_cols:
            raise ValueError(f"{self} is not divided")
        lookup_df = (
            batch_df.select(*lookup_cols).to(version.schema_of(lookup_cols)).dropna()
        )
        partition_values = (
            version.with_bucket(lookup_df)
            .agg(*map(collect_set, partition_cols))
            .first()
        )
        df = self._live_rows(
            version, version.folders, lookup_df if version.buckets else None
        )
        for name, values in zip(partition_cols, partition_values):
            df = df.filter(col(name).isin(values))
        if version.buckets:
            df = df.join(lookup_df.distinct(), lookup_cols, "left_semi")
        return df.select(*version.schema.names)

    def create(self, df: DataFrame) -> None:
        if self.exists():
            raise TableExistsError(f"{self} already exists")
        self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if it does not exist."""
        empty_version = _TableVersion(
            df.schema.jsonValue(),
            self._partition_by,
            self._last_number(),
            buckets=self._buckets,
        )
        self._publish(self._write(df, empty_version), after=empty_version)

    def append(self, df: DataFrame) -> None:
        if not self.exists():
            self.replace(df)
            return
        version = self._current()
        check_columns(version.schema.names, df.columns)
        version = self._compacted(version, version.keys)
        self._publish(self._write(df, version), after=version)

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append only rows with new keys. Rows with the same key must be in the same partition."""
        if self.exists():
            df = df.join(self.rows_like(df).select(key), key, "left_anti")
        self.append(df)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], delete: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose key is in ``df`` or ``delete``, then insert ``df``."""
        version = self._current()
        check_keys(keys, target=version.schema.names, batch=df.columns)
        check_columns(version.schema.names, df.columns)
        version = replace(self._compacted(version, list(keys)), keys=list(keys))
        folder = self._write(df, version)
        # Read the keys back from the written files to avoid recomputing the batch.
        tombstones = self._rows(version, folder).select(*keys)
        if delete is not None:
            tombstones = tombstones.unionByName(
                delete.select(*keys).to(version.schema_of(keys))
            )
        self._write_markers(tombstones, version, folder)
        self._publish(folder, after=version)

    def merge(
        self, df: DataFrame, keys: Sequence[str], delete: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, or create the table from it if the table does not exist."""
        if self.exists():
            self.upsert(df, keys, delete)
        else:
            self.replace(df)

    def has_staged(self) -> bool:
        """Return whether an interrupted write left a staged manifest that is not yet superseded."""
        return bool((self._root / "staging").names())

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted directories for a retention job to delete between runs."""
        data_dir = self._root / "data"
        live_folders = self._current().folders
        return [
            str(data_dir / name)
            for name in data_dir.names()
            if name not in live_folders
        ]

    def _live_rows(
        self,
        version: _TableVersion,
        folders: Sequence[str],
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows not deleted by a later tombstone.

        If ``lookup_df`` is given, a Bloom filter drops most non-matching rows before any shuffle.
        """
        df = _union_with_batch_index(
            [self._rows(version, folder) for folder in folders], start=0
        )
        if lookup_df is not None:
            df = bloom_semi_join(df, lookup_df, lookup_df.columns)
        if not version.keys or len(folders) == 1:
            return df.drop("_batch")
        tombstones = _union_with_batch_index(
            [self._markers(version, folder) for folder in folders[1:]], start=1
        )
        # Include the partition columns in the join so partition filters also prune the tombstones.
        join_keys = dict.fromkeys([*version.keys, *version.dividers(version.keys)])
        join_conditions = [df[name] == tombstones[name] for name in join_keys]
        join_conditions.append(df["_batch"] < tombstones["_batch"])
        return df.join(tombstones, join_conditions, "left_anti").drop("_batch")

    def _compacted(self, version: _TableVersion, keys: list[str]) -> _TableVersion:
        """Compact batches to keep reads cheap and all tombstones on the same key columns."""
        start = (
            0
            if version.keys not in ([], keys)
            else self._first_outgrown(version.folders)
        )
        retained = version.folders[:start]
        to_compact = version.folders[start:]
        if not to_compact:
            return version
        compacted = self._write(
            self._live_rows(version, to_compact).hint("rebalance"), version
        )
        if retained and version.keys:
            tombstones = _union(
                [self._markers(version, folder) for folder in to_compact]
            )
            self._write_markers(tombstones, version, compacted)
        return replace(
            version,
            folders=[*retained, compacted],
            keys=version.keys if retained else [],
        )

    def _first_outgrown(self, folders: Sequence[str]) -> int:
        """Return the index at which compaction starts, or ``len(folders)`` if none is needed.

        Starting at the oldest directory that is small relative to the later ones limits write
        amplification.
        """
        if len(folders) >= MERGE_FACTOR:
            sizes = [(self._root / f"data/{folder}").size() for folder in folders]
            for start in range(len(folders) - MERGE_FACTOR + 1):
                if sum(sizes[start:]) >= (MERGE_FACTOR - 1) * sizes[start]:
                    return start
        return len(folders)

    def _rows(self, version: _TableVersion, folder: str) -> DataFrame:
        return self._read_files(version, version.schema.names, f"{folder}/rows")

    def _markers(self, version: _TableVersion, folder: str) -> DataFrame:
        is_upsert = (self._root / f"data/{folder}/deleted").exists()
        return self._read_files(
            version, version.keys, *[f"{folder}/deleted"] * is_upsert
        )

    def _read_files(
        self, version: _TableVersion, columns: Sequence[str], *folders: str
    ) -> DataFrame:
        schema = version.schema_of(columns)
        if version.dividers(columns) == [_BUCKET]:
            schema.add(StructField(_BUCKET, LongType()))
        paths = [f"{self._root}/data/{folder}" for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, version: _TableVersion) -> str:
        folder = uuid4().hex
        self._write_files(df.to(version.schema), version, f"{folder}/rows")
        return folder

    def _write_markers(
        self, keys: DataFrame, version: _TableVersion, folder: str
    ) -> None:
        self._write_files(keys.dropna().distinct(), version, f"{folder}/deleted")

    def _write_files(self, df: DataFrame, version: _TableVersion, folder: str) -> None:
        partition_cols = version.dividers(df.columns)
        if partition_cols:
            df = version.with_bucket(df).hint("rebalance", *partition_cols)
        df.write.partitionBy(partition_cols).parquet(f"{self._root}/data/{folder}")

    def _publish(self, folder: str, after: _TableVersion) -> None:
        version = replace(
            after, number=after.number + 1, folders=[*after.folders, folder]
        )
        staging_dir = self._root / "staging"
        # Move manifests of interrupted writes to their data directories so they are never committed.
        for stale_name in staging_dir.names():
            (staging_dir / stale_name).rename(
                self._root / f"data/{stale_name}/superseded.json"
            )
        (staging_dir / folder).write_text(json.dumps(asdict(version)))
        self._commit(staging_dir / folder, version.number)

    def _commit(self, staged_manifest: SharedPath, version_number: int) -> None:
        if self._entry(version_number).exists():
            raise RuntimeError(f"{self} was changed by another writer")
        staged_manifest.rename(self._entry(version_number))

    def _current(self) -> _TableVersion:
        version_number = self._last_number()
        if not version_number:
            raise MissingTableError(f"{self} does not exist")
        return _TableVersion(**json.loads(self._entry(version_number).read_text()))

    def _last_number(self) -> int:
        """Find the latest version number by exponential search to avoid listing a long log."""
        low, high = 0, 1
        while self._entry(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._entry(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def _entry(self, version_number: int) -> SharedPath:
        return self._root / f"log/{version_number:010d}.json"


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _union_with_batch_index(dfs: Sequence[DataFrame], start: int) -> DataFrame:
    return _union([df.withColumn("_batch", lit(i)) for i, df in enumerate(dfs, start)])
