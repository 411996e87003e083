"""A common write interface for database and file-based target tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, Protocol, get_args

from pyspark.sql import DataFrame

from georollup.scratch import materialize, scratch_scope

WriteMode = Literal["create", "upsert", "append"]
WRITE_MODES = get_args(WriteMode)


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class MissingTableError(RuntimeError):
    """Raised when reading or modifying a table that does not exist."""


class Target(Protocol):
    """A table with atomic writes. Columns are matched by name."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``; raise :class:`TableExistsError` if it exists."""

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicate keys, creating the table if needed."""

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Delete existing rows whose key is in ``df``, then insert ``df``."""


def check_target(target: Target, mode: str) -> None:
    """Validate the write mode against the target so that a job can fail fast."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
        )
    if mode == "create" and target.exists():
        raise TableExistsError(f"{target} already exists")
    if mode == "upsert" and not target.exists():
        raise MissingTableError(f"{target} does not exist")


def write(df: DataFrame, target: Target, mode: WriteMode, keys: Sequence[str]) -> None:
    """Write ``df`` to ``target`` in the given mode. ``keys`` is only used for upserts."""
    check_target(target, mode)
    if mode == "create":
        target.create(df)
    elif mode == "append":
        target.append(df)
    else:
        target.upsert(df, keys)


def bulk_load(df: DataFrame, staging_table: Target) -> None:
    """Load ``df`` into a new table via files in a temporary shared directory.

    The data is fully materialized before the table is written, so a failed job leaves no partial
    data in it. If the table already exists, raise :class:`TableExistsError` without modifying it.
    """
    check_target(staging_table, "create")
    with scratch_scope(df.sparkSession):
        staging_table.create(materialize(df))
