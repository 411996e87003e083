"""Corpus readers and column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    spark_partition_id,
    transform,
    xxhash64,
)

from georollup.scratch import materialize
from georollup.sources.files import SharedPath

#: Matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Minimum on-disk size that justifies a separate task.
_BYTES_PER_TASK = 2 << 20


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` from a corpus directory.

    Spark cannot split a row group, and processing a text costs far more than copying it. So a
    corpus whose row groups would leave most cores idle is repartitioned evenly and materialized.
    """
    path = f"{source}/documents.parquet"
    cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    if 2 * len(docs.inputFiles()) >= cores:
        return docs
    num_partitions = min(cores, SharedPath(spark, path).size() // _BYTES_PER_TASK)
    if (
        num_partitions <= 2
        or 2 * docs.select(spark_partition_id()).distinct().count() >= num_partitions
    ):
        return docs
    return materialize(docs.repartition(num_partitions))


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels, which cover a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{source}/labels.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def to_hex(number: Column, digits: int) -> Column:
    return lower(lpad(F.hex(number), digits, "0"))


def in_fold(fold: int, folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression inside a ``transform`` or ``filter`` lambda is re-evaluated for every element,
    and the optimizer may inline a named column there.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def pack_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions, and add ``columns``."""
    working_cols = [column.alias(name) for name, column in columns.items()]
    return docs.select(F.struct("*").alias("doc"), *working_cols)


def unpack_documents(packed: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add ``columns``, replacing any columns of the same name."""
    doc_cols = [
        (
            columns.pop(name.lower()).alias(name.lower())
            if name.lower() in columns
            else col("doc")[name].alias(name)
        )
        for name in packed.schema["doc"].dataType.names
    ]
    return packed.select(
        *doc_cols, *[column.alias(name) for name, column in columns.items()]
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    packed = pack_documents(docs, fields=struct)
    names = packed.schema["fields"].dataType.names
    return unpack_documents(packed, **{name: col("fields")[name] for name in names})
