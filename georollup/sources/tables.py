"""Input table schemas and readers that validate against them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add, unix_micros
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from georollup.functions.prices import to_price

#: A directory containing each table as ``<name>.parquet``, or a mapping of names to DataFrames.
Source = str | Mapping[str, DataFrame]

_ID = LongType()
_TEXT = StringType()
_REAL = DoubleType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "places": _schema(
        place_id=_ID,
        navigation_path=_TEXT,
        latitude=_REAL,
        longitude=_REAL,
        place_type=_TEXT,
        place_category=_TEXT,
        place_group=_TEXT,
        place_name=_TEXT,
    ),
    "hotels": _schema(
        hotel_id=_ID,
        place_id=_ID,
        nightly_price=_REAL,
        stars=IntegerType(),
        latitude=_REAL,
        longitude=_REAL,
        hotel_name=_TEXT,
    ),
    "warehouse_prices": _schema(place_id=_ID, representative_nightly_price=_REAL),
    "price_corrections": _schema(place_id=_ID, representative_nightly_price=_REAL),
    "hotel_changes": _schema(
        change_id=_ID,
        hotel_id=_ID,
        op=_TEXT,
        place_id=_ID,
        nightly_price=_REAL,
        changed_at=_TIME,
        received_at=_TIME,
    ),
    "place_changes": _schema(
        change_id=_ID,
        place_id=_ID,
        op=_TEXT,
        navigation_path=_TEXT,
        latitude=_REAL,
        longitude=_REAL,
        changed_at=_TIME,
        received_at=_TIME,
    ),
    "rate_quotes": _schema(
        quote_id=_ID,
        hotel_id=_ID,
        place_id=_ID,
        stay_date=DateType(),
        price_text=_TEXT,
        price_decimal=DecimalType(12, 2),
        price_float=FloatType(),
        quoted_at=_TIME,
        received_at=_TIME,
    ),
}

#: Columns that also accept numeric strings.
_PRICE_COLUMNS = ("nightly_price", "representative_nightly_price")


def read_table(
    spark: SparkSession, source: Source, name: str, *columns: str
) -> DataFrame:
    """Read the given columns (by default, all declared columns), cast to their declared types."""
    if isinstance(source, Mapping):
        return conform_to_schema(source[name], name, columns)
    return conform_to_schema(
        spark.read.parquet(f"{source}/{name}.parquet"), name, columns
    )


def conform_to_schema(
    df: DataFrame, name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns; raise ``ValueError`` for a missing column or incompatible type."""
    expected_schema = SCHEMAS[name]
    actual_fields = {field.name.lower(): field for field in df.schema}
    select_exprs = []
    for column in columns or expected_schema.names:
        if column not in actual_fields:
            raise ValueError(f"{name} has no column {column}")
        cast_expr = _convert(actual_fields[column], expected_schema[column])
        if cast_expr is None:
            actual = actual_fields[column].dataType
            expected = expected_schema[column].dataType
            raise ValueError(
                f"{name}.{column} is {actual.simpleString()}, expected {expected.simpleString()}"
            )
        select_exprs.append(cast_expr.alias(column))
    return df.select(*select_exprs)


def is_integral_type(dtype: DataType) -> bool:
    return isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    )


def _convert(actual_field: StructField, expected_field: StructField) -> Column | None:
    column = col(actual_field.name)
    actual = actual_field.dataType
    expected = expected_field.dataType
    if actual == expected:
        return column
    if expected_field.name in _PRICE_COLUMNS and isinstance(
        actual, NumericType | StringType
    ):
        return to_price(column, actual)
    if isinstance(expected, FractionalType) and isinstance(actual, NumericType):
        return column.cast(expected)
    if isinstance(expected, IntegralType) and is_integral_type(actual):
        return column.cast(expected)
    if expected == _TIME and isinstance(actual, TimestampType):
        epoch = lit("1970-01-01").cast(_TIME)
        return timestamp_add("MICROSECOND", unix_micros(column), epoch)
    return None
