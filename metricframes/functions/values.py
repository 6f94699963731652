"""Column expressions for cleaning and casting values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
)

from metricframes.model import FIELD_TYPES


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite, returning null for null input.

    NaN returns false because Spark orders it above infinity.
    """
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null, as time-series stores do not support them."""
    return F.when(is_finite(value), value)


def gauge_number() -> Column:
    """Return a reading as a double: ``value_long``, else a finite ``value_double``, else null."""
    return F.coalesce(F.col("value_long").cast("double"), finite(F.col("value_double")))


def zero_below(value: Column, threshold: float) -> Column:
    """Replace ``value`` with 0 if its absolute value is below ``threshold``."""
    return F.when(F.abs(value) < threshold, 0.0).otherwise(value)


def value_columns(field_type: str, value: Column) -> list[Column]:
    """Build the four typed value columns, with ``value`` for ``field_type`` and null for the rest."""
    return [
        (value if name == field_type else F.lit(None))
        .cast(spark_type)
        .alias(f"value_{name}")
        for name, spark_type in FIELD_TYPES.items()
    ]


def typed_reading(value: Column, data_type: DataType) -> list[Column]:
    """Convert a gauge reading of any Spark type to the four value columns.

    Integers and booleans are preserved exactly, other numbers become finite doubles, nested values
    are serialised to JSON and everything else is cast to string.
    """
    if isinstance(data_type, IntegralType):
        return value_columns("long", value)
    if isinstance(data_type, FractionalType):
        return value_columns("double", finite(value.cast("double")))
    if isinstance(data_type, BooleanType):
        return value_columns("bool", value)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return value_columns("string", F.to_json(value, {"ignoreNullFields": "true"}))
    return value_columns("string", value)


def parse_strict_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign and no whitespace, returning null if invalid."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
