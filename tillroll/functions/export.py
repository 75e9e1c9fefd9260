"""Encodings for values written to keyed stores.

A keyed store takes fixed-point numbers, text and integers but no NaN or
infinity. These expressions pick the encoding per column type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import EXPORT_DECIMAL

# Magnitude from which a double no longer fits decimal(38, 18).
DECIMAL_LIMIT = 1e20

# ISO 8601 layout for timestamps; a zero fraction is dropped afterwards.
_ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def finite_or_null(col: Column) -> Column:
    """The value, or null where it is NaN, +infinity or -infinity."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def to_fixed_decimal(col: Column) -> Column:
    """A double as ``decimal(38, 18)``.

    The value's shortest round-trip decimal form is rounded half-up to 18
    places. NaN and infinities become null; a magnitude of 1e20 or more
    raises, because it cannot be stored without losing digits.
    """
    finite = finite_or_null(col)
    return F.when(
        F.abs(finite) >= F.lit(DECIMAL_LIMIT),
        F.raise_error(
            F.concat(
                F.lit("value does not fit decimal(38,18): "),
                finite.cast(T.StringType()),
            )
        ).cast(EXPORT_DECIMAL),
    ).otherwise(finite.cast(EXPORT_DECIMAL))


def timestamp_text(col: Column) -> Column:
    """ISO 8601 text of a timestamp in UTC, with microseconds only when non-zero."""
    utc = F.to_utc_timestamp(col, F.current_timezone())
    text = F.date_format(utc, _ISO_TIMESTAMP)
    return F.regexp_replace(text, r"\.000000$", "")


def export_value(col: Column, data_type: T.DataType) -> Column:
    """Encode one column for a keyed store according to its type.

    Floats become fixed-point decimals; integers, booleans, decimals and text
    stay as they are; dates and timestamps become ISO text; anything else
    (arrays, maps, structs, binary) becomes its string form.
    """
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return to_fixed_decimal(col.cast(T.DoubleType()))
    if isinstance(
        data_type,
        (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType, T.DecimalType, T.StringType),
    ):
        return col
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(data_type, T.TimestampNTZType):
            return F.regexp_replace(F.date_format(col, _ISO_TIMESTAMP), r"\.000000$", "")
        return timestamp_text(col)
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast(T.StringType())


def sparse_item(*columns: str) -> Column:
    """A JSON object with the named columns, leaving out the ones that are null.

    Zero and empty values are kept; only nulls are omitted, as a keyed store
    stores no attribute for an absent value.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "true"})
