"""Column expressions that turn feed values into canonical numbers and text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and behaves the same with ANSI mode on or off: values that do
not convert become null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space stripped from both ends of a text value before it is parsed.
_BLANKS = " \t\r\n\f"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The special floating-point words a feed may spell out.
SPECIAL_FLOAT_TEXT = r"^(?i)[+-]?(nan|inf|infinity)$"
# A whole number with an optional fraction that is dropped, never rounded.
WHOLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def trimmed(col: Column) -> Column:
    """The text value without surrounding white space."""
    return F.trim(col, F.lit(_BLANKS))


def text_to_double(col: Column) -> Column:
    """Parse text as a double.

    ``' 18.90 '``, ``'-3'``, ``'123.45e0'``, ``'NaN'`` and ``'Infinity'``
    convert; currency signs, decimal or thousands commas, words and empty
    strings give null.
    """
    text = trimmed(col)
    return F.when(
        text.rlike(DECIMAL_TEXT) | text.rlike(SPECIAL_FLOAT_TEXT),
        text.try_cast(T.DoubleType()),
    )


def text_to_whole_number(col: Column) -> Column:
    """Parse text as a 64-bit whole number, truncating any fraction toward zero.

    ``'2.0'`` gives 2, ``'1.7'`` gives 1, ``'-0.5'`` gives 0 and ``' 3'`` gives
    3. Exponents, letters, empty strings and values outside the 64-bit range
    give null. The fraction is cut off as text, so large integers never pass
    through a double.
    """
    text = trimmed(col)
    integer_part = F.regexp_replace(text, r"^([+-]?)([0-9]*)(\.[0-9]*)?$", "$10$2")
    return F.when(text.rlike(WHOLE_TEXT), integer_part.try_cast(T.LongType()))


def to_double(col: Column, source_type: T.DataType) -> Column:
    """Convert a column of any type to double; text is parsed with :func:`text_to_double`."""
    if isinstance(source_type, T.StringType):
        return text_to_double(col)
    if isinstance(source_type, T.DoubleType):
        return col
    return col.try_cast(T.DoubleType())


def to_whole_number(col: Column, source_type: T.DataType) -> Column:
    """Convert a column of any type to a 64-bit integer, truncating fractions.

    Text goes through :func:`text_to_whole_number`; floating values that are
    NaN or out of range become null.
    """
    if isinstance(source_type, T.StringType):
        return text_to_whole_number(col)
    if isinstance(source_type, T.LongType):
        return col
    return col.try_cast(T.LongType())


def to_text(col: Column, source_type: T.DataType) -> Column:
    """Convert a column to text; integers become plain decimal digits."""
    if isinstance(source_type, T.StringType):
        return col
    return col.cast(T.StringType())
