"""Key expressions for keyed tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def label_missing(col: Column, label: str) -> Column:
    """Replace a null or empty key with ``label``.

    Only null and the empty string count as missing: a single space,
    ``'UNKNOWN'``, ``'0'`` or ``'false'`` stay real keys. Non-text keys are
    written as text first.
    """
    text = col.cast(T.StringType())
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(label))
