"""Map a sales feed's column names and types onto the canonical schema.

Feeds name the same measure differently (``sale_amount``, ``sale_total``,
``qty``...) and store it as text or numbers. Each canonical column takes the
first alias present in the feed, matched regardless of case; a null value in
that column stays null and never falls through to a lower alias. A feed with
none of the aliases gets a constant default. ``category`` has no alias and no
default: a feed without it cannot be reported on.

The result is one projection over the feed, so Catalyst prunes the unused
source columns from the scan and fuses the conversions into whole-stage code.
No row is dropped or added.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import to_double, to_text, to_whole_number
from tillroll.schema import (
    AMOUNT_ALIASES,
    CANONICAL_COLUMNS,
    DEFAULT_AMOUNT,
    DEFAULT_MARGIN,
    DEFAULT_PRODUCT_ID,
    DEFAULT_PRODUCT_NAME,
    DEFAULT_QUANTITY,
    DEFAULT_REGION,
    MARGIN_ALIASES,
    PRODUCT_ID_ALIASES,
    PRODUCT_NAME_ALIASES,
    PROFIT_ALIASES,
    QUANTITY_ALIASES,
    REGION_ALIASES,
    STALE_MARGIN_ALIASES,
)


class MissingColumnError(ValueError):
    """A feed lacks a column the reports cannot do without."""


def find_column(df: DataFrame, aliases: Sequence[str]) -> str | None:
    """The feed's name for the first alias present, matched regardless of case."""
    by_lower: dict[str, str] = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    exact = set(df.columns)
    for alias in aliases:
        if alias in exact:
            return alias
        if alias.lower() in by_lower:
            return by_lower[alias.lower()]
    return None


def _column(df: DataFrame, name: str) -> tuple[Column, T.DataType]:
    field = next(f for f in df.schema.fields if f.name == name)
    return F.col(f"`{name}`"), field.dataType


def resolve_total_amount(df: DataFrame) -> Column:
    """Line revenue as a double from the first amount alias, else 0.0."""
    name = find_column(df, AMOUNT_ALIASES)
    if name is None:
        return F.lit(DEFAULT_AMOUNT)
    col, dtype = _column(df, name)
    return to_double(col, dtype)


def resolve_quantity(df: DataFrame) -> Column:
    """Units as a whole number from the first quantity alias, else 1 so that sums count rows."""
    name = find_column(df, QUANTITY_ALIASES)
    if name is None:
        return F.lit(DEFAULT_QUANTITY).cast(T.LongType())
    col, dtype = _column(df, name)
    return to_whole_number(col, dtype)


def resolve_profit_margin(df: DataFrame, total_amount: Column | None = None) -> Column:
    """Margin in percent of the line amount.

    ``profit_margin`` is taken as it is. Otherwise absolute ``profit`` is
    turned into a percentage of the resolved amount, dividing by 1 where the
    amount is exactly zero. Otherwise the stale ``margin`` column is taken
    unscaled, and without any of them the margin is 0.0.
    """
    name = find_column(df, MARGIN_ALIASES)
    if name is not None:
        col, dtype = _column(df, name)
        return to_double(col, dtype)
    name = find_column(df, PROFIT_ALIASES)
    if name is not None:
        col, dtype = _column(df, name)
        amount = resolve_total_amount(df) if total_amount is None else total_amount
        divisor = F.when(amount == F.lit(0.0), F.lit(1.0)).otherwise(amount)
        return to_double(col, dtype) * F.lit(100.0) / divisor
    name = find_column(df, STALE_MARGIN_ALIASES)
    if name is not None:
        col, dtype = _column(df, name)
        return to_double(col, dtype)
    return F.lit(DEFAULT_MARGIN)


def _text_or_default(df: DataFrame, aliases: Sequence[str], default: str) -> Column:
    name = find_column(df, aliases)
    if name is None:
        return F.lit(default)
    col, dtype = _column(df, name)
    return to_text(col, dtype)


def resolve_region(df: DataFrame) -> Column:
    """Region label as text from ``region`` or ``sale_region``, else ``'UNKNOWN'``."""
    return _text_or_default(df, REGION_ALIASES, DEFAULT_REGION)


def resolve_product_id(df: DataFrame) -> Column:
    """Product key as text from ``product_id``, else the sale id, else ``'UNKNOWN_PRODUCT'``.

    With the sale id standing in, product rankings rank single sales.
    """
    return _text_or_default(df, PRODUCT_ID_ALIASES, DEFAULT_PRODUCT_ID)


def resolve_product_name(df: DataFrame) -> Column:
    """Product name as text from ``product_name`` or ``item_name``, else ``'UNKNOWN_NAME'``."""
    return _text_or_default(df, PRODUCT_NAME_ALIASES, DEFAULT_PRODUCT_NAME)


def resolve_category(df: DataFrame) -> Column:
    """The ``category`` column as it is stored; raises when the feed has none."""
    name = find_column(df, ("category",))
    if name is None:
        raise MissingColumnError(
            "sales feed has no 'category' column; columns present: " + ", ".join(df.columns)
        )
    return F.col(f"`{name}`")


def canonical_columns(df: DataFrame) -> dict[str, Column]:
    """The canonical column expressions for a feed, in canonical order."""
    category = resolve_category(df)
    total_amount = resolve_total_amount(df)
    return {
        "category": category,
        "region": resolve_region(df),
        "product_id": resolve_product_id(df),
        "product_name": resolve_product_name(df),
        "total_amount": total_amount,
        "quantity": resolve_quantity(df),
        "profit_margin": resolve_profit_margin(df, total_amount),
    }


def normalize_sales(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Canonical sales rows of a feed: the seven canonical columns, one row per input row.

    ``keep`` names feed columns to carry along after the canonical ones (for
    example ``sold_at`` for time-based reports); they are matched regardless
    of case and keep their feed name.
    """
    exprs = canonical_columns(df)
    projection = [expr.alias(name) for name, expr in exprs.items()]
    for wanted in keep:
        name = find_column(df, (wanted,))
        if name is None:
            raise MissingColumnError(f"sales feed has no '{wanted}' column to keep")
        if name.lower() not in CANONICAL_COLUMNS:
            projection.append(F.col(f"`{name}`"))
    return df.select(*projection)


def column_sources(df: DataFrame) -> dict[str, str | None]:
    """Which feed column feeds each canonical column; None where a default is used.

    For ``profit_margin`` this is ``profit_margin``, else ``profit``, else
    ``margin``. Depends on the column names only.
    """
    margin = (
        find_column(df, MARGIN_ALIASES)
        or find_column(df, PROFIT_ALIASES)
        or find_column(df, STALE_MARGIN_ALIASES)
    )
    return {
        "category": find_column(df, ("category",)),
        "region": find_column(df, REGION_ALIASES),
        "product_id": find_column(df, PRODUCT_ID_ALIASES),
        "product_name": find_column(df, PRODUCT_NAME_ALIASES),
        "total_amount": find_column(df, AMOUNT_ALIASES),
        "quantity": find_column(df, QUANTITY_ALIASES),
        "profit_margin": margin,
    }
