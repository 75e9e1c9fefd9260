"""Chart data: ordered report tables and the region-by-category matrix.

Charts follow spreadsheet conventions rather than SQL ones: null and NaN are
both "missing" and sort after every number in either direction, a missing
cell of the matrix is 0, and rows without a label are left out of the matrix.
A chart has one bar per label, so its table is as small as the number of
distinct labels; positions are numbered by one window over that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labels that the region-by-category grid can have as columns.
MOST_COLUMNS = 5000


def _missing_last(value: str, descending: bool) -> list[Column]:
    """Order on a double measure with null and NaN after every number."""
    usable = F.nanvl(F.col(value), F.lit(None).cast(T.DoubleType()))
    return [usable.desc_nulls_last() if descending else usable.asc_nulls_last()]


def margin_by_category(summary: DataFrame) -> DataFrame:
    """Mean margin per category as the plain mean of its regional mean margins.

    Every region counts once whatever its number of sales, so this is not the
    row-level mean. The null category is dropped; null and NaN regional
    means are skipped, and a category with none left gets null.
    """
    margin = F.col("avg_profit_margin")
    return (
        summary.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.avg(F.when(~F.isnan(margin), margin)).alias("avg_profit_margin"))
    )


def with_position(df: DataFrame, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Number the rows of a chart table 1, 2, ... in ``order`` as ``position``, put first.

    The table holds one row per label, so a single ordered window is the
    cheapest plan; tables that grow with the data use
    :func:`tillroll.operators.ranking.number_rows` instead.
    """
    position = F.row_number().over(Window.orderBy(*order)).cast(T.LongType())
    return df.select(position.alias("position"), *columns)


def category_sales_report(category_sales: DataFrame) -> DataFrame:
    """Total sales per category, largest first; null and NaN totals last; ties by category."""
    order = _missing_last("total_sales", descending=True) + [F.col("category").asc_nulls_last()]
    return with_position(category_sales, order, ["category", "total_sales"])


def category_margin_report(category_margins: DataFrame) -> DataFrame:
    """Mean margin per category, highest first; missing values last; ties by category."""
    order = _missing_last("avg_profit_margin", descending=True) + [F.col("category").asc_nulls_last()]
    return with_position(category_margins, order, ["category", "avg_profit_margin"])


def region_quantity_report(region_summary: DataFrame) -> DataFrame:
    """Units per region, smallest first; missing quantities last; ties by region, null last."""
    order = [F.col("total_quantity").asc_nulls_last(), F.col("region").asc_nulls_last()]
    return with_position(region_summary, order, ["region", "total_quantity", "total_sales"])


def matrix_labels(long_sales: DataFrame, column: str = "category") -> list[str]:
    """The distinct non-null labels of ``column`` in code-point order.

    These become column names of the matrix, so they are part of its schema
    and have to be known when the plan is built. More than ``MOST_COLUMNS`` are
    refused; the long form takes any number.
    """
    rows = long_sales.where(F.col(column).isNotNull()).select(column).distinct().limit(MOST_COLUMNS + 1).collect()
    if len(rows) > MOST_COLUMNS:
        raise ValueError(f"a grid has at most {MOST_COLUMNS} columns; use the long form for more labels")
    return sorted(str(r[0]) for r in rows)


def column_names(labels: Sequence[str], taken: Sequence[str] = ("region",)) -> list[str]:
    """A column name for each label, unique whatever the case.

    A label is its own name; an empty one becomes ``no_label``. Where the name
    is taken already, case aside, the label gets the first free number from 2
    on: ``BOOKS, Books`` become ``BOOKS, Books_2``.
    """
    used, names = {name.lower() for name in taken}, []
    for label in labels:
        name, number = label or "no_label", 1
        while name.lower() in used:
            number += 1
            name = f"{label or 'no_label'}_{number}"
        used.add(name.lower())
        names.append(name)
    return names


def sales_matrix(long_sales: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Pivot long-form (region, category, total_sales) into one row per region.

    Rows without a region or category are dropped; a cell with no sales, or
    whose total is null or NaN, is 0. Regions ascend; the category columns
    follow ``categories`` or, by default, every label present in code-point
    order. Labels that differ only in case stay separate columns, named by
    ``column_names``.
    """
    labelled = long_sales.where(F.col("region").isNotNull() & F.col("category").isNotNull())
    labels = list(categories) if categories is not None else matrix_labels(labelled)
    if not labels:
        grid = labelled.select("region").distinct()
    else:
        cell = F.nanvl(F.col("total_sales").cast(T.DoubleType()), F.lit(0.0))
        grid = labelled.groupBy("region").pivot("category", labels).agg(F.sum(cell))
        places = [f"cell_{place}" for place in range(len(labels))]
        cells = (F.coalesce(place, F.lit(0.0)).alias(name) for place, name in zip(places, column_names(labels), strict=True))
        grid = grid.toDF("region", *places).select("region", *cells)
    # One row per region: the grid is as small as the region labels, so it is
    # sorted in a single partition rather than range-partitioned.
    return grid.coalesce(1).sortWithinPartitions(F.col("region").asc())


def bounded_rows(
    df: DataFrame,
    n: int = 20_000,
    columns: Sequence[str] | None = None,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """At most ``n`` rows of ``columns`` in a fixed order.

    Spark plans this as a per-task top-``n`` followed by one merge of at most
    ``n`` rows per task, so the full table is never sorted in one place.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    limited = ordered.limit(n)
    return limited.select(*columns) if columns else limited
