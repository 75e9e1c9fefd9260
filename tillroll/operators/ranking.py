"""Ranking: number rows within groups, and the best-selling products per region.

Two strategies, chosen by what the caller needs:

* Top-k per group (``k`` small): ``row_number`` over a window followed by a
  ``rank <= k`` filter. Catalyst plans this as ``WindowGroupLimit`` on both
  sides of the shuffle, so every task sends at most ``k`` rows per group and
  a hot group never reaches one task whole.
* A full numbering (every row of every group): a window partitioned by the
  group would put a whole group - a region may hold a third of all
  products - into one task. :func:`number_rows` instead range-partitions on
  (group, order), numbers rows inside each slice and adds the count of the
  same group's rows in earlier slices. Only a table of per-slice counts,
  at most slices + groups rows, is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import shared_work_dir


def product_order() -> list[Column]:
    """Best seller first: units descending with nulls last, then id and name by code point."""
    return [
        F.col("units_sold").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    ]


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: 1, 2, 3... within each ``partition_by`` group in ``order``.

    ``partition_by`` plus ``order`` must identify a row, so the numbering is
    fully determined. Null group values form a group of their own.

    The rows are range-partitioned on (group, order) and sorted inside each
    slice; the slice index and the position in the slice are written once
    to a checkpoint in the shared work folder, so the numbers survive lost
    executors and re-execution. A small table of per-(slice, group) counts gives each
    slice the number of the group's rows that precede it.
    """
    spec = [F.col(c).asc_nulls_last() for c in partition_by] + list(order)
    shared_work_dir(df.sparkSession)
    sliced = (
        df.repartitionByRange(*spec)
        .sortWithinPartitions(*spec)
        .withColumn("__slice", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    group_alias = [f"__g{i}" for i in range(len(partition_by))]
    counts = sliced.groupBy(
        "__slice", *[F.col(c).alias(a) for c, a in zip(partition_by, group_alias)]
    ).agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    earlier = Window.partitionBy(*group_alias).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__slice",
        *group_alias,
        "__first",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
    )
    condition = sliced["__slice"] == offsets["__slice"]
    for column, alias in zip(partition_by, group_alias):
        condition = condition & sliced[column].eqNullSafe(offsets[alias])
    joined = sliced.join(offsets, condition, "inner")
    number = (F.col("__before") + F.col("__pos") - F.col("__first") + F.lit(1)).cast(T.IntegerType())
    return joined.select(*[sliced[c] for c in df.columns], number.alias(name))


def top_k_within(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1 to ``k``.

    The filter sits directly on ``row_number`` so Catalyst inserts a group
    limit before the shuffle.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)


def rank_products(product_totals: DataFrame) -> DataFrame:
    """Number every product total within its region, best seller first, with no ties."""
    return number_rows(product_totals, product_order(), partition_by=("region",), name="rank")


def top_products(product_totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling product totals per region with their rank."""
    return top_k_within(product_totals, product_order(), ("region",), k)


def top_products_by_region(sales: DataFrame, k: int = 5) -> DataFrame:
    """Product totals of canonical sales rows, then the ``k`` best sellers per region."""
    totals = sales.groupBy("region", "product_id", "product_name").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("total_amount").alias("total_revenue"),
    )
    return top_products(totals, k)


def abc_classes(sales: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Products in order of units sold with their running total and class A, B or C.

    A product is in class A while the products before it carry less than
    ``a_percent`` of all positive units, in B while they carry less than
    ``b_percent``, else in C. Products without positive units are in C.

    The products are range-partitioned by rank; counts and sums per slice give
    each slice what precedes it, so no task sees more than its own slice.
    """
    shared_work_dir(sales.sparkSession)
    order = [F.col("units_sold").desc_nulls_last(), F.col("product_id").asc()]
    totals = sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    sliced = totals.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()).checkpoint()
    positive = F.greatest("units_sold", F.lit(0))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # a row per slice, not per product
    before = sliced.groupBy("slice").agg(F.count("*").alias("products"), F.sum(positive).alias("units")).select(
        "slice",
        F.coalesce(F.sum("products").over(earlier), F.lit(0)).alias("products_before"),
        F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("units_before"),
        F.sum("units").over(Window.partitionBy()).alias("all_units"),
    )
    so_far = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = sliced.join(before, "slice").select(
        "product_id",
        "units_sold",
        (F.col("products_before") + F.count("*").over(so_far)).alias("position"),
        (F.col("units_before") + F.sum(positive).over(so_far)).alias("cumulative_units"),
        "all_units",
    )
    sold_before = (F.col("cumulative_units") - F.col("units_sold")) * 100
    abc = (
        F.when(F.coalesce(F.col("units_sold") <= 0, F.lit(True)), "C")
        .when(sold_before < F.col("all_units") * a_percent, "A")
        .when(sold_before < F.col("all_units") * b_percent, "B")
        .otherwise("C")
    )
    return placed.select("product_id", "units_sold", "position", "cumulative_units", abc.alias("abc_class"))
