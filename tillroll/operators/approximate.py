"""Approximate aggregates with bounded memory, for feeds too large to count exactly every run.

* Distinct products per region: HyperLogLog++ (``approx_count_distinct``).
* Amount quantiles per category: Greenwald-Khanna summaries
  (``percentile_approx``).
* Best sellers per region: products are counted in a fixed number of buckets
  first, and only those in buckets that hold a notable share of a region's
  units are counted one by one. The rest, nearly all of a long tail, never
  enters the aggregation or its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ranking import top_k_within


def approx_distinct_products(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-null product ids per region (null region is a region)."""
    return sales.groupBy("region").agg(
        F.approx_count_distinct("product_id", rsd=relative_error).cast(T.DoubleType()).alias("distinct_products")
    )


def approx_amount_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of line amounts per category.

    Only amounts that are neither null nor NaN count; a category without
    any is left out. The rank error is at most ``1 / accuracy`` of the
    category's count.
    """
    amount = F.col("total_amount")
    usable = sales.where(amount.isNotNull() & ~F.isnan(amount))
    quantiles = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (
        usable.groupBy("category")
        .agg(quantiles.alias("__q"))
        .select("category", *[F.col("__q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_top_products(sales: DataFrame, k: int = 5, max_error: float = 0.001, buckets: int = 8192) -> DataFrame:
    """The ``k`` best-selling product ids per region, as far as they carry ``max_error`` of its units.

    Rows with null or non-positive quantity are ignored; a null product id
    competes like any other. A bucket sells at least as much as any product
    in it, so every product with ``max_error`` of a region's units lies in a
    bucket that has as much. Those buckets are at most ``buckets`` rows however
    many products and regions there are. ``units_sold`` is exact; a region can
    show other products, or fewer, only in places held by less than
    ``max_error`` of its units.
    """
    positive = sales.where(F.col("quantity") > 0).select(
        "region", "product_id", "quantity", F.pmod(F.xxhash64("product_id"), F.lit(buckets)).alias("bucket")
    )
    counted = positive.groupBy("region", "bucket").agg(F.sum("quantity").alias("units"))
    share = F.col("units") / F.sum("units").over(Window.partitionBy("region"))  # at most one row per bucket
    notable = counted.withColumn("share", share).where(F.col("share") >= max_error).select("bucket").distinct()
    totals = (
        positive.join(F.broadcast(notable), "bucket", "left_semi")
        .groupBy("region", "product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    order = [F.col("units_sold").desc(), F.col("product_id").asc_nulls_last()]
    return top_k_within(totals, order, ("region",), k).select("region", "product_id", "units_sold", "rank")
