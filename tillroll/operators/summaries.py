"""Aggregates over canonical sales rows.

All of them are plain ``groupBy().agg()`` calls: Spark aggregates partially in
every task before the shuffle, so a hot key (one product with a tenth of all
rows, one region with a third) leaves each task as a single partial row and
never lands whole in one task. Group keys compare exactly: case, white space
and the empty string make separate groups and null is a group of its own.
Sums skip nulls, an all-null group is null and NaN propagates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def summary_by_category_region(sales: DataFrame) -> DataFrame:
    """Total sales, plain mean margin and total units per (category, region)."""
    return sales.groupBy("category", "region").agg(
        F.sum("total_amount").alias("total_sales"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        F.sum("quantity").alias("total_quantity"),
    )


def summary_by_region(sales: DataFrame) -> DataFrame:
    """Total units and total sales per region."""
    return sales.groupBy("region").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_amount").alias("total_sales"),
    )


def region_summary_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`summary_by_region` re-aggregated from a category-region summary.

    Same groups and totals (up to float rounding) without another scan of
    the sales rows.
    """
    return summary.groupBy("region").agg(
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_sales").alias("total_sales"),
    )


def product_totals_by_region(sales: DataFrame) -> DataFrame:
    """Units sold and revenue per (region, product_id, product_name).

    A product id seen under two names gives two rows.
    """
    return sales.groupBy("region", "product_id", "product_name").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("total_amount").alias("total_revenue"),
    )


def sales_by_category(summary: DataFrame) -> DataFrame:
    """Total sales per category from a category-region summary; the null category is kept."""
    return summary.groupBy("category").agg(F.sum("total_sales").alias("total_sales"))


def sales_by_region_category(sales: DataFrame) -> DataFrame:
    """Total sales per (region, category) in long form."""
    return sales.groupBy("region", "category").agg(F.sum("total_amount").alias("total_sales"))


def region_category_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`sales_by_region_category` taken from a category-region summary (same groups)."""
    return summary.select("region", "category", "total_sales")


def row_counts(tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """``(table_name, row_count)`` per named table; a table that was not produced counts 0.

    Each count is its own aggregate, so Spark counts from file metadata or
    partial counts without moving rows.
    """
    parts = []
    spark = None
    for name, df in tables.items():
        if df is None:
            continue
        spark = df.sparkSession
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    if spark is None:
        raise ValueError("row_counts needs at least one produced table")
    missing = [name for name, df in tables.items() if df is None]
    if missing:
        schema = T.StructType(
            [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
        )
        parts.append(spark.createDataFrame([(name, 0) for name in missing], schema))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def summary_history(sales: DataFrame, arrival: str = "ingested_at") -> DataFrame:
    """The category-region summary as it stood at the end of every calendar month of arrival.

    Each month's sums are formed once and added up over the months, so a row of
    sales counts in every summary from the month it arrived. Months without
    arrivals repeat the month before.
    """
    month = F.trunc(F.col(arrival).cast(T.DateType()), "month")
    latest = F.lit(sales.agg(F.trunc(F.max(arrival).cast(T.DateType()), "month")).first()[0]).cast(T.DateType())
    arrived = sales.where(F.col(arrival).isNotNull()).groupBy("category", "region", month.alias("month")).agg(
        F.sum("total_amount").alias("amount"),
        F.sum("profit_margin").alias("margins"),
        F.count("profit_margin").alias("with_margin"),
        F.sum("quantity").alias("units"),
    )
    months = Window.partitionBy("category", "region").orderBy("month")  # a row per month of one group
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("month").over(months), -1), latest)
    return arrived.select(
        "category",
        "region",
        F.sum("amount").over(so_far).alias("total_sales"),
        F.try_divide(F.sum("margins").over(so_far), F.sum("with_margin").over(so_far)).alias("avg_profit_margin"),
        F.sum("units").over(so_far).alias("total_quantity"),
        F.sequence("month", until, F.expr("INTERVAL 1 MONTH")).alias("months"),
    ).select(
        F.explode("months").alias("as_of_month"), "category", "region", "total_sales", "avg_profit_margin", "total_quantity"
    )
