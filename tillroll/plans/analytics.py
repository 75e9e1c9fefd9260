"""Analytic reports over the typed feed: segments, forecast, unusual lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import analytics
from tillroll.operators.normalize import normalize_sales
from tillroll.plans.typed_feed import SALES_TABLE, typed_sales
from tillroll.sources.readers import read_table


def _sales_with(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return normalize_sales(read_table(spark, tables_dir, SALES_TABLE), keep=extra)


def product_sales_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products clustered into segments by their sales profile across regions and categories."""
    return analytics.product_segments(typed_sales(spark, tables_dir))


def category_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's sales per category and region from the monthly sale-time history."""
    return analytics.sales_forecast(_sales_with(spark, tables_dir, "sold_at"))


def anomalous_sale_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines with unusual amount, units or margin for their product and region."""
    return analytics.anomalous_sales(_sales_with(spark, tables_dir, "sale_id", "sold_at"))


def monthly_category_region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per category, region and month of sale time, months without sales filled with 0."""
    return analytics.monthly_sales(_sales_with(spark, tables_dir, "sold_at"))
