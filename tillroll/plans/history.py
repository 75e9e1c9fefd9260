"""Reports over the sales feeds that follow prices, names and sales through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import history
from tillroll.operators.names import suggested_names
from tillroll.operators.normalize import normalize_sales
from tillroll.plans.feeds import LEGACY_FEED, TEXT_FEED, TYPED_FEED
from tillroll.sources.readers import read_table


def _sales_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_sales(read_table(spark, tables_dir, TYPED_FEED), keep=["sold_at"])


def previous_price_per_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale of the typed feed beside its product's last earlier unit price."""
    return history.previous_prices(read_table(spark, tables_dir, TYPED_FEED))


def sales_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moved sales most between the last two months, from the grand total down to single products."""
    return history.change_drivers(_sales_with_time(spark, tables_dir))


def sales_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of months in which sales of a category in a region kept one level."""
    return history.level_changes(_sales_with_time(spark, tables_dir))


def distinct_products_by_month_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per region in any span of months, from sketches stored per month."""
    return history.distinct_products_in_spans(history.store_monthly_products(_sales_with_time(spark, tables_dir)))


def misspelt_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name that was probably meant by each product name that the typed feed doesn't know."""
    text, legacy = (read_table(spark, tables_dir, feed).select("item_name") for feed in (TEXT_FEED, LEGACY_FEED))
    return suggested_names(text.unionByName(legacy), read_table(spark, tables_dir, TYPED_FEED))
