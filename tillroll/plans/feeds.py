"""Reports over the other sales feeds and over all feeds together.

``sale_rows_text`` is the all-text feed landed from CSV exports (aliased
column names, dirty numbers, no product code); ``sale_rows_legacy`` is an
older export with inferred types, a capitalised ``Region`` column and
margins as fractions. Normalisation maps both onto the canonical schema;
where a feed has no product code the sale id stands in for it, so product
rankings rank single sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import text_to_double, text_to_whole_number
from tillroll.operators import normalize as N
from tillroll.operators import summaries, validation
from tillroll.operators.ledger import sales_ledger
from tillroll.operators.ranking import top_products
from tillroll.session import new_run_dir
from tillroll.sources.readers import read_table

TYPED_FEED = "sale_rows"
TEXT_FEED = "sale_rows_text"
LEGACY_FEED = "sale_rows_legacy"
FEEDS = (TYPED_FEED, TEXT_FEED, LEGACY_FEED)


def text_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows of the text feed."""
    return N.normalize_sales(read_table(spark, tables_dir, TEXT_FEED))


def legacy_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows of the legacy export."""
    return N.normalize_sales(read_table(spark, tables_dir, LEGACY_FEED))


def all_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows of all three feeds stacked, repeats kept; legacy margins stay fractions."""
    typed = N.normalize_sales(read_table(spark, tables_dir, TYPED_FEED))
    return typed.unionByName(text_sales(spark, tables_dir)).unionByName(legacy_sales(spark, tables_dir))


def normalize_text_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text feed as canonical rows, dirty numbers converted."""
    return text_sales(spark, tables_dir)


def normalize_legacy_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy export as canonical rows."""
    return legacy_sales(spark, tables_dir)


def _resolved(spark: SparkSession, tables_dir: str, table: str, name: str, resolver) -> DataFrame:
    feed = read_table(spark, tables_dir, table)
    return feed.select("sale_id", resolver(feed).alias(name))


def resolve_total_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale id and the amount resolved from the text feed's ``sale_amount``."""
    return _resolved(spark, tables_dir, TEXT_FEED, "total_amount", N.resolve_total_amount)


def resolve_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale id and the units resolved from the text feed's ``quantity_sold``."""
    return _resolved(spark, tables_dir, TEXT_FEED, "quantity", N.resolve_quantity)


def resolve_profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale id and the margin derived from the text feed's absolute ``profit``."""
    return _resolved(spark, tables_dir, TEXT_FEED, "profit_margin", N.resolve_profit_margin)


def resolve_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale id and the region taken from the legacy export's ``Region`` column."""
    return _resolved(spark, tables_dir, LEGACY_FEED, "region", N.resolve_region)


def resolve_product_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale id and the product key, here the sale id itself with its leading zeros."""
    return _resolved(spark, tables_dir, TEXT_FEED, "product_id", N.resolve_product_id)


def resolve_product_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale id and the product name taken from ``item_name``."""
    return _resolved(spark, tables_dir, TEXT_FEED, "product_name", N.resolve_product_name)


def text_feed_category_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-region summary of the text feed."""
    return summaries.summary_by_category_region(text_sales(spark, tables_dir))


def text_feed_top_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest sales by units per region in the text feed."""
    return top_products(summaries.product_totals_by_region(text_sales(spark, tables_dir)), 5)


def legacy_category_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-region summary of the legacy export."""
    return summaries.summary_by_category_region(legacy_sales(spark, tables_dir))


def legacy_top_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest sales by units per region in the legacy export."""
    return top_products(summaries.product_totals_by_region(legacy_sales(spark, tables_dir)), 5)


def all_feeds_category_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-region summary over the three feeds stacked."""
    return summaries.summary_by_category_region(all_sales(spark, tables_dir))


def all_feeds_top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best-selling product ids per region over the three feeds stacked."""
    return top_products(summaries.product_totals_by_region(all_sales(spark, tables_dir)), 5)


def column_mapping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which source column fed each canonical column, per feed."""
    feeds = {name: read_table(spark, tables_dir, name) for name in FEEDS}
    return validation.column_mapping(spark, feeds)


def unparseable_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and numeric canonical column: rows, missing values and values that failed to convert."""
    parts = [validation.unparseable_counts(name, read_table(spark, tables_dir, name)) for name in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def recovered_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product code behind each sale of the two feeds without one, found by product name."""
    feeds = {feed: read_table(spark, tables_dir, feed) for feed in (TEXT_FEED, LEGACY_FEED)}
    return validation.recovered_codes(feeds, read_table(spark, tables_dir, TYPED_FEED))


def text_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable numbers of the text feed with the number each evidently means; readable rows are written apart."""
    conversions = {"sale_amount": text_to_double, "quantity_sold": text_to_whole_number, "profit": text_to_double}
    feed = read_table(spark, tables_dir, TEXT_FEED)
    return validation.set_unreadable_aside(feed, conversions, new_run_dir(spark, "text-feed")).drop("place")


def clean_sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale of the three feeds once, with repaired numbers and comparable labels and margins.

    The ledger is written as a table; ``deliveries`` beside it tells how many
    rows each feed delivered and how many sales were kept.
    """
    folder = new_run_dir(spark, "ledger")
    feeds = [read_table(spark, tables_dir, name) for name in FEEDS]
    sales_ledger(*feeds, names=FEEDS).write.parquet(f"{folder}/sales")
    ledger = spark.read.parquet(f"{folder}/sales")
    delivered = [feed.groupBy(F.lit(name).alias("feed")).agg(F.count("*").alias("rows_delivered")) for name, feed in zip(FEEDS, feeds, strict=True)]
    kept = ledger.groupBy("feed").agg(F.count("*").alias("sales_kept"))
    delivered[0].unionByName(delivered[1]).unionByName(delivered[2]).join(kept, "feed", "left").write.parquet(f"{folder}/deliveries")
    return ledger
