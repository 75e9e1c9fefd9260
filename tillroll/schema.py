"""Canonical sales schema, source-column aliases and the labels the reports use."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven canonical columns, in output order.
CANONICAL_COLUMNS = (
    "category",
    "region",
    "product_id",
    "product_name",
    "total_amount",
    "quantity",
    "profit_margin",
)

# Source columns that may feed each canonical column, highest priority first.
# A feed's column names are matched against these regardless of case.
AMOUNT_ALIASES = ("total_amount", "sale_amount", "sale_total", "amount")
QUANTITY_ALIASES = ("quantity", "quantity_sold", "qty")
MARGIN_ALIASES = ("profit_margin",)
PROFIT_ALIASES = ("profit",)
STALE_MARGIN_ALIASES = ("margin",)
REGION_ALIASES = ("region", "sale_region")
PRODUCT_ID_ALIASES = ("product_id", "sale_id")
PRODUCT_NAME_ALIASES = ("product_name", "item_name")

# Values used when a feed has no column for a canonical column at all.
DEFAULT_AMOUNT = 0.0
DEFAULT_QUANTITY = 1
DEFAULT_MARGIN = 0.0
DEFAULT_REGION = "UNKNOWN"
DEFAULT_PRODUCT_ID = "UNKNOWN_PRODUCT"
DEFAULT_PRODUCT_NAME = "UNKNOWN_NAME"

# Labels for null or empty key values written to keyed tables.
MISSING_CATEGORY_LABEL = "UNKNOWN_CATEGORY"
MISSING_REGION_LABEL = "UNKNOWN_REGION"
MISSING_PRODUCT_LABEL = "UNKNOWN_PRODUCT"

# Keyed result tables and their keys.
SUMMARY_TABLE = "sales_summary"
TOP_PRODUCTS_TABLE = "sales_top5_by_region"
SUMMARY_KEYS = ("category", "region")
TOP_PRODUCTS_KEYS = ("region", "product_id")

# Names of the chart datasets.
CATEGORY_SALES_DATASET = "total_sales_by_category"
CATEGORY_MARGIN_DATASET = "avg_profit_margin_by_category"
REGION_QUANTITY_DATASET = "total_quantity_by_region"
HEATMAP_DATASET = "heatmap_region_category"

# Fixed-point type used by keyed tables.
EXPORT_DECIMAL = T.DecimalType(38, 18)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("avg_profit_margin", T.DoubleType()),
        T.StructField("total_quantity", T.LongType()),
    ]
)

STORED_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("total_sales", EXPORT_DECIMAL),
        T.StructField("avg_profit_margin", EXPORT_DECIMAL),
        T.StructField("total_quantity", T.LongType()),
    ]
)

STORED_TOP_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("total_revenue", EXPORT_DECIMAL),
        T.StructField("rank", T.IntegerType()),
    ]
)

# The typed sales feed as it is stored in the catalog.
SALE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("sold_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("profit_margin", T.DoubleType()),
    ]
)

# Column order of the landed CSV exports; every value is text.
TEXT_FEED_COLUMNS = (
    "sale_id",
    "category",
    "sale_region",
    "item_name",
    "sale_amount",
    "amount",
    "quantity_sold",
    "qty",
    "profit",
    "margin",
    "source_file",
)

TEXT_FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TEXT_FEED_COLUMNS])
