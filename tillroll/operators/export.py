"""Prepare result tables for keyed stores: safe values, labelled keys, sparse items."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.export import export_value, sparse_item, to_fixed_decimal
from tillroll.functions.keys import label_missing
from tillroll.schema import (
    MISSING_CATEGORY_LABEL,
    MISSING_PRODUCT_LABEL,
    MISSING_REGION_LABEL,
    SUMMARY_KEYS,
    TOP_PRODUCTS_KEYS,
)

SUMMARY_KEY_LABELS = {"category": MISSING_CATEGORY_LABEL, "region": MISSING_REGION_LABEL}
TOP_PRODUCTS_KEY_LABELS = {"region": MISSING_REGION_LABEL, "product_id": MISSING_PRODUCT_LABEL}


def sanitize_for_export(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every column encoded for a keyed store, chosen from its type.

    Doubles become ``decimal(38, 18)`` with NaN and infinities as null (a
    magnitude of 1e20 or more raises); integers, booleans, decimals and text
    stay; dates and timestamps become ISO text; nested values become JSON
    text. Columns named in ``keep`` pass unchanged.
    """
    return df.select(
        *[
            F.col(f"`{f.name}`") if f.name in keep else export_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
            for f in df.schema.fields
        ]
    )


def fill_missing_keys(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Replace null or empty values of the key columns in ``labels`` with their label.

    Other columns, and row count, are unchanged; two rows may end up sharing
    a key, which the upsert settles.
    """
    return df.withColumns({name: label_missing(F.col(f"`{name}`"), label) for name, label in labels.items()})


def sparse_items(df: DataFrame, keys: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """The keys plus ``item``: a JSON object of the keys and the non-null attributes."""
    return df.select(*keys, sparse_item(*keys, *attributes).alias("item"))


def keep_one_per_key(df: DataFrame, keys: Sequence[str], preference: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``preference`` order.

    Keys are unique except where labelling merged null and empty values, so
    each window partition holds a handful of rows.
    """
    window = Window.partitionBy(*keys).orderBy(*preference)
    return df.withColumn("__keep", F.row_number().over(window)).where(F.col("__keep") == 1).drop("__keep")


def summary_batch(summary: DataFrame) -> DataFrame:
    """A category-region summary as it goes into the stored summary table.

    Measures become fixed-point decimals, null or empty keys get their label,
    and where two rows then share a key the one with the highest total sales,
    then mean margin, then units (nulls last) is kept.
    """
    safe = summary.select(
        "category",
        "region",
        to_fixed_decimal(F.col("total_sales")).alias("total_sales"),
        to_fixed_decimal(F.col("avg_profit_margin")).alias("avg_profit_margin"),
        F.col("total_quantity"),
    )
    labelled = fill_missing_keys(safe, SUMMARY_KEY_LABELS)
    preference = [
        F.col("total_sales").desc_nulls_last(),
        F.col("avg_profit_margin").desc_nulls_last(),
        F.col("total_quantity").desc_nulls_last(),
    ]
    return keep_one_per_key(labelled, SUMMARY_KEYS, preference)


def labelled_top_products(top: DataFrame) -> DataFrame:
    """Top products with null or empty region and product id labelled; rows unchanged otherwise."""
    return fill_missing_keys(top, TOP_PRODUCTS_KEY_LABELS)


def top_products_batch(top: DataFrame) -> DataFrame:
    """Top products as they go into the stored top-products table.

    Keys are labelled, revenue becomes a fixed-point decimal, and where two
    rows share a key the lowest rank is kept, then the other columns
    descending with nulls last.
    """
    safe = labelled_top_products(top).select(
        "region",
        "product_id",
        "product_name",
        "units_sold",
        to_fixed_decimal(F.col("total_revenue")).alias("total_revenue"),
        "rank",
    )
    preference = [
        F.col("rank").asc_nulls_last(),
        F.col("product_name").desc_nulls_last(),
        F.col("units_sold").desc_nulls_last(),
        F.col("total_revenue").desc_nulls_last(),
    ]
    return keep_one_per_key(safe, TOP_PRODUCTS_KEYS, preference)


def summary_items(summary: DataFrame) -> DataFrame:
    """Sparse records of a category-region summary as a keyed store receives them."""
    safe = summary.select(
        "category",
        "region",
        to_fixed_decimal(F.col("total_sales")).alias("total_sales"),
        to_fixed_decimal(F.col("avg_profit_margin")).alias("avg_profit_margin"),
        "total_quantity",
    )
    labelled = fill_missing_keys(safe, SUMMARY_KEY_LABELS)
    return sparse_items(labelled, SUMMARY_KEYS, ["total_sales", "avg_profit_margin", "total_quantity"])


def top_product_items(top: DataFrame) -> DataFrame:
    """Sparse records of the top products per region as a keyed store receives them."""
    safe = labelled_top_products(top).withColumn("total_revenue", to_fixed_decimal(F.col("total_revenue")))
    return sparse_items(safe, TOP_PRODUCTS_KEYS, ["product_name", "units_sold", "total_revenue", "rank"])


def summary_changes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """What a summary batch changes in the stored summary: status per key, sales before and now, and the differences."""
    keys = list(SUMMARY_KEYS)
    side = lambda df, name: df.select(
        *keys, F.col("total_sales").alias(f"{name}_sales"), F.col("total_quantity").alias(f"{name}_units"), F.lit(True).alias(name)
    )
    both = side(batch, "current").join(side(stored, "stored"), keys, "full")
    status = F.when(F.col("stored").isNull(), "new").when(F.col("current").isNull(), "not seen").otherwise("updated")
    return both.select(
        *keys,
        status.alias("status"),
        F.col("stored_sales").cast("double").alias("stored_sales"),
        F.col("current_sales").cast("double").alias("current_sales"),
        (F.col("current_sales") - F.col("stored_sales")).cast("double").alias("sales_change"),
        (F.col("current_units") - F.col("stored_units")).alias("quantity_change"),
    )
