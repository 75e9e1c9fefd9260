"""Reports over the typed sales feed ``sale_rows`` stored in a folder of tables.

Every function takes the session and the folder holding ``sale_rows.parquet``
(and, where named, the stored snapshot tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reports, summaries
from tillroll.operators.normalize import normalize_sales
from tillroll.operators.ranking import abc_classes, rank_products, top_products
from tillroll.sources.readers import read_table

SALES_TABLE = "sale_rows"


def typed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows of the typed feed."""
    return normalize_sales(read_table(spark, tables_dir, SALES_TABLE))


def normalize_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed feed mapped onto the seven canonical columns, every row kept."""
    return typed_sales(spark, tables_dir)


def category_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales, mean margin and units per (category, region): the main result."""
    return summaries.summary_by_category_region(typed_sales(spark, tables_dir))


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total units and sales per region."""
    return summaries.summary_by_region(typed_sales(spark, tables_dir))


def product_totals_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per (region, product id, product name)."""
    return summaries.product_totals_by_region(typed_sales(spark, tables_dir))


def rank_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product total numbered within its region, best seller first."""
    return rank_products(product_totals_by_region(spark, tables_dir))


def top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-selling products per region."""
    return top_products(product_totals_by_region(spark, tables_dir), 5)


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per category from the category-region summary."""
    return summaries.sales_by_category(category_region_summary(spark, tables_dir))


def margin_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the regional mean margins per category."""
    return reports.margin_by_category(category_region_summary(spark, tables_dir))


def sales_by_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per (region, category) in long form."""
    return summaries.sales_by_region_category(typed_sales(spark, tables_dir))


def category_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: sales per category, largest first."""
    return reports.category_sales_report(sales_by_category(spark, tables_dir))


def category_margin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: mean margin per category, highest first."""
    return reports.category_margin_report(margin_by_category(spark, tables_dir))


def region_quantity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: units per region, smallest first."""
    return reports.region_quantity_report(region_summary(spark, tables_dir))


def region_category_matrix_all_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-by-category sales grid with a column for every category label present."""
    return reports.sales_matrix(sales_by_region_category(spark, tables_dir))


def run_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the input and of the three main results, from one scan.

    A grouping-sets aggregate forms the category-region groups, the region
    groups and the product totals together, counting input rows on the way.
    Counting those groups per kind (and products per region, of which the
    top five keeps at most five) gives every figure in one chain of
    aggregates.
    """
    groups = typed_sales(spark, tables_dir).groupingSets(
        [["category", "region"], ["region"], ["region", "product_id", "product_name"]],
        "category",
        "region",
        "product_id",
        "product_name",
    ).agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("grouping"))
    product_rows = F.col("grouping") == 8
    per_kind = groups.groupBy(F.when(product_rows, F.col("region")).alias("product_region"), "grouping").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("rows").alias("rows")
    )

    def of(grouping: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("grouping") == grouping, value)), F.lit(0)).cast("long")

    counts = per_kind.agg(
        of(11, F.col("rows")).alias("input"),
        of(3, F.col("groups")).alias("summary_by_category_region"),
        of(11, F.col("groups")).alias("summary_by_region"),
        of(8, F.least(F.col("groups"), F.lit(5))).alias("top5"),
    )
    names = ["input", "summary_by_category_region", "summary_by_region", "top5"]
    pairs = ", ".join(f"'{name}', `{name}`" for name in names)
    return counts.select(F.expr(f"stack({len(names)}, {pairs})").alias("table_name", "row_count"))


def bounded_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20,000 product totals by (region, product id, name): the preview cap."""
    order = [F.col(c).asc_nulls_last() for c in ("region", "product_id", "product_name")]
    return reports.bounded_rows(
        product_totals_by_region(spark, tables_dir),
        n=20_000,
        columns=["region", "product_id", "units_sold"],
        order_by=order,
    )


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by units sold with class A, B or C: which few carry the sales."""
    return abc_classes(typed_sales(spark, tables_dir))


def summary_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category-region summary as it stood at the end of every month."""
    return summaries.summary_history(normalize_sales(read_table(spark, tables_dir, SALES_TABLE), keep=["ingested_at"]))
