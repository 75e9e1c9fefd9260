"""Validation and approximate reports over the typed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approximate, summaries, validation
from tillroll.operators.normalize import normalize_sales
from tillroll.plans.typed_feed import SALES_TABLE, typed_sales
from tillroll.sources.readers import read_table


def product_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids sold under two or more names."""
    return validation.product_name_conflicts(typed_sales(spark, tables_dir))


def repeated_sale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the typed feed delivered more than once, with their number of copies."""
    return validation.repeated_rows(read_table(spark, tables_dir, SALES_TABLE))


def sales_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand sales total of the input and of every summary built from it.

    Each total is summed from the summary that the reports publish, so a
    summary that loses or repeats sales shows in its own row.
    """
    sales = typed_sales(spark, tables_dir)
    summary = summaries.summary_by_category_region(sales)
    return validation.sales_totals(
        {
            "input": sales.select(F.col("total_amount").alias("total_sales")),
            "category_region_summary": summary,
            "region_summary": summaries.summary_by_region(sales),
            "sales_by_category": summaries.sales_by_category(summary),
            "sales_by_region_category": summaries.sales_by_region_category(sales),
        }
    )


def approx_distinct_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per region."""
    return approximate.approx_distinct_products(typed_sales(spark, tables_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category."""
    return approximate.approx_amount_quantiles(typed_sales(spark, tables_dir))


def approx_top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-selling products per region, counting one by one only those with a notable share."""
    return approximate.approx_top_products(typed_sales(spark, tables_dir))


def sale_id_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale ids of the typed feed that were delivered again with different values."""
    return validation.sale_id_corrections(read_table(spark, tables_dir, SALES_TABLE))


def late_arrivals_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: rows, rows without a sale time, rows ingested over a day after the sale, delays."""
    return validation.late_arrivals(read_table(spark, tables_dir, SALES_TABLE))


def latest_sale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed feed with one row per sale id: the last delivered version."""
    return validation.latest_versions(read_table(spark, tables_dir, SALES_TABLE))


def deduplicated_category_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category-region summary over the latest version of every sale, repeats and superseded rows left out."""
    latest = validation.latest_versions(read_table(spark, tables_dir, SALES_TABLE))
    return summaries.summary_by_category_region(normalize_sales(latest))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and region labels of the typed feed spelt in several ways, with rows per spelling."""
    return validation.label_variants(typed_sales(spark, tables_dir))
