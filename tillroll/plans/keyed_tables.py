"""Keyed summary and top-product tables: encoding, labelling, items and upserts.

The stored tables from the previous run are ``summary_snapshot`` and
``top_products_snapshot`` in the tables folder. Upserts write the merged
table into a fresh folder under the shared work folder and return it as read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import export
from tillroll.plans.typed_feed import category_region_summary, top_products_by_region
from tillroll.plans.report_job import chart_datasets
from tillroll.schema import TOP_PRODUCTS_KEYS
from tillroll.session import WorkTables, new_run_dir
from tillroll.sinks import keyed
from tillroll.sinks.datasets import published_table, publish_datasets
from tillroll.sinks.named import show_as

SUMMARY_SNAPSHOT = "summary_snapshot"
TOP_PRODUCTS_SNAPSHOT = "top_products_snapshot"


def _snapshot_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def sanitize_summary_for_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category-region summary with fixed-point measures and no NaN or infinity."""
    return export.sanitize_for_export(category_region_summary(spark, tables_dir))


def fill_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top products per region with null or empty region and product id labelled."""
    return export.labelled_top_products(top_products_by_region(spark, tables_dir))


def summary_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse JSON records of the summary, as the keyed store receives them."""
    return export.summary_items(category_region_summary(spark, tables_dir))


def top_product_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse JSON records of the top products per region."""
    return export.top_product_items(top_products_by_region(spark, tables_dir))


def upsert_category_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's summary merged into the stored summary table, written to a new folder."""
    output = new_run_dir(spark, "sales_summary")
    return keyed.upsert_summary(
        category_region_summary(spark, tables_dir), output, _snapshot_path(tables_dir, SUMMARY_SNAPSHOT)
    )


def upsert_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's top products merged into the stored top-products table, written to a new folder."""
    output = new_run_dir(spark, "sales_top5_by_region")
    return keyed.upsert_top_products(
        top_products_by_region(spark, tables_dir), output, _snapshot_path(tables_dir, TOP_PRODUCTS_SNAPSHOT)
    )


def stale_top_product_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored top-product items this run does not refresh; they keep their old rank."""
    stored = spark.read.parquet(_snapshot_path(tables_dir, TOP_PRODUCTS_SNAPSHOT))
    batch = export.labelled_top_products(top_products_by_region(spark, tables_dir))
    return keyed.stale_items(stored, batch, TOP_PRODUCTS_KEYS).select("region", "product_id", "product_name", "rank")


def export_report_datasets(spark: SparkSession, tables_dir: str, names_in: str = "default") -> DataFrame:
    """Publish the four chart datasets of the typed feed; one row per dataset written.

    Each goes to a new folder and is then shown under its own name in the
    catalog database ``names_in``, in place of an earlier one. A dataset
    without rows is skipped and its name keeps showing the earlier one.
    """
    output = new_run_dir(spark, "report_datasets")
    with WorkTables(spark) as work:
        summary = work.write(category_region_summary(spark, tables_dir), "export-summary")
        published = publish_datasets(chart_datasets(summary), output)
    for dataset in published:
        if dataset.location:
            show_as(spark, f"{names_in}.{dataset.dataset}", dataset.location)
    return published_table(spark, published)


def summary_changes_since_last_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What this run's summary changes in the stored one: new, updated and no longer seen keys."""
    stored = spark.read.parquet(_snapshot_path(tables_dir, SUMMARY_SNAPSHOT))
    return export.summary_changes(export.summary_batch(category_region_summary(spark, tables_dir)), stored)
