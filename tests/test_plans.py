"""Physical plans keep the properties the reports rely on at scale."""

from __future__ import annotations

import re

import pytest

from tillroll.plans import feeds, quality, typed_feed


def _final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [typed_feed.run_row_counts, quality.label_variants, quality.repeated_sale_rows],
    ids=lambda q: q.__name__,
)
def test_report_scans_the_sales_once(spark, sf001, query):
    assert _final_plan(query(spark, sf001)).count("FileScan parquet") == 1


def test_text_feed_reads_only_the_columns_it_needs(spark, sf001):
    plan = _final_plan(feeds.text_feed_category_region_summary(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    columns = {part.split(":")[0] for part in schema.split(",")}
    assert columns == {"category", "sale_region", "sale_amount", "quantity_sold", "profit"}


def test_positive_quantity_filter_reaches_the_scan(spark, sf001):
    plan = _final_plan(quality.approx_top_products_by_region(spark, sf001))
    assert "GreaterThan(quantity,0)" in plan


@pytest.mark.parametrize(
    "query",
    [typed_feed.category_region_summary, typed_feed.top_products_by_region, feeds.all_feeds_category_region_summary],
    ids=lambda q: q.__name__,
)
def test_core_reports_stay_in_the_jvm(spark, sf001, query):
    plan = _final_plan(query(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = _final_plan(typed_feed.product_totals_by_region(spark, sf001))
    assert "partial_sum" in plan
