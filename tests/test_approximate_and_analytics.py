"""Approximate reports within their error bounds; analytic reports against brute-force versions."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import analytics, approximate
from tillroll.plans.typed_feed import typed_sales


@pytest.fixture(scope="module")
def sales(spark, sf01):
    return typed_sales(spark, sf01)


def _key(value):
    return "<null>" if value is None else value


def test_approx_top_products_within_bounds(sales):
    got = approximate.approx_top_products(sales).collect()
    exact = (
        sales.where(F.col("quantity") > 0)
        .groupBy("region", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .toPandas()
    )
    exact[["region", "product_id"]] = exact[["region", "product_id"]].map(_key)
    for region, group in exact.groupby("region"):
        units = group.set_index("product_id")["units"]
        n = units.sum()
        t = units.sort_values(ascending=False).iloc[min(4, len(units) - 1)]
        returned = {_key(r.product_id): r.units_sold for r in got if _key(r.region) == region}
        assert 0 < len(returned) <= 5
        for product, estimate in returned.items():
            assert abs(estimate - units[product]) <= 0.001 * n
            assert units[product] >= t - 0.002 * n
        for product, value in units.items():
            if value > t + 0.002 * n:
                assert product in returned


def test_approx_top_products_finds_few_among_many_small_ones(spark):
    # Made-up sales: a third of one product, a twelfth without a product id, the rest spread over 20,000 ids.
    product = F.when(F.col("id") % 3 == 0, "HOT").when(F.col("id") % 12 != 1, F.concat(F.lit("P"), F.col("id") % 20_000))
    rows = spark.range(60_000).select(F.lit("North").alias("region"), product.alias("product_id"), F.lit(1).cast("long").alias("quantity"))
    got = {r.product_id: r.units_sold for r in approximate.approx_top_products(rows).collect()}
    assert got["HOT"] == 20_000 and got[None] == 5_000


def test_approx_distinct_within_five_percent(sales):
    approx = {_key(r.region): r.distinct_products for r in approximate.approx_distinct_products(sales).collect()}
    exact = {_key(r.region): r.n for r in sales.groupBy("region").agg(F.countDistinct("product_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(sales):
    got = {_key(r.category): r for r in approximate.approx_amount_quantiles(sales).collect()}
    pdf = sales.select("category", "total_amount").toPandas()
    pdf = pdf[pdf["total_amount"].notna()]
    pdf["category"] = pdf["category"].map(_key)
    assert set(got) == set(pdf["category"])
    for category, group in pdf.groupby("category"):
        values = np.sort(group["total_amount"].to_numpy())
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[category], name)
            low = np.searchsorted(values, value, side="left") + 1
            high = np.searchsorted(values, value, side="right")
            assert low - 0.01 * n <= target <= high + 0.01 * n


def test_forecast_matches_least_squares(spark):
    # Invented monthly sales with a steady upward trend.
    months = [datetime(2025, m, 15) for m in range(1, 7)]
    amounts = [10.0, 12.0, 15.0, 15.0, 18.0, 21.0]
    rows = [("Books", "North", t, a) for t, a in zip(months, amounts)]
    df = spark.createDataFrame(rows, "category string, region string, sold_at timestamp, total_amount double")
    got = analytics.sales_forecast(df).first()
    slope, intercept = np.polyfit(np.arange(-5, 1), amounts, 1)
    assert got.forecast_sales == pytest.approx(intercept + slope)
    assert str(got.forecast_month) == "2025-07-01"


def test_forecast_fills_months_without_sales(spark):
    rows = [("Toys", "South", datetime(2025, 1, 3), 30.0), ("Toys", "South", datetime(2025, 3, 3), 30.0)]
    df = spark.createDataFrame(rows, "category string, region string, sold_at timestamp, total_amount double")
    monthly = sorted((str(r.month), r.sales) for r in analytics.monthly_sales(df).collect())
    assert monthly == [("2025-01-01", 30.0), ("2025-02-01", 0.0), ("2025-03-01", 30.0)]


def test_anomalies_match_numpy(spark):
    # Invented amounts: normally distributed around 50, with two planted outliers.
    rng = np.random.default_rng(3)
    amounts = rng.normal(50, 5, 200).round(2).tolist()
    amounts[17] = 500.0
    amounts[42] = 20.0
    rows = [(i, "Books", "North", "SKU-1", "Atlas", amounts[i], 2, 30.0) for i in range(200)]
    # Invented second group: one value for most lines, so only the wide range measures spread.
    south = [10.0 if i < 150 else 10.0 + i for i in range(199)] + [2000.0]
    rows += [(1000 + i, "Books", "South", "SKU-1", "Atlas", south[i], 2, 30.0) for i in range(200)]
    df = spark.createDataFrame(
        rows,
        "sale_id long, category string, region string, product_id string, product_name string, "
        "total_amount double, quantity long, profit_margin double",
    )
    flagged = {r.sale_id for r in analytics.anomalous_sales(df).collect() if r.total_amount_flag}
    expected = set()
    for region, first_id in (("North", 0), ("South", 1000)):
        values = np.array([r[5] for r in rows if r[2] == region])
        q05, q25, q50, q75, q95 = (np.quantile(values, q, method="inverted_cdf") for q in (0.05, 0.25, 0.5, 0.75, 0.95))
        scale = (q75 - q25) / 1.349 if q75 > q25 else (q95 - q05) / 3.29
        expected |= {first_id + i for i, v in enumerate(values) if abs(v - q50) / scale > 3.5}
    assert flagged == expected
    assert 17 in expected and 1199 in expected


def test_segments_give_every_product_one_segment(sales):
    segments = analytics.product_segments(sales, k=4)
    products = sales.where(F.col("product_id").isNotNull()).select("product_id").distinct().count()
    assert segments.count() == products
    assert segments.select("product_id").distinct().count() == products
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= set(range(4))


def test_segments_separate_clearly_different_products(spark):
    # Invented catalogue: cheap high-volume products sold in the north, dear rare ones in the south.
    rows = []
    for p in range(12):
        for line in range(20):
            rows.append(("Books", "North", f"CHEAP{p}", "Cheap", 2.0 + (line % 3) * 0.1, 30 + line % 4, 10.0))
    for p in range(12):
        for line in range(3):
            rows.append(("Garden", "South", f"DEAR{p}", "Dear", 900.0 + line, 1, 40.0))
    df = spark.createDataFrame(
        rows,
        "category string, region string, product_id string, product_name string, "
        "total_amount double, quantity long, profit_margin double",
    )
    segments = {r.product_id: r.segment for r in analytics.product_segments(df, k=2).collect()}
    cheap = {segments[f"CHEAP{p}"] for p in range(12)}
    dear = {segments[f"DEAR{p}"] for p in range(12)}
    assert len(cheap) == 1 and len(dear) == 1 and cheap != dear


def test_anomalies_in_small_unlabelled_and_uniform_groups(spark):
    schema = "sale_id long, category string, region string, product_id string, total_amount double, quantity long, profit_margin double"
    # Invented lines: each group below has one amount far from all others.
    rows = [(i, "Books", None, "SKU-1", 10.0, 1, 30.0) for i in range(199)] + [(1_000, "Books", None, "SKU-1", 1e6, 1, 30.0)]
    rows += [(2_000, "Books", "North", "SKU-1", 5e5, 1, 30.0), (2_001, "Books", "North", "SKU-1", 10.0, 1, 30.0)]
    rows += [(3_000, "Books", "North", "SKU-2", 4e5, 1, 30.0), (3_001, "Books", "North", None, 3e5, 1, 30.0)]
    flagged = analytics.anomalous_sales(spark.createDataFrame(rows, schema)).where("total_amount_flag")
    assert {r.sale_id for r in flagged.collect()} == {1_000, 2_000, 3_000, 3_001}


def test_lines_of_one_product_are_scored_in_many_tasks(spark):
    # Invented lines of one product in one region and category; every tenth has an amount far from the others.
    schema = "sale_id long, category string, region string, product_id string, total_amount double, quantity long, profit_margin double"
    rows = [(i, "Books", "North", "SKU-1", 10.0 if i % 10 else 1e4 + i, 1, 30.0) for i in range(2_000)]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        flagged = analytics.anomalous_sales(spark.createDataFrame(rows, schema), threshold=1.0)
        tasks = [r.n for r in flagged.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 200 and len(tasks) == 8 and max(tasks) < 60


def test_forecast_keeps_groups_that_stopped_selling(spark):
    rows = [("Old", "North", datetime(2023, 1, 5), 100.0), ("Ended", "North", datetime(2025, 1, 5), 100.0)]
    rows += [("Books", "North", datetime(2025, m, 5), 10.0) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "category string, region string, sold_at timestamp, total_amount double")
    found = {r.category: r.forecast_sales for r in analytics.sales_forecast(df).collect()}
    assert found["Old"] == 0 and found["Ended"] < 10 and found["Books"] == pytest.approx(10)


def test_reconciliation_shows_a_summary_that_loses_sales(spark, sf001, monkeypatch):
    from tillroll.operators import summaries
    from tillroll.plans import quality

    typed_sales = quality.typed_sales
    monkeypatch.setattr(quality, "typed_sales", lambda *args: typed_sales(*args).where("NOT isnan(total_amount)"))
    whole = {r.source: r.total_sales for r in quality.sales_total_reconciliation(spark, sf001).collect()}
    by_region = summaries.summary_by_region
    monkeypatch.setattr(summaries, "summary_by_region", lambda sales: by_region(sales).where("region = 'North'"))
    broken = {r.source: r.total_sales for r in quality.sales_total_reconciliation(spark, sf001).collect()}
    assert whole == pytest.approx(dict.fromkeys(whole, whole["input"]))
    assert {s for s in whole if broken[s] != pytest.approx(whole[s])} == {"region_summary"}
