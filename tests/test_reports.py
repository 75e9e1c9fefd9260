"""Aggregates, ranking and chart reports on a small hand-made canonical table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.session import new_run_dir
from tillroll.operators import reports, summaries
from tillroll.operators.ranking import number_rows, product_order, rank_products, top_products

CANONICAL = (
    "category string, region string, product_id string, product_name string, "
    "total_amount double, quantity long, profit_margin double"
)
# Invented sales lines: repeated products, ties, nulls in every measure and key.
SALES = [
    ("Books", "North", "P1", "Atlas", 100.0, 10, 10.0),
    ("Books", "North", "P1", "Atlas", 50.0, 5, 20.0),
    ("Books", "North", "P2", "Novel", 40.0, 8, 30.0),
    ("Toys", "North", "P3", "Kite", 60.0, 6, 5.0),
    ("Toys", "North", "P4", "Yoyo", 20.0, 4, 15.0),
    ("Toys", "North", "P5", "Ball", 30.0, 3, None),
    ("Toys", "North", "P6", "Drum", 90.0, 3, 25.0),
    ("Books", "South", "P1", "Atlas", 200.0, 20, 60.0),
    ("Games", "South", "P7", "Chess", None, None, None),
    (None, "South", "P8", "Misc", 10.0, 1, 0.0),
    ("Toys", None, "P3", "Kite", 15.0, 2, 45.0),
]


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(SALES, CANONICAL)


def test_category_region_summary(sales):
    got = {(r.category, r.region): r for r in summaries.summary_by_category_region(sales).collect()}
    assert len(got) == 6
    assert (got[("Books", "North")].total_sales, got[("Books", "North")].avg_profit_margin) == (190.0, 20.0)
    assert got[("Books", "North")].total_quantity == 23
    assert got[("Games", "South")].total_sales is None and got[("Games", "South")].total_quantity is None
    assert got[("Toys", "North")].avg_profit_margin == 15.0
    assert got[(None, "South")].total_sales == 10.0
    assert got[("Toys", None)].total_quantity == 2


def test_region_quantity_report_orders_ascending(sales):
    report = reports.region_quantity_report(summaries.summary_by_region(sales)).orderBy("position").collect()
    assert [(r.region, r.total_quantity, r.total_sales) for r in report] == [
        (None, 2, 15.0),
        ("South", 21, 210.0),
        ("North", 39, 390.0),
    ]


def test_category_sales_report_puts_missing_last(sales):
    summary = summaries.summary_by_category_region(sales)
    report = reports.category_sales_report(summaries.sales_by_category(summary)).orderBy("position").collect()
    assert [(r.position, r.category, r.total_sales) for r in report] == [
        (1, "Books", 390.0),
        (2, "Toys", 215.0),
        (3, None, 10.0),
        (4, "Games", None),
    ]


def test_margin_is_mean_of_regional_means(sales):
    summary = summaries.summary_by_category_region(sales)
    report = reports.category_margin_report(reports.margin_by_category(summary)).orderBy("position").collect()
    assert [(r.category, r.avg_profit_margin) for r in report] == [("Books", 40.0), ("Toys", 30.0), ("Games", None)]


def test_nan_sorts_as_missing(spark):
    df = spark.createDataFrame([("a", float("nan")), ("b", 1.0), ("c", None), ("d", 5.0)], "category string, total_sales double")
    report = reports.category_sales_report(df).orderBy("position").collect()
    assert [r.category for r in report] == ["d", "b", "a", "c"]
    assert math.isnan(report[2].total_sales)


def test_sales_matrix_drops_null_keys_and_fills_zero(sales):
    matrix = reports.sales_matrix(summaries.sales_by_region_category(sales))
    assert matrix.columns == ["region", "Books", "Games", "Toys"]
    assert [tuple(r) for r in matrix.collect()] == [("North", 190.0, 0.0, 200.0), ("South", 200.0, 0.0, 0.0)]


def test_sales_matrix_takes_any_label(spark):
    labels = ["Home.Garden", "`quoted`", "a`b", "x, y; {z} (1)=\t", "región", "cell_0"]
    long = spark.createDataFrame([("North", label, float(i + 1)) for i, label in enumerate(labels)] + [("South", "a`b", None)], "region string, category string, total_sales double")
    path = new_run_dir(spark, "test-grid")
    reports.sales_matrix(long).write.parquet(path)
    stored = spark.read.parquet(path)
    assert stored.columns == ["region", *sorted(labels)]
    north, south = sorted(stored.collect())
    assert {label: north[label] for label in labels} == {label: i + 1.0 for i, label in enumerate(labels)}
    assert list(south)[1:] == [0.0] * len(labels)


def test_sales_matrix_refuses_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(reports, "MOST_COLUMNS", 2)
    long = spark.createDataFrame([("North", c, 1.0) for c in "abc"], "region string, category string, total_sales double")
    with pytest.raises(ValueError, match="at most 2 columns"):
        reports.sales_matrix(long)


def test_sales_matrix_keeps_labels_that_differ_in_case(spark):
    long = spark.createDataFrame(
        [("N", "Books", 1.0), ("N", "BOOKS", 2.0), ("N", "", float("nan"))], "region string, category string, total_sales double"
    )
    matrix = reports.sales_matrix(long)
    assert matrix.columns == ["region", "no_label", "BOOKS", "Books_2"]
    assert tuple(matrix.first()) == ("N", 0.0, 2.0, 1.0)


def test_top_products_with_tie_breaker(sales):
    top = top_products(summaries.product_totals_by_region(sales), 5).collect()
    by_region = {}
    for r in sorted(top, key=lambda r: (str(r.region), r.rank)):
        by_region.setdefault(r.region, []).append(r.product_id)
    assert by_region["North"] == ["P1", "P2", "P3", "P4", "P5"]
    assert by_region["South"] == ["P1", "P8", "P7"]
    assert by_region[None] == ["P3"]


def test_top_products_plan_limits_before_the_shuffle(sales):
    plan = top_products(summaries.product_totals_by_region(sales), 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_number_rows_matches_a_window(spark):
    rows = [(f"r{i % 3}" if i % 7 else None, f"p{i:04d}", f"n{i % 5}", (i * 37) % 23, float(i)) for i in range(500)]
    totals = spark.createDataFrame(rows, "region string, product_id string, product_name string, units_sold long, total_revenue double")
    totals = totals.repartition(7)
    distributed = {(r.region, r.product_id, r.product_name): r.rank for r in rank_products(totals).collect()}
    window = Window.partitionBy("region").orderBy(*product_order())
    brute = {(r.region, r.product_id, r.product_name): r.rank for r in totals.withColumn("rank", F.row_number().over(window)).collect()}
    assert distributed == brute


def test_number_rows_without_groups(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    numbered = number_rows(df, [F.col("v").desc()], name="pos").collect()
    assert sorted((r.pos, r.v) for r in numbered) == [(i + 1, 999 - i) for i in range(1000)]


def test_sales_totals_agree(sales):
    summary = summaries.summary_by_category_region(sales)
    totals = [
        sales.agg(F.sum("total_amount")).first()[0],
        summary.agg(F.sum("total_sales")).first()[0],
        summaries.summary_by_region(sales).agg(F.sum("total_sales")).first()[0],
        summaries.sales_by_category(summary).agg(F.sum("total_sales")).first()[0],
        summaries.sales_by_region_category(sales).agg(F.sum("total_sales")).first()[0],
    ]
    assert all(t == pytest.approx(totals[0]) for t in totals)


def test_row_counts_count_missing_tables_as_zero(sales):
    counts = dict(summaries.row_counts({"input": sales, "top5": None}).collect())
    assert counts == {"input": 11, "top5": 0}


def test_bounded_rows(sales):
    totals = summaries.product_totals_by_region(sales)
    order = [F.col(c).asc_nulls_last() for c in ("region", "product_id", "product_name")]
    preview = reports.bounded_rows(totals, n=3, columns=["region", "product_id"], order_by=order).collect()
    assert [tuple(r) for r in preview] == [("North", "P1"), ("North", "P2"), ("North", "P3")]


def test_top_products_by_region_from_sales(sales):
    from tillroll.operators.ranking import top_products_by_region

    direct = sorted(map(tuple, top_products_by_region(sales, 2).collect()), key=str)
    composed = sorted(map(tuple, top_products(summaries.product_totals_by_region(sales), 2).collect()), key=str)
    assert direct == composed


def test_export_report_tables_skips_empty(spark):
    from tillroll.session import new_run_dir
    from tillroll.sinks.datasets import export_report_tables

    folder = new_run_dir(spark, "export")
    written = export_report_tables(
        {"some": spark.createDataFrame([(1,)], "a int"), "none": spark.createDataFrame([], "a int")}, folder
    )
    assert list(written) == ["some"] and written["some"].endswith("/some")
    assert spark.read.parquet(written["some"]).count() == 1


def test_matrix_is_written_and_read_with_default_settings(spark):
    from tillroll.session import new_run_dir

    labels = ["Books", "BOOKS", "books", "books_2", "", "Region", None]  # invented labels that clash in several ways
    long = spark.createDataFrame([("N", label, float(i)) for i, label in enumerate(labels)], "region string, category string, total_sales double")
    path = new_run_dir(spark, "test-matrix")
    reports.sales_matrix(long).write.parquet(path)
    row = spark.read.parquet(path).first().asDict()
    assert row.pop("region") == "N" and sorted(row.values()) == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]
