"""Every query that has reference SQL beside its code returns the same rows as DuckDB on that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

import tillroll.plans
from tests.compare import assert_same_rows
from tillroll.plans import feeds, history, keyed_tables, quality, typed_feed

PLAN_MODULES = (typed_feed, feeds, keyed_tables, quality, history)
SQL_FILES = sorted(Path(tillroll.plans.__file__).parent.glob("*.sql"))


def _query(name: str):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, sql_file, scale):
    tables = f"{data_root}/{scale}"
    result = _query(sql_file.stem)(spark, tables)
    assert_same_rows(result, sql_file.read_text(), tables)


def test_every_reference_sql_has_a_query():
    for sql_file in SQL_FILES:
        assert callable(_query(sql_file.stem))


def test_exported_datasets_round_trip(spark, data_root):
    tables = f"{data_root}/sf0.001"
    written = {r.dataset: r for r in keyed_tables.export_report_datasets(spark, tables).collect()}
    assert set(written) == {
        "total_sales_by_category",
        "avg_profit_margin_by_category",
        "total_quantity_by_region",
        "heatmap_region_category",
    }
    folder = Path(tillroll.plans.__file__).parent
    for dataset, sql_name in (
        ("total_sales_by_category", "category_sales_report"),
        ("avg_profit_margin_by_category", "category_margin_report"),
        ("total_quantity_by_region", "region_quantity_report"),
    ):
        stored = spark.read.parquet(written[dataset].location)
        assert stored.count() == written[dataset].row_count
        assert_same_rows(stored, (folder / f"{sql_name}.sql").read_text(), tables)
    heat = spark.read.parquet(written["heatmap_region_category"].location)
    assert heat.count() == written["heatmap_region_category"].row_count
    assert heat.columns[0] == "region"


def test_exported_datasets_replace_earlier_ones_by_name(spark, tmp_path):
    schema = "sale_id long, category string, region string, product_id string, product_name string, total_amount double, quantity long, profit_margin double"
    for sales in ([(1, "Home.Garden", "North", "p", "n", 5.0, 1, 1.0)], [(2, "Toys", "South", "p", "n", 7.0, 1, None)], [(3, None, None, "p", "n", 7.0, 1, None)]):
        folder = tmp_path / str(sales[0][0])
        spark.createDataFrame(sales, schema).write.parquet(f"{folder}/sale_rows.parquet")
        keyed_tables.export_report_datasets(spark, str(folder))
        shown = spark.table("default.total_sales_by_category").collect()
        assert [(r.category, r.total_sales) for r in shown] == [(sales[0][1], sales[0][5])]
    assert [tuple(r) for r in spark.table("default.heatmap_region_category").collect()] == [("South", 7.0)]


CONVERSION_QUERIES = [
    "normalize_text_feed",
    "resolve_total_amount",
    "resolve_quantity",
    "resolve_profit_margin",
    "text_feed_category_region_summary",
    "sanitize_summary_for_export",
]
