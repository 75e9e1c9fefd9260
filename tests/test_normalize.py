"""Normalisation: alias choice, type conversion and defaults on small hand-made feeds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillroll.functions.parsing import text_to_double, text_to_whole_number
from tillroll.operators.normalize import MissingColumnError, column_sources, normalize_sales
from tillroll.schema import CANONICAL_COLUMNS


def _values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_text_to_double(spark):
    values = ["18.90", " 72.21 ", "-26.29", "$18.90", "18,90", "1,234.50", "NaN", "n/a", "123.45e0", "", None, "Infinity", "5."]
    got = _values(spark, values, text_to_double)
    assert got[:3] == [18.90, 72.21, -26.29]
    assert got[3:6] == [None, None, None]
    assert math.isnan(got[6])
    assert got[7] is None and got[8] == 123.45 and got[9] is None and got[10] is None
    assert got[11] == float("inf") and got[12] == 5.0


def test_text_to_whole_number(spark):
    values = ["3", "2.0", "1.7", "-1", " 3", "-3.7", "1e1", "abc", "", None, "99999999999999999999", "-0.5", "9223372036854775807"]
    got = _values(spark, values, text_to_whole_number)
    assert got == [3, 2, 1, -1, 3, -3, None, None, None, None, None, 0, 9223372036854775807]


# Invented dirty feed: aliases, lower-priority columns that must never be used, bad numbers.
DIRTY_ROWS = [
    ("Books", "North", "001", "Atlas", "200", "999", "3", "9", "50", "77"),
    ("Books", "North", "002", "Novel", "0", "999", "3.7", "9", "5", "77"),
    ("Toys", "South", "003", "Kite", "$5", "999", "abc", "9", "1", "77"),
    ("Toys", "South", "004", "Ball", "-40", "999", "-3.7", "9", "10", "77"),
    ("Toys", None, "005", "Drum", "0.5", "999", "1e2", "9", "0.25", "77"),
    ("Games", "East", "006", "Chess", "NaN", "999", "1", "9", "1", "77"),
    ("Games", "East", "007", "Go", "80", "999", None, "9", None, "77"),
]
DIRTY_SCHEMA = (
    "category string, sale_region string, sale_id string, item_name string, sale_amount string, "
    "amount string, quantity_sold string, qty string, profit string, margin string"
)


def test_dirty_text_feed(spark):
    rows = normalize_sales(spark.createDataFrame(DIRTY_ROWS, DIRTY_SCHEMA)).collect()
    assert [tuple(r.asDict()) for r in rows[:1]] == [CANONICAL_COLUMNS]
    by_id = {r.product_id: r for r in rows}
    assert (by_id["001"].total_amount, by_id["001"].quantity, by_id["001"].profit_margin) == (200.0, 3, 25.0)
    assert (by_id["002"].total_amount, by_id["002"].quantity, by_id["002"].profit_margin) == (0.0, 3, 500.0)
    assert (by_id["003"].total_amount, by_id["003"].quantity, by_id["003"].profit_margin) == (None, None, None)
    assert (by_id["004"].quantity, by_id["004"].profit_margin) == (-3, -25.0)
    assert (by_id["005"].region, by_id["005"].quantity, by_id["005"].profit_margin) == (None, None, 50.0)
    assert math.isnan(by_id["006"].total_amount) and math.isnan(by_id["006"].profit_margin)
    assert (by_id["007"].quantity, by_id["007"].profit_margin) == (None, None)
    assert len(rows) == len(DIRTY_ROWS)


def _one(spark, ddl, row):
    return normalize_sales(spark.createDataFrame([row], ddl)).first()


def test_defaults_when_no_alias(spark):
    r = _one(spark, "category string", ("Books",))
    assert (r.total_amount, r.quantity, r.profit_margin) == (0.0, 1, 0.0)
    assert (r.region, r.product_id, r.product_name) == ("UNKNOWN", "UNKNOWN_PRODUCT", "UNKNOWN_NAME")


def test_alias_priority(spark):
    r = _one(spark, "category string, sale_total double, amount double, qty long, margin double", ("B", 7.0, 9.0, 2, 0.3))
    assert (r.total_amount, r.quantity, r.profit_margin) == (7.0, 2, 0.3)
    r = _one(spark, "category string, amount double, profit_margin double, profit double", ("B", 9.0, 4.0, 3.0))
    assert (r.total_amount, r.profit_margin) == (9.0, 4.0)
    r = _one(spark, "category string, profit double", ("B", 2.0))
    assert (r.total_amount, r.profit_margin) == (0.0, 200.0)
    r = _one(spark, "category string, total_amount string, profit string", ("B", "0.5", "0.25"))
    assert r.profit_margin == 50.0


def test_null_alias_does_not_fall_through(spark):
    r = _one(spark, "category string, sale_amount string, amount string", ("B", None, "9"))
    assert r.total_amount is None


def test_names_match_regardless_of_case(spark):
    r = _one(spark, "category string, Region string, SALE_ID long", ("B", "North", 7))
    assert (r.region, r.product_id) == ("North", "7")


def test_missing_category_is_an_error(spark):
    with pytest.raises(MissingColumnError, match="category"):
        normalize_sales(spark.createDataFrame([("North",)], "region string"))


def test_text_values_are_not_trimmed_or_folded(spark):
    r = _one(spark, "category string, region string", (" books ", " North "))
    assert (r.category, r.region) == (" books ", " North ")


def test_normalising_twice_changes_nothing(spark):
    once = normalize_sales(spark.createDataFrame(DIRTY_ROWS, DIRTY_SCHEMA))
    twice = normalize_sales(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_column_sources(spark):
    df = spark.createDataFrame([], DIRTY_SCHEMA)
    assert column_sources(df) == {
        "category": "category",
        "region": "sale_region",
        "product_id": "sale_id",
        "product_name": "item_name",
        "total_amount": "sale_amount",
        "quantity": "quantity_sold",
        "profit_margin": "profit",
    }
