"""Export encodings, key labels, sparse items and keyed-table upserts."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.functions.export import timestamp_text, to_fixed_decimal
from tillroll.operators.export import fill_missing_keys, sanitize_for_export, summary_batch, summary_items
from tillroll.session import new_run_dir
from tillroll.sinks.keyed import SameLocationError, stale_items, upsert_summary, upsert_top_products

# Rows below are invented for the tests.
SUMMARY = "category string, region string, total_sales double, avg_profit_margin double, total_quantity long"
TOP = "region string, product_id string, product_name string, units_sold long, total_revenue double, rank int"


def test_fixed_decimal(spark):
    df = spark.createDataFrame([(0.1,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    got = [r[0] for r in df.select(to_fixed_decimal(F.col("x"))).collect()]
    assert got == [Decimal("0.100000000000000000"), None, None, None, None]


def test_fixed_decimal_rejects_values_too_large(spark):
    df = spark.createDataFrame([(1e21,)], "x double")
    with pytest.raises(PySparkException):
        df.select(to_fixed_decimal(F.col("x"))).collect()


def test_timestamp_text(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 1, 10, 0, 0),), (datetime(2024, 3, 1, 10, 0, 0, 250000),)], "t timestamp")
    assert [r[0] for r in df.select(timestamp_text(F.col("t"))).collect()] == [
        "2024-03-01T10:00:00",
        "2024-03-01T10:00:00.250000",
    ]


def test_sanitize_keeps_integers_and_keys(spark):
    df = spark.createDataFrame([("a", None, 1.5, float("nan"), 3)], SUMMARY)
    out = sanitize_for_export(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "string", "string", "decimal(38,18)", "decimal(38,18)", "bigint"
    ]
    assert tuple(out.first()) == ("a", None, Decimal("1.500000000000000000"), None, 3)


def test_fill_missing_keys_only_null_and_empty(spark):
    df = spark.createDataFrame([(None, "x"), ("", "x"), (" ", "x"), ("0", "x"), ("UNKNOWN", "")], "region string, product_id string")
    out = fill_missing_keys(df, {"region": "UNKNOWN_REGION", "product_id": "UNKNOWN_PRODUCT"}).collect()
    assert [tuple(r) for r in out] == [
        ("UNKNOWN_REGION", "x"),
        ("UNKNOWN_REGION", "x"),
        (" ", "x"),
        ("0", "x"),
        ("UNKNOWN", "UNKNOWN_PRODUCT"),
    ]


def test_summary_items_omit_nulls_and_keep_zero(spark):
    df = spark.createDataFrame([("Games", "South", None, None, None), (None, "South", 10.0, 0.0, 1)], SUMMARY)
    items = {(r.category, r.region): json.loads(r.item) for r in summary_items(df).collect()}
    assert items[("Games", "South")] == {"category": "Games", "region": "South"}
    zero = items[("UNKNOWN_CATEGORY", "South")]
    assert set(zero) == {"category", "region", "total_sales", "avg_profit_margin", "total_quantity"}
    assert Decimal(str(zero["avg_profit_margin"])) == 0


def test_summary_batch_settles_label_collisions(spark):
    df = spark.createDataFrame([("A", None, 1.0, 1.0, 1), ("A", "", 5.0, 0.0, 2)], SUMMARY)
    rows = summary_batch(df).collect()
    assert len(rows) == 1 and rows[0].total_sales == Decimal("5.000000000000000000")


def test_upsert_summary_replaces_rows_and_keeps_others(spark):
    stored_path = new_run_dir(spark, "stored")
    spark.createDataFrame([("Games", "South", 5.0, 5.0, 5), ("Garden", "West", 1.0, 1.0, 1)], SUMMARY).transform(
        sanitize_for_export
    ).write.parquet(stored_path)
    batch = spark.createDataFrame([("Games", "South", None, None, None), ("Books", "North", 190.0, 20.0, 23)], SUMMARY)
    merged = upsert_summary(batch, new_run_dir(spark, "merged"), stored_path)
    got = {(r.category, r.region): r for r in merged.collect()}
    assert set(got) == {("Games", "South"), ("Garden", "West"), ("Books", "North")}
    assert got[("Games", "South")].total_sales is None
    assert got[("Garden", "West")].total_quantity == 1
    fresh = upsert_summary(batch, new_run_dir(spark, "fresh"))
    assert fresh.count() == 2


def test_upsert_is_idempotent_on_its_own_output(spark):
    batch = spark.createDataFrame([("Books", "North", 190.0, 20.0, 23)], SUMMARY)
    first_path = new_run_dir(spark, "first")
    first = upsert_summary(batch, first_path)
    second = upsert_summary(batch, new_run_dir(spark, "second"), first_path)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_upsert_refuses_to_overwrite_its_input(spark):
    batch = spark.createDataFrame([("Books", "North", 190.0, 20.0, 23)], SUMMARY)
    path = new_run_dir(spark, "same")
    upsert_summary(batch, path)
    with pytest.raises(SameLocationError):
        upsert_summary(batch, path, path)


def test_upsert_top_products_keeps_lowest_rank(spark):
    top = spark.createDataFrame(
        [("North", "P1", "Atlas", 10, 1.0, 1), ("North", "P1", "Atlas II", 3, 1.0, 2)], TOP
    )
    rows = upsert_top_products(top, new_run_dir(spark, "top")).collect()
    assert [(r.product_name, r.rank) for r in rows] == [("Atlas", 1)]
    assert upsert_top_products(None, new_run_dir(spark, "none")) is None


def test_upsert_handles_many_keys(spark):
    batch = spark.range(25_000).select(
        F.concat(F.lit("c"), F.col("id")).alias("category"),
        F.lit("r").alias("region"),
        F.col("id").cast("double").alias("total_sales"),
        F.lit(1.0).alias("avg_profit_margin"),
        F.col("id").alias("total_quantity"),
    )
    assert upsert_summary(batch, new_run_dir(spark, "many")).count() == 25_000


def test_stale_items(spark):
    stored = spark.createDataFrame([("North", "P1", "A", 1, 1.0, 1), ("North", "P9", "Z", 1, 1.0, 4)], TOP)
    batch = spark.createDataFrame([("North", "P1", "A", 5, 2.0, 1)], TOP)
    assert [r.product_id for r in stale_items(stored, batch, ["region", "product_id"]).collect()] == ["P9"]
