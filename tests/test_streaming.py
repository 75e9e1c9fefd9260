"""Streams over files landed in waves, stopped and restarted, end where the batch reports end."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from tillroll.operators.normalize import normalize_sales
from tillroll.operators.ranking import top_products
from tillroll.operators.summaries import product_totals_by_region, summary_by_category_region
from tillroll.schema import SALE_ROWS_SCHEMA
from tillroll.streaming import jobs

START = datetime(2025, 1, 1)


def _rows(first_id: int, count: int):
    # Invented sales lines; every few rows has a null region, an empty category or a NaN amount.
    rows = []
    for i in range(first_id, first_id + count):
        region = None if i % 11 == 0 else ["North", "South", " East ", ""][i % 4]
        category = "" if i % 13 == 0 else ["Books", "Toys", "books"][i % 3]
        amount = float("nan") if i % 97 == 0 else float(i % 50) - 5.0
        rows.append(
            (
                i,
                START + timedelta(hours=i),
                START + timedelta(hours=i, minutes=30),
                category,
                region,
                f"SKU-{i % 17:09d}",
                f"Producto {i % 17}",
                amount,
                (i % 7) - 1,
                float(i % 40),
            )
        )
    return rows


@pytest.fixture()
def landing(spark, tmp_path):
    folder = tmp_path / "landing"

    def land(wave: int, first_id: int, count: int):
        spark.createDataFrame(_rows(first_id, count), SALE_ROWS_SCHEMA).repartition(2).write.parquet(
            str(folder / f"wave={wave:02d}")
        )

    return str(folder), land


def _run_twice(landing, start):
    folder, land = landing
    land(0, 0, 300)
    first = start()
    first.awaitTermination()
    land(1, 300, 300)
    land(2, 600, 200)
    second = start()
    second.awaitTermination()
    assert second.exception() is None


def _sorted(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in row) for row in df.collect()), key=str)


def test_summary_stream_survives_restart(spark, landing, tmp_path):
    folder, _ = landing
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def start():
        stream = jobs.sales_file_stream(spark, f"{folder}/*/*.parquet", files_per_trigger=1)
        return jobs.start_summary_stream(stream, out, checkpoint)

    _run_twice(landing, start)
    expected = summary_by_category_region(normalize_sales(spark.read.parquet(f"{folder}/*/*.parquet")))
    got = jobs.current_summary(spark, out)
    assert len(_sorted(got)) == len(_sorted(expected))
    exp = {(r.category, r.region): r for r in expected.collect()}
    for r in got.collect():
        e = exp[(r.category, r.region)]
        assert r.total_quantity == e.total_quantity
        assert (r.total_sales != r.total_sales and e.total_sales != e.total_sales) or r.total_sales == pytest.approx(e.total_sales)


def test_top_products_stream_survives_restart(spark, landing, tmp_path):
    folder, _ = landing
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def start():
        stream = jobs.sales_file_stream(spark, f"{folder}/*/*.parquet", files_per_trigger=2)
        return jobs.start_product_totals_stream(stream, out, checkpoint)

    _run_twice(landing, start)
    expected = top_products(product_totals_by_region(normalize_sales(spark.read.parquet(f"{folder}/*/*.parquet"))))
    key = ["region", "rank", "product_id", "units_sold"]
    want = sorted(map(str, expected.select(key).collect()))
    assert sorted(map(str, jobs.current_top_products(spark, out).select(key).collect())) == want
    assert sorted(map(str, jobs.published_top_products(spark, out).select(key).collect())) == want


def test_replayed_batches_do_not_double_count(spark, landing, tmp_path):
    folder, land = landing
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    land(0, 0, 100)

    def start():
        stream = jobs.sales_file_stream(spark, f"{folder}/*/*.parquet")
        return jobs.start_summary_stream(stream, out, checkpoint)

    for _ in range(3):
        q = start()
        q.awaitTermination()
    total = jobs.current_summary(spark, out).agg({"total_quantity": "sum"}).first()[0]
    assert total == sum(r[8] for r in _rows(0, 100))


def test_hourly_sales_close_hours_and_drop_late_rows(spark, tmp_path):
    # Invented sales in sale-time order, then one row far older than the lateness allowance.
    folder = tmp_path / "landing"
    in_order = [
        (i, START + timedelta(minutes=20 * i), START + timedelta(minutes=20 * i + 1), "Books", ["North", "South"][i % 2],
         "SKU-1", "Atlas", float(i), 1, 10.0)
        for i in range(60)
    ]
    late = [(999, START, START + timedelta(hours=30), "Books", "North", "SKU-1", "Atlas", 1000.0, 1, 10.0)]
    spark.createDataFrame(in_order[:30], SALE_ROWS_SCHEMA).coalesce(1).write.parquet(str(folder / "wave=00"))
    out, checkpoint = str(tmp_path / "hourly"), str(tmp_path / "checkpoint")

    def start():
        stream = jobs.sales_file_stream(spark, f"{folder}/*/*.parquet", files_per_trigger=1)
        return jobs.start_hourly_region_sales(stream, out, checkpoint, lateness="1 hour")

    first = start()
    first.awaitTermination()
    spark.createDataFrame(in_order[30:], SALE_ROWS_SCHEMA).coalesce(1).write.parquet(str(folder / "wave=01"))
    spark.createDataFrame(late, SALE_ROWS_SCHEMA).coalesce(1).write.parquet(str(folder / "wave=02"))
    second = start()
    second.awaitTermination()
    written = {(r.region, r.hour_start): (r.total_sales, r.sales_lines) for r in spark.read.parquet(out).collect()}
    brute = {}
    for row in in_order:
        hour = row[1].replace(minute=0, second=0, microsecond=0)
        total, lines = brute.get((row[4], hour), (0.0, 0))
        brute[(row[4], hour)] = (total + row[7], lines + 1)
    last_closed = max(r[1] for r in in_order) - timedelta(hours=2)
    for key, value in brute.items():
        if key[1] < last_closed:
            assert written[key] == value
    assert all(value == brute[key] for key, value in written.items())


def test_a_replayed_version_replaces_the_first_and_an_unfinished_one_is_ignored(spark, tmp_path):
    folder = str(tmp_path / "totals")
    table = jobs.VersionedTable(folder, keep=2)
    # Invented totals: micro-batch 1 is written twice, and a writer stops part way through micro-batch 2.
    for batch_id, units in ((0, 5), (1, 7), (1, 7)):
        table.write(spark.createDataFrame([("North", units)], "region string, units long"), batch_id)
    (tmp_path / "totals" / "batch-2-stopped").mkdir()
    assert [tuple(r) for r in jobs.current_table(spark, folder).collect()] == [("North", 7)]
    assert [tuple(r) for r in table.before(spark, 2).collect()] == [("North", 7)]
    assert len(list((tmp_path / "totals").glob("batch-*/_SUCCESS"))) == 2


def test_totals_read_by_a_micro_batch_do_not_grow_with_the_batches_before(spark, landing, tmp_path):
    folder, land = landing
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    sizes = []
    for wave in range(4):
        land(wave, 0, 200)  # the same keys every time
        stream = jobs.sales_file_stream(spark, f"{folder}/*/*.parquet", files_per_trigger=1)
        jobs.start_summary_stream(stream, out, checkpoint).awaitTermination()
        sizes.append(jobs.current_summary(spark, out).count())
    assert sizes == sizes[:1] * 4
    assert jobs.current_summary(spark, out).agg({"total_quantity": "sum"}).first()[0] == 4 * sum(r[8] for r in _rows(0, 200))


def test_summary_upsert_stream_across_a_restart(spark, landing, tmp_path):
    from tillroll.sinks.keyed import upsert_summary

    folder, land = landing
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    stored = str(tmp_path / "stored")
    # Invented stored table from an earlier run: one key the stream refreshes, one it never sees.
    spark.createDataFrame(
        [("Books", "North", D("1"), D("1"), 1), ("Garden", "West", D("2"), D("2"), 2)],
        "category string, region string, total_sales decimal(38,18), avg_profit_margin decimal(38,18), total_quantity long",
    ).write.parquet(stored)

    def start():
        stream = jobs.sales_file_stream(spark, f"{folder}/*/*.parquet", files_per_trigger=1)
        return jobs.start_summary_upsert_stream(stream, stored, out, checkpoint)

    land(0, 0, 150)
    land(1, 150, 150)
    start().awaitTermination()
    land(2, 300, 150)
    start().awaitTermination()
    streamed = jobs.current_stored_summary(spark, out)
    everything = summary_by_category_region(normalize_sales(spark.read.parquet(f"{folder}/*/*.parquet")))
    batch = upsert_summary(everything, str(tmp_path / "batch"), stored)

    def rows(df):
        return sorted((tuple(None if v is None else str(v) for v in r) for r in df.collect()), key=repr)

    assert rows(streamed) == rows(batch)
