"""Readers, the fallback between them, and the whole report run on small feeds."""

from __future__ import annotations

import pytest

from tillroll.plans.report_job import OUTPUTS, SalesSource, StoredTables, run_sales_report
from tillroll.session import new_run_dir
from tillroll.sources.readers import NoSourceError, scan_csv_inferred, scan_csv_strings, scan_with_fallback

# Invented export: leading zeros, a comma and quotes inside a name, padded and dirty numbers.
CSV_TEXT = (
    "category,sale_region,sale_id,item_name,sale_amount,amount,quantity_sold,qty,profit,margin\n"
    'Books,North,001,"Atlas, ""deluxe""",200,999,3,9,50,77\n'
    "Books,North,002,Novel, 0 ,999,3.7,9,5,77\n"
    "Toys,,003,Kite,$5,999,abc,9,1,77\n"
)


@pytest.fixture()
def landed_csv(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "export_0001.csv").write_text(CSV_TEXT, encoding="utf-8")
    return str(folder)


def test_csv_strings_keep_text(spark, landed_csv):
    df = scan_csv_strings(spark, landed_csv)
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    rows = {r.sale_id: r for r in df.collect()}
    assert set(rows) == {"001", "002", "003"}
    assert rows["001"].item_name == 'Atlas, "deluxe"'
    assert rows["002"].sale_amount == " 0 "
    assert rows["003"].sale_region is None


@pytest.mark.parametrize("scan", [scan_csv_strings, scan_csv_inferred])
def test_columns_go_by_each_files_own_header(spark, tmp_path, scan):
    folder = tmp_path / "two exports"
    folder.mkdir()
    (folder / "a.csv").write_text("sale_id,category,sale_region\n1,Books,North\n")
    (folder / "b.csv").write_text("sale_region,sale_id,category\nSouth,2,Toys\n")
    (folder / "c.csv").write_text("category,sale_id,item.name\nGames,x3,Kite\n")
    (folder / "d.csv").write_text("")
    rows = scan(spark, str(folder)).select("sale_id", "category", "sale_region", "`item.name`").collect()
    assert sorted(map(tuple, rows)) == [("1", "Books", "North", None), ("2", "Toys", "South", None), ("x3", "Games", None, "Kite")]


def test_csv_inferred_turns_ids_into_numbers(spark, landed_csv):
    df = scan_csv_inferred(spark, landed_csv)
    assert sorted(r.sale_id for r in df.collect()) == [1, 2, 3]


def test_fallback_prefers_the_catalog_table_even_if_empty(spark, landed_csv):
    spark.createDataFrame([], "category string").createOrReplaceTempView("empty_sales")
    df, reader = scan_with_fallback(spark, "empty_sales", [landed_csv])
    assert reader == "catalog" and df.count() == 0


def test_fallback_reads_text_csv_when_no_table(spark, landed_csv):
    df, reader = scan_with_fallback(spark, "no_such_sales_table", [landed_csv])
    assert reader == "csv_text"
    assert "001" in [r.sale_id for r in df.collect()]


def test_fallback_fails_naming_the_sources(spark, tmp_path):
    with pytest.raises(NoSourceError, match="no_such_sales_table"):
        scan_with_fallback(spark, "no_such_sales_table", [str(tmp_path / "nothing_here")])


def _status(run):
    return {r.output: (r.status, r.row_count) for r in run.status.collect()}


def test_report_run_writes_every_output(spark, landed_csv):
    run = run_sales_report(spark, SalesSource(table="no_such_sales_table", csv_paths=[landed_csv]), new_run_dir(spark, "runs"))
    status = _status(run)
    assert list(status) == list(OUTPUTS)
    assert all(s == "ok" for s, _ in status.values()), status
    assert status["sales_summary"] == ("ok", 2)
    assert status["heatmap_region_category"] == ("ok", 1)
    assert run.row_counts["input"] == 3
    summary = spark.read.parquet(run.locations["sales_summary"])
    assert sorted((r.category, r.region) for r in summary.collect()) == [("Books", "North"), ("Toys", "UNKNOWN_REGION")]


def test_report_run_isolates_a_failed_output(spark, landed_csv, tmp_path):
    broken = tmp_path / "broken_summary"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not parquet")
    previous = StoredTables(summary=str(broken))
    run = run_sales_report(spark, SalesSource(csv_paths=[landed_csv]), new_run_dir(spark, "runs"), previous)
    status = _status(run)
    assert status["sales_summary"][0].startswith("failed")
    assert all(status[name][0] == "ok" for name in OUTPUTS[1:])


def test_report_run_with_no_rows_skips_datasets(spark):
    spark.createDataFrame([], "category string, region string, total_amount double").createOrReplaceTempView("no_rows")
    run = run_sales_report(spark, SalesSource(table="no_rows"), new_run_dir(spark, "runs"))
    status = _status(run)
    assert status["total_sales_by_category"] == ("skipped: no rows", 0)
    assert status["heatmap_region_category"] == ("skipped: no rows", 0)


def test_report_run_requires_category(spark):
    spark.createDataFrame([("North", 1.0)], "region string, total_amount double").createOrReplaceTempView("no_category")
    with pytest.raises(ValueError, match="category"):
        run_sales_report(spark, SalesSource(table="no_category"), new_run_dir(spark, "runs"))


def test_report_run_leaves_previous_tables_unchanged(spark, landed_csv):
    first = run_sales_report(spark, SalesSource(csv_paths=[landed_csv]), new_run_dir(spark, "runs"))
    before = sorted(map(tuple, spark.read.parquet(first.locations["sales_summary"]).collect()))
    previous = StoredTables(first.locations["sales_summary"], first.locations["sales_top5_by_region"])
    second = run_sales_report(spark, SalesSource(csv_paths=[landed_csv]), new_run_dir(spark, "runs"), previous)
    after = sorted(map(tuple, spark.read.parquet(first.locations["sales_summary"]).collect()))
    assert before == after
    rerun = sorted(map(tuple, spark.read.parquet(second.locations["sales_summary"]).collect()))
    assert rerun == before


def test_csv_strings_can_keep_empty_strings(spark, tmp_path):
    folder = tmp_path / "quoted"
    folder.mkdir()
    (folder / "export.csv").write_text('category,sale_region\n"",North\n,South\n', encoding="utf-8")
    plain = sorted((r.sale_region, r.category) for r in scan_csv_strings(spark, str(folder), keep_empty_strings=False).collect())
    kept = sorted((r.sale_region, r.category) for r in scan_csv_strings(spark, str(folder)).collect())
    assert plain == [("North", None), ("South", None)]
    assert kept == [("North", ""), ("South", None)]


def test_command_line_runs_the_report(spark, landed_csv, capsys):
    from tillroll.cli import main

    code = main(["--csv", landed_csv, "--output", new_run_dir(spark, "cli")])
    assert code == 0
    assert '"row_counts"' in capsys.readouterr().out


def test_report_run_reports_an_unwritable_summary(spark, landed_csv, monkeypatch):
    import tillroll.plans.report_job as report_job

    def refuse(summary, output, stored_path=None):
        raise PermissionError(f"cannot write {output}")

    monkeypatch.setattr(report_job, "upsert_summary", refuse)
    run = run_sales_report(spark, SalesSource(csv_paths=[landed_csv]), new_run_dir(spark, "runs"))
    status = _status(run)
    assert status["sales_summary"][0].startswith("failed: PermissionError")
    assert all(status[name][0] == "ok" for name in OUTPUTS[1:])
    assert "sales_summary" not in run.locations


def test_a_failing_top_five_leaves_the_other_outputs_whole(spark, sf001, monkeypatch):
    from tillroll.plans import report_job
    from tillroll.session import new_run_dir

    def broken(*_):
        raise RuntimeError("no ranking")

    monkeypatch.setattr(report_job, "top_products", broken)
    spark.read.parquet(f"{sf001}/sale_rows.parquet").createOrReplaceTempView("sales_without_ranking")
    run = report_job.run_sales_report(spark, report_job.SalesSource(table="sales_without_ranking"), new_run_dir(spark, "runs"))
    status = {r.output: r.status for r in run.status.collect()}
    assert "no ranking" in status.pop(report_job.TOP_PRODUCTS_TABLE) and set(status.values()) == {"ok"} and len(status) == 5


def test_results_are_found_by_name_and_merged_by_the_next_run(spark, landed_csv):
    database = f"reports_{new_run_dir(spark, 'names')[-12:]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{new_run_dir(spark, 'database')}'")
    # Invented sale under a key that the landed exports do not have.
    spark.createDataFrame([("Garden", "West", 12.0)], "category string, region string, total_amount double").createOrReplaceTempView("one_sale")
    first = run_sales_report(spark, SalesSource(table="one_sale"), new_run_dir(spark, "runs"), names_in=database)
    assert spark.table(f"{database}.sales_summary").count() == 1
    second = run_sales_report(spark, SalesSource(csv_paths=[landed_csv]), new_run_dir(spark, "runs"), names_in=database)
    assert first.run_dir != second.run_dir
    merged = spark.table(f"{database}.sales_summary")
    assert merged.where("category = 'Garden' AND region = 'West'").count() == 1
    assert merged.count() == 1 + second.row_counts["summary_by_category_region"]
    chart = spark.table(f"{database}.total_sales_by_category")
    assert chart.where("category = 'Garden'").count() == 0
