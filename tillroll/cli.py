"""Command line for the scheduled sales report.

Run it where a SparkSession can be created, for example::

    spark-submit --py-files tillroll.zip --conf spark.checkpoint.dir=hdfs:///work/tillroll \\
        tillroll/cli.py --database retail --table till_lines --csv s3://bucket/raw/ \\
        --output s3://bucket/reports --names-in reports

It prints the status table and one JSON line with the run folder, where each
output went and the row counts, and exits with 1 when any output failed.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tillroll.plans.report_job import SalesSource, StoredTables, run_sales_report


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Run the sales report and upsert the stored tables.")
    parser.add_argument("--table", help="catalog table with the sales rows")
    parser.add_argument("--database", help="catalog database of the table")
    parser.add_argument("--csv", action="append", default=None, help="folder of landed CSV exports (repeatable)")
    parser.add_argument("--output", required=True, help="folder under which this run's folder is created")
    parser.add_argument("--names-in", help="catalog database that shows every current result under a fixed name")
    parser.add_argument("--previous-summary", help="stored summary table of the previous run")
    parser.add_argument("--previous-top-products", help="stored top-products table of the previous run")
    parser.add_argument("--top", type=int, default=5, help="best sellers kept per region")
    args = parser.parse_args(argv)
    if args.table is None and not args.csv:
        parser.error("name a --table, a --csv folder, or both")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("tillroll-sales-report").getOrCreate()
    run = run_sales_report(
        spark,
        SalesSource(table=args.table, database=args.database, csv_paths=args.csv),
        args.output,
        StoredTables(args.previous_summary, args.previous_top_products),
        k=args.top,
        names_in=args.names_in,
    )
    rows = run.status.collect()
    run.status.show(truncate=False)
    print(json.dumps({"run_dir": run.run_dir, "reader": run.reader, "locations": run.locations, "row_counts": run.row_counts}))
    return 0 if all(row.status in ("ok", "skipped: no rows") for row in rows) else 1


if __name__ == "__main__":
    sys.exit(main())
