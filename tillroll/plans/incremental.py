"""Report runs that read only the sales rows that arrived since the last run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.normalize import normalize_sales
from tillroll.operators.ranking import product_order, top_k_within, top_products
from tillroll.plans.feeds import TYPED_FEED
from tillroll.schema import SUMMARY_KEYS
from tillroll.session import new_run_dir, shared_work_dir
from tillroll.sinks.parts import SummedTable
from tillroll.sources.readers import read_table
from tillroll.streaming.jobs import VersionedTable

PRODUCT_KEYS = ("region", "product_id", "product_name")
MEASURES = ("total_sales", "margins", "with_margin", "total_quantity", "rows")
RUNS = "run_month date, rows_read long, changed_keys long, new_keys long, entered_top long, left_top long"


@dataclass
class RunCounts:
    rows_read: int
    changed_keys: int
    new_keys: int
    entered_top: int
    left_top: int


class RunningReport:
    """The category-region summary and the best sellers per region, kept current run by run.

    ``folder`` holds the sums behind both, and the best sellers of every part
    of the products, so a run reads its own rows and what they touch.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 5, parts: int = 8) -> None:
        shared_work_dir(spark)
        self.spark, self.k = spark, k
        self.groups = SummedTable(f"{folder}/summary", SUMMARY_KEYS, MEASURES, parts)
        self.products = SummedTable(f"{folder}/products", PRODUCT_KEYS, ["units_sold", "total_revenue"], parts)
        self.best = VersionedTable(f"{folder}/best")

    def add(self, arrived: DataFrame, number: int) -> RunCounts:
        """One run over canonical sales rows that no earlier run had. Numbers ascend; a run may be repeated."""
        sums = arrived.groupBy("category", *PRODUCT_KEYS).agg(
            F.sum("total_amount").alias("total_sales"),
            F.sum("profit_margin").alias("margins"),
            F.count("profit_margin").alias("with_margin"),
            F.sum("quantity").alias("total_quantity"),
            F.count("*").alias("rows"),
        ).checkpoint()
        groups = sums.groupBy(*SUMMARY_KEYS).agg(*(F.sum(c).alias(c) for c in MEASURES))
        changed = self.groups.read(self.spark, number, self.groups.add(groups, number))
        new = changed.agg(F.count_if(F.col("since") == number)).first()[0]
        rows, keys = groups.agg(F.sum("rows"), F.count("*")).first()

        products = sums.groupBy(*PRODUCT_KEYS).agg(F.sum("total_quantity").alias("units_sold"), F.sum("total_sales").alias("total_revenue"))
        touched = self.products.add(products, number)
        best = top_k_within(self.products.read(self.spark, number, touched).drop("since"), product_order(), ("region", "part"), self.k).drop("rank")
        earlier = self.best.before(self.spark, number)
        if earlier:
            best = best.unionByName(earlier.where(~F.col("part").isin(touched)))
        sides = top_products(self.best.write(best, number).drop("part"), self.k).select(*PRODUCT_KEYS, F.lit(1).alias("side"))
        if earlier:
            sides = sides.unionByName(top_products(earlier.drop("part"), self.k).select(*PRODUCT_KEYS, F.lit(-1).alias("side")))
        moved = sides.groupBy(*PRODUCT_KEYS).agg(F.sum("side").alias("side"))
        entered, left = moved.agg(F.count_if(F.col("side") > 0), F.count_if(F.col("side") < 0)).first()
        return RunCounts(rows, keys, new, entered, left)

    def summary(self, number: int) -> DataFrame:
        """The category-region summary over all rows up to the run of this number."""
        margin = F.try_divide("margins", "with_margin").alias("avg_profit_margin")
        return self.groups.read(self.spark, number).select(*SUMMARY_KEYS, "total_sales", margin, "total_quantity")

    def top_products(self, number: int) -> DataFrame:
        """The best sellers per region over all rows up to the run of this number."""
        return top_products(self.best.before(self.spark, number + 1).drop("part"), self.k)


def month_number(month: date) -> int:
    return 12 * month.year + month.month


def run_by_month(report: RunningReport, feed: DataFrame) -> DataFrame:
    """One run per calendar month of arrival in which rows of the feed arrived; a row of counts per run."""
    month = F.trunc(F.col("ingested_at").cast("date"), "month")
    months = sorted(row[0] for row in feed.where("ingested_at IS NOT NULL").select(month).distinct().collect())
    counts = []
    for first in months:
        start = F.lit(first).cast("timestamp")
        arrived = feed.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < F.add_months(F.lit(first), 1).cast("timestamp")))
        done = report.add(normalize_sales(arrived), month_number(first))
        counts.append((first, done.rows_read, done.changed_keys, done.new_keys, done.entered_top, done.left_top))
    return report.spark.createDataFrame(counts, RUNS)


def incremental_report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report run month by month, each run over the rows that arrived in it; what every run read and changed."""
    return run_by_month(RunningReport(spark, new_run_dir(spark, "running-report")), read_table(spark, tables_dir, TYPED_FEED))
