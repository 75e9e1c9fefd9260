"""The whole reporting run: open the source, normalise, aggregate, publish.

One run reads the sales source, normalises it, and produces six outputs:

* ``sales_summary`` - the category-region summary upserted into the stored
  summary table;
* ``sales_top5_by_region`` - the best sellers per region upserted into the
  stored top-products table;
* four chart datasets: sales per category, margin per category, units per
  region and the region-by-category matrix.

Every output is written into a fresh run folder; the previous stored tables
are only read, so a run that stops part way leaves them intact and a rerun
produces exactly what one clean run would. One output failing is reported in
the status table and does not stop the others.

Once the aggregates exist the outputs are independent, so their small
jobs are submitted side by side and share the executors.

The sales rows are scanned once: a single grouping-sets aggregate yields
the category-region summary, from which every chart dataset is derived,
and the product totals behind the top products. The aggregate is small, so
it is written once to the shared work folder and every later step reads it
instead of the sales.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.export import summary_batch, top_products_batch
from tillroll.operators.normalize import normalize_sales
from tillroll.operators.ranking import top_products
from tillroll.operators.reports import (
    category_margin_report,
    category_sales_report,
    margin_by_category,
    region_quantity_report,
    sales_matrix,
)
from tillroll.operators.summaries import (
    region_category_from_summary,
    region_summary_from_summary,
    sales_by_category,
)
from tillroll.schema import (
    CATEGORY_MARGIN_DATASET,
    CATEGORY_SALES_DATASET,
    HEATMAP_DATASET,
    REGION_QUANTITY_DATASET,
    SUMMARY_TABLE,
    TOP_PRODUCTS_TABLE,
)
from tillroll.session import WorkTables, shared_work_dir
from tillroll.sinks.datasets import Published, publish_datasets
from tillroll.sinks.keyed import upsert_summary, upsert_top_products
from tillroll.sinks.named import show_as, shown_location
from tillroll.sources.readers import scan_with_fallback

log = logging.getLogger(__name__)

OUTPUTS = (
    SUMMARY_TABLE,
    TOP_PRODUCTS_TABLE,
    CATEGORY_SALES_DATASET,
    CATEGORY_MARGIN_DATASET,
    REGION_QUANTITY_DATASET,
    HEATMAP_DATASET,
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


@dataclass(frozen=True)
class SalesSource:
    """Where the sales rows come from: a catalog table, else landed CSV exports."""

    table: str | None = None
    database: str | None = None
    csv_paths: Sequence[str] | None = None


@dataclass(frozen=True)
class StoredTables:
    """The keyed tables left by the previous run; None where there is none yet."""

    summary: str | None = None
    top_products: str | None = None


@dataclass
class ReportRun:
    """What a run produced."""

    run_dir: str
    reader: str
    status: DataFrame
    row_counts: dict[str, int] = field(default_factory=dict)
    locations: dict[str, str] = field(default_factory=dict)


class _StepClock:
    """Logs how long each step of a run took."""

    def __init__(self) -> None:
        self.last = time.perf_counter()

    def done(self, step: str) -> None:
        now = time.perf_counter()
        log.info("report step %s took %.2fs", step, now - self.last)
        self.last = now


def _failure(exc: Exception) -> str:
    return f"failed: {type(exc).__name__}: {exc}"


def chart_datasets(summary: DataFrame, region_summary: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The four chart datasets of a category-region summary, as builders keyed by dataset name."""
    regions = region_summary if region_summary is not None else region_summary_from_summary(summary)
    return {
        CATEGORY_SALES_DATASET: lambda: category_sales_report(sales_by_category(summary)),
        CATEGORY_MARGIN_DATASET: lambda: category_margin_report(margin_by_category(summary)),
        REGION_QUANTITY_DATASET: lambda: region_quantity_report(regions),
        HEATMAP_DATASET: lambda: sales_matrix(region_category_from_summary(summary)),
    }


def _scan_once(sales: DataFrame, work: WorkTables) -> tuple[DataFrame, DataFrame, int]:
    """The category-region summary, the product totals and the input row count from one scan.

    One ``GROUPING SETS`` aggregate computes both groupings: every task
    aggregates its rows for both before the shuffle, so the source is read
    and parsed once. The small result is written once to the shared work
    folder and split by grouping id.
    """
    both = sales.groupingSets(
        [["category", "region"], ["region", "product_id", "product_name"]],
        "category",
        "region",
        "product_id",
        "product_name",
    ).agg(
        F.sum("total_amount").alias("total_sales"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("grouping"),
    )
    stored = work.write(both, "run-aggregates")
    by_category = F.col("grouping") == F.lit(3)
    summary = stored.where(by_category).select(
        "category", "region", "total_sales", "avg_profit_margin", "total_quantity"
    )
    totals = stored.where(~by_category).select(
        "region",
        "product_id",
        "product_name",
        F.col("total_quantity").alias("units_sold"),
        F.col("total_sales").alias("total_revenue"),
    )
    input_rows = stored.where(by_category).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    return summary, totals, int(input_rows)


def run_sales_report(
    spark: SparkSession,
    source: SalesSource,
    output_root: str,
    previous: StoredTables | None = None,
    k: int = 5,
    names_in: str | None = None,
) -> ReportRun:
    """Run the whole report; returns the run folder, the reader used and the status table.

    ``status`` has one row per output: ``output``, ``status`` (``'ok'`` or
    text naming the failure) and ``row_count``, the rows this run wrote
    there (for the keyed tables, the distinct keys of this run's batch).

    With ``names_in``, a catalog database, every output is shown there under
    its own name once it is complete, and the stored tables to merge into are
    those that the last run left under their names, unless ``previous`` names
    others. An output that fails or has no rows leaves its name as it was.
    """
    previous = previous or StoredTables()
    if names_in:
        previous = StoredTables(
            previous.summary or shown_location(spark, f"{names_in}.{SUMMARY_TABLE}"),
            previous.top_products or shown_location(spark, f"{names_in}.{TOP_PRODUCTS_TABLE}"),
        )
    clock = _StepClock()
    shared_work_dir(spark)
    raw, reader = scan_with_fallback(spark, source.table, source.csv_paths, source.database)
    sales = normalize_sales(raw)
    run_dir = f"{output_root.rstrip('/')}/run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"

    with WorkTables(spark) as work:
        run = _publish(spark, sales, reader, run_dir, previous, k, work, clock)
    if names_in:
        for name, location in run.locations.items():
            show_as(spark, f"{names_in}.{name}", location)
    return run


def _publish(
    spark: SparkSession,
    sales: DataFrame,
    reader: str,
    run_dir: str,
    previous: StoredTables,
    k: int,
    work: WorkTables,
    clock: _StepClock,
) -> ReportRun:
    """Aggregate once, then write the six outputs; intermediates live in ``work``."""
    summary, totals, input_rows = _scan_once(sales, work)
    clock.done("aggregate sales")
    top, top_failure = None, None
    try:
        top = work.write(top_products(totals, k), "run-top-products")
        clock.done("top products")
    except Exception as exc:  # the other outputs do not need it
        top_failure = exc
    region_summary = region_summary_from_summary(summary)

    summary_rows, region_rows = summary.agg(
        F.count(F.lit(1)), F.count_distinct("region") + F.max(F.col("region").isNull().cast("int"))
    ).first()
    row_counts = {
        "input": input_rows,
        "summary_by_category_region": int(summary_rows),
        "summary_by_region": int(region_rows or 0),
        "top5": top.count() if top is not None else 0,
    }
    log.info("report run %s read %s rows with %s: %s", run_dir, row_counts["input"], reader, row_counts)
    clock.done("row counts")

    def keyed(name: str, write, batch_of) -> tuple[str, int, str | None]:
        try:
            location = f"{run_dir}/{name}"
            write(location)
            result = ("ok", batch_of().count(), location)
            clock.done(name)
            return result
        except Exception as exc:  # one failed output must not stop the others
            log.exception("output %s failed", name)
            return _failure(exc), 0, None

    def write_top(location: str) -> None:
        if top_failure is not None:
            raise top_failure
        upsert_top_products(top, location, previous.top_products)

    def charts() -> list[Published]:
        published = publish_datasets(chart_datasets(summary, region_summary), run_dir)
        clock.done("chart datasets")
        return published

    # The outputs only read the small aggregates, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        summary_out = pool.submit(
            keyed, SUMMARY_TABLE, lambda loc: upsert_summary(summary, loc, previous.summary), lambda: summary_batch(summary)
        )
        top_out = pool.submit(keyed, TOP_PRODUCTS_TABLE, write_top, lambda: top_products_batch(top))
        chart_out = pool.submit(charts)
        results = {SUMMARY_TABLE: summary_out.result(), TOP_PRODUCTS_TABLE: top_out.result()}
        for published in chart_out.result():
            if published.error is not None:
                log.error("dataset %s failed: %s", published.dataset, published.error)
                results[published.dataset] = (f"failed: {published.error}", 0, None)
            elif published.location is None:
                results[published.dataset] = ("skipped: no rows", 0, None)
            else:
                results[published.dataset] = ("ok", published.row_count, published.location)

    statuses = [(name, results[name][0], results[name][1]) for name in OUTPUTS]
    locations = {name: results[name][2] for name in OUTPUTS if results[name][2] is not None}
    status = spark.createDataFrame(statuses, STATUS_SCHEMA)
    return ReportRun(run_dir, reader, status, row_counts, locations)
