"""tillroll: retail sales reporting as Spark DataFrame jobs.

The library reads sales feeds whose column names and types disagree, maps
them onto one canonical schema, and builds the reports a sales team publishes:
revenue, margin and units per category and region, the best-selling products
per region, a region-by-category matrix, keyed summary tables that later runs
upsert into, and chart-ready datasets.

Layout:

* ``functions`` - column expressions (text-to-number parsing, key labels,
  export encodings).
* ``operators`` - ``DataFrame -> DataFrame`` transformations (normalisation,
  aggregates, ranking, reports, validation, approximate and analytic jobs).
* ``sources`` / ``sinks`` - readers for catalog tables and landed CSV,
  keyed-table upserts and dataset exports.
* ``plans`` - whole jobs and the named queries over a folder of tables.
* ``streaming`` - the same reports kept current with Structured Streaming.

The most used entry points are importable from here.
"""

from tillroll.operators.normalize import normalize_sales
from tillroll.operators.ranking import rank_products, top_products, top_products_by_region
from tillroll.operators.summaries import (
    product_totals_by_region,
    summary_by_category_region,
    summary_by_region,
)
from tillroll.plans.report_job import SalesSource, StoredTables, run_sales_report
from tillroll.schema import CANONICAL_COLUMNS

__all__ = [
    "CANONICAL_COLUMNS",
    "SalesSource",
    "StoredTables",
    "normalize_sales",
    "product_totals_by_region",
    "rank_products",
    "run_sales_report",
    "summary_by_category_region",
    "summary_by_region",
    "top_products",
    "top_products_by_region",
]
