"""Reports on how prices and sales moved over time."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schema import MISSING_CATEGORY_LABEL, MISSING_PRODUCT_LABEL, MISSING_REGION_LABEL
from tillroll.session import new_run_dir, shared_work_dir

#: Two to this power are the registers of a stored sketch: an error of 0.4% for large counts, 64 KB at most.
SKETCH_SIZE = 16


def month_of(moment: str) -> Column:
    """The first day of the calendar month of a timestamp column."""
    return F.trunc(F.col(moment).cast("date"), "month")


def usable(value: str) -> Column:
    """The number, or null where it is NaN."""
    return F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))


def previous_prices(sales: DataFrame) -> DataFrame:
    """Each sale beside its product's last earlier unit price.

    Adds ``unit_price`` (null without an amount or units), and the time and
    price of the latest sale of the same product strictly before this one that
    has a price; of several at that moment, the highest.

    Sales lie in slices by product and time. A slice starts from the latest
    price that earlier slices hold of its products, so a product with a great
    part of all sales is spread over many tasks.
    """
    shared_work_dir(sales.sparkSession)
    amount, units = usable("total_amount"), F.col("quantity")
    rows = sales.select("sale_id", "product_id", "sold_at", "profit_margin", F.when(units != 0, amount / units).alias("unit_price"))
    # Sales without a product or time have no earlier ones; their ids spread them.
    spread = F.when(F.col("product_id").isNull() | F.col("sold_at").isNull(), F.xxhash64("sale_id"))
    sliced = rows.repartitionByRange("product_id", "sold_at", spread).withColumn("slice", F.spark_partition_id()).checkpoint()
    priced = F.when(F.col("unit_price").isNotNull() & F.col("sold_at").isNotNull(), F.struct("sold_at", "unit_price"))
    slices = Window.partitionBy("of_product").orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = sliced.where(F.col("product_id").isNotNull()).groupBy(F.col("product_id").alias("of_product"), F.col("slice").alias("of_slice"))
    carried = last.agg(F.max(priced).alias("last")).withColumn("before", F.max("last").over(slices)).drop("last")
    own = Window.partitionBy("slice", "product_id", spread).orderBy(F.unix_micros("sold_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = sliced.withColumn("earlier", F.max(priced).over(own)).join(
        carried, (F.col("product_id") == F.col("of_product")) & (F.col("slice") == F.col("of_slice")), "left"
    )
    previous = F.when(F.col("product_id").isNotNull() & F.col("sold_at").isNotNull(), F.coalesce("earlier", "before"))
    return found.select(
        "sale_id", "product_id", "sold_at", "profit_margin", "unit_price",
        previous["unit_price"].alias("previous_price"), previous["sold_at"].alias("previous_sold_at"),
    )


def change_drivers(sales: DataFrame, least_share: float = 0.001) -> DataFrame:
    """Which categories, regions, products and combinations moved sales between the last two months.

    A combination leaves open what is null; all open is the grand total.
    Missing labels have a name, so they can't be mistaken for open ones.
    Returned are those whose change is at least ``least_share`` of the earlier
    month's grand total. Sales are summed once per finest combination, and the
    coarser ones are built from those sums.
    """
    shared_work_dir(sales.sparkSession)
    month = month_of("sold_at")
    current = F.lit(sales.agg(F.max(month)).first()[0]).cast("date")
    labels = {"category": MISSING_CATEGORY_LABEL, "region": MISSING_REGION_LABEL, "product_id": MISSING_PRODUCT_LABEL}
    named = [F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(label)).alias(c) for c, label in labels.items()]
    amount = F.coalesce(usable("total_amount"), F.lit(0.0))
    total = lambda when: F.sum(F.when(month == when, amount).otherwise(0.0))
    finest = sales.where(month >= F.add_months(current, -1)).select(*named, "sold_at", "total_amount").groupBy(*labels)
    finest = finest.agg(total(F.add_months(current, -1)).alias("previous"), total(current).alias("current")).checkpoint()
    least = least_share * (finest.agg(F.sum("previous")).first()[0] or 0.0)
    both = finest.cube(*labels).agg(F.sum("previous").alias("previous_sales"), F.sum("current").alias("current_sales"), F.count("*").alias("found"))
    change = F.col("current_sales") - F.col("previous_sales")
    return both.where("found > 0").withColumn("sales_change", change).where(F.abs("sales_change") >= least).drop("found")


def level_starts(values: np.ndarray) -> list[int]:
    """Where each span of a lasting level begins.

    The spans minimise the squared distance of every month from its span's
    mean plus a penalty per span, by dynamic programming over the last span's
    start. Among equals the fewest spans win, then the earliest cuts.
    """
    n, steps = len(values), np.diff(values)
    penalty = 3 * math.log(n) * float((steps**2).mean()) / 2 if n > 1 else 0.0
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    even = 1e-9 * (squares[-1] + penalty)
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for end in range(1, n + 1):
        starts = np.arange(end)
        cost = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        totals = cost + penalty + np.array([total for total, _ in best])
        near = np.flatnonzero(totals <= totals.min() + even)
        cuts = min(((*best[i][1], int(i)) for i in near), key=lambda c: (len(c), c))
        best.append((float(totals[cuts[-1]]), cuts))
    return list(best[-1][1])


def level_changes(sales: DataFrame) -> DataFrame:
    """The spans of months in which sales of a category in a region kept one level.

    One row per span: its first and last month and the mean of its monthly
    sales. Months without sales count as 0, from the first month of all sales
    to the last.
    """
    sold = sales.where(F.col("sold_at").isNotNull())
    first, last = sold.agg(F.min(month_of("sold_at")), F.max(month_of("sold_at"))).first()
    months = 12 * (last.year - first.year) + last.month - first.month + 1 if first else 0
    start = F.lit(first).cast("date")
    place = F.months_between(month_of("sold_at"), start).cast("int").alias("place")
    monthly = sold.groupBy("category", "region", place).agg(F.coalesce(F.sum(usable("total_amount")), F.lit(0.0)).alias("amount"))
    by_place = F.map_from_entries(F.collect_list(F.struct("place", "amount")))
    amounts = monthly.groupBy("category", "region").agg(by_place.alias("found")).select(
        "category", "region", F.transform(F.sequence(F.lit(0), F.lit(max(months - 1, 0))), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0.0))).alias("amounts")
    )

    @F.pandas_udf("array<int>")
    def starts(values: pd.Series) -> pd.Series:
        return values.map(level_starts)

    spans = amounts.withColumn("starts", starts("amounts")).select("*", F.posexplode("starts").alias("number", "from"))
    to = F.coalesce(F.get("starts", F.col("number") + 1), F.lit(months))
    mean = F.aggregate(F.slice("amounts", F.col("from") + 1, to - F.col("from")), F.lit(0.0), lambda a, b: a + b) / (to - F.col("from"))
    return spans.select(
        "category", "region", F.add_months(start, F.col("from")).alias("first_month"), F.add_months(start, to - 1).alias("last_month"), mean.alias("mean_sales")
    )


def store_monthly_products(sales: DataFrame) -> DataFrame:
    """Store a sketch of the products sold per region and month, and return the stored table."""
    sketch = F.hll_sketch_agg("product_id", F.lit(SKETCH_SIZE)).alias("products")
    path = new_run_dir(sales.sparkSession, "monthly-products")
    sales.where(F.col("sold_at").isNotNull()).groupBy("region", month_of("sold_at").alias("month")).agg(sketch).write.parquet(path)
    return sales.sparkSession.read.parquet(path)


def distinct_products_in_spans(monthly: DataFrame) -> DataFrame:
    """Estimated distinct products per region in every span of months, from stored monthly sketches alone.

    From each first month on, sketches are merged month by month. A span whose
    outer months have no sales has the result of the span within it that does.
    """
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    in_region = Window.partitionBy("region").orderBy("month")  # a row per month
    month = F.expr("INTERVAL 1 MONTH")
    placed = monthly.select(
        "region", "month", "products",
        F.sequence(F.coalesce(F.add_months(F.lag("month").over(in_region), 1), F.lit(first).cast("date")), "month", month).alias("firsts"),
        F.sequence("month", F.coalesce(F.add_months(F.lead("month").over(in_region), -1), F.lit(last).cast("date")), month).alias("lasts"),
    )
    begins = placed.select(F.col("region").alias("of_region"), F.col("month").alias("begin"), "firsts")
    pairs = begins.join(placed.drop("firsts"), F.col("of_region").eqNullSafe(F.col("region")) & (F.col("month") >= F.col("begin")))
    so_far = Window.partitionBy("region", "begin").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = pairs.select("region", "firsts", "lasts", F.hll_sketch_estimate(F.hll_union_agg("products").over(so_far)).cast("double").alias("distinct_products"))
    spans = merged.select("region", F.explode("firsts").alias("first_month"), "lasts", "distinct_products")
    return spans.select("region", "first_month", F.explode("lasts").alias("last_month"), "distinct_products")
