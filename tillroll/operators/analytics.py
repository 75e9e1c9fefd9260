"""Analytic reports: product segments, a sales forecast and unusual sales lines.

* Segments cluster products by their sales profile with Spark ML k-means,
  which refines the centres over repeated distributed passes until they
  stop moving.
* The forecast fits a least-squares trend to each (category, region)'s
  monthly sales with the ``regr_slope`` / ``regr_intercept`` aggregates and
  extends it one month; months without sales count as zero.
* Unusual lines are flagged with a robust z-score against their product and
  region: distance from the group median in units of a spread estimated
  from the interquartile range. Group statistics come from one pass of
  mergeable quantile sketches, so a product with a tenth of all rows is
  summarised in every task before the shuffle. Those of the largest groups
  are then sent to every task, and only lines of other groups are brought
  together by key.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import shared_work_dir

# Widths, in standard deviations of a normal distribution, of the
# interquartile range and of the 5th-95th percentile range.
IQR_TO_SIGMA = 1.349
WIDE_RANGE_TO_SIGMA = 3.29
# Labels are hashed into so many shares of a product's profile.
PROFILE_SLOTS = 16
# Least spread of a group of sales lines, as a share of its median.
LEAST_SPREAD = 0.05
# So many of the largest groups of sales lines are sent to every task.
LARGEST_GROUPS = 1000


def _profile_label(col: str) -> F.Column:
    """Labels folded for profiling: trimmed and in title case; missing labels as 'Other'."""
    folded = F.initcap(F.lower(F.trim(F.col(col))))
    return F.when(folded.isNull() | (folded == ""), F.lit("Other")).otherwise(folded)


def product_profiles(sales: DataFrame) -> DataFrame:
    """One row per product id: volume, price, margin and its units' shares by region and category.

    One scan: a grouping-sets aggregate forms the per-product totals and the
    per-product units by folded region and by folded category together; it
    is written once to the shared work folder, and the share columns are
    pivoted from that small table. Labels are hashed into ``PROFILE_SLOTS``
    shares each, so a profile has the same width however many labels there are.
    """
    labelled = (
        sales.where(F.col("product_id").isNotNull())
        .withColumn("__region", _profile_label("region"))
        .withColumn("__category", _profile_label("category"))
    )
    shared_work_dir(sales.sparkSession)
    grouped = (
        labelled.groupingSets(
            [["product_id"], ["product_id", "__region"], ["product_id", "__category"]],
            "product_id",
            "__region",
            "__category",
        ).agg(
            F.sum("quantity").alias("units_sold"),
            F.sum(F.nanvl("total_amount", F.lit(0.0))).alias("revenue"),
            F.avg(F.nanvl("profit_margin", F.lit(None).cast(T.DoubleType()))).alias("avg_margin"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.abs(F.col("quantity"))).alias("moved"),
            F.grouping_id().alias("__grouping"),
        )
        .checkpoint()
    )
    profile = grouped.where(F.col("__grouping") == 3).select("product_id", "units_sold", "revenue", "avg_margin", "lines")
    for column, grouping in (("__region", 1), ("__category", 2)):
        parts = grouped.where(F.col("__grouping") == grouping)
        labels = list(range(PROFILE_SLOTS))
        slots = parts.withColumn("__slot", F.pmod(F.xxhash64(column), F.lit(PROFILE_SLOTS)).cast("int"))
        units = slots.groupBy("product_id").pivot("__slot", labels).agg(F.sum("moved")).na.fill(0)
        named = units.toDF("product_id", *[f"share{column}_{i}" for i in range(len(labels))])
        total = sum((F.col(f"share{column}_{i}") for i in range(len(labels))), F.lit(0))
        shares = named.select(
            "product_id",
            *[(F.col(f"share{column}_{i}") / F.greatest(total, F.lit(1))).alias(f"share{column}_{i}") for i in range(len(labels))],
        )
        profile = profile.join(shares, "product_id", "left")
    return profile.na.fill(0.0)


def product_segments(sales: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 200) -> DataFrame:
    """Products grouped into ``k`` segments by sales profile (k-means on standardised features).

    Passes over the products go on until the centres stay where they are; an
    error is raised if ``max_iter`` passes do not suffice.

    Output: product id, segment, units sold, revenue, mean margin and the
    number of lines.
    """
    profile = product_profiles(sales)
    shares = [c for c in profile.columns if c.startswith("share__")]
    features = profile.withColumns(
        {
            "__log_units": F.log1p(F.greatest(F.col("units_sold"), F.lit(0)).cast(T.DoubleType())),
            "__log_revenue": F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))),
            "__price": F.log1p(
                F.greatest(F.col("revenue"), F.lit(0.0)) / F.greatest(F.col("units_sold"), F.lit(1))
            ),
        }
    )
    inputs = ["__log_units", "__log_revenue", "__price", "avg_margin", *shares]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="__raw", handleInvalid="keep"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            KMeans(featuresCol="__features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter, tol=1e-6),
        ]
    )
    model = pipeline.fit(features)
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"the segments still moved after {max_iter} passes; allow more")
    return model.transform(features).select(
        "product_id",
        F.col("segment").cast(T.IntegerType()).alias("segment"),
        "units_sold",
        "revenue",
        "avg_margin",
        "lines",
    )


def monthly_sales(sales: DataFrame, time_column: str = "sold_at") -> DataFrame:
    """Sales per (category, region, month), from a group's first month to the latest of all; 0 where nothing sold.

    One chain over one scan: each month with sales also emits the empty
    months up to the group's next month with sales, found with ``lead`` over
    the group's months (a window holding one row per month). A group that no
    longer sells goes on with 0.
    """
    latest = F.lit(sales.agg(F.trunc(F.max(time_column).cast(T.DateType()), "month")).first()[0]).cast(T.DateType())
    with_month = sales.where(F.col(time_column).isNotNull()).withColumn(
        "month", F.trunc(F.col(time_column).cast(T.DateType()), "month")
    )
    totals = with_month.groupBy("category", "region", "month").agg(
        F.sum(F.nanvl("total_amount", F.lit(0.0))).alias("sales")
    )
    following = F.lead("month").over(Window.partitionBy("category", "region").orderBy("month"))
    spans = totals.withColumn("__gap_end", F.coalesce(F.add_months(following, -1), latest))
    filled = spans.select(
        "category",
        "region",
        "month",
        "sales",
        F.explode(F.sequence(F.col("month"), F.col("__gap_end"), F.expr("INTERVAL 1 MONTH"))).alias("__month"),
    )
    return filled.select(
        "category",
        "region",
        F.col("__month").alias("month"),
        F.when(F.col("__month") == F.col("month"), F.col("sales")).otherwise(F.lit(0.0)).alias("sales"),
    )


def sales_forecast(sales: DataFrame, history_months: int = 12) -> DataFrame:
    """Next month's sales per (category, region) from a linear trend over recent months.

    The trend is fitted to the last ``history_months`` months up to the
    latest month in the data; a group with one month forecasts that month's
    sales.
    """
    latest = sales.agg(F.trunc(F.max("sold_at").cast(T.DateType()), "month")).first()[0]
    indexed = monthly_sales(sales).withColumn("latest", F.lit(latest).cast(T.DateType()))
    indexed = indexed.withColumn("__t", F.months_between("month", "latest").cast(T.IntegerType()))
    recent = indexed.where(F.col("__t") > -history_months)
    fitted = recent.groupBy("category", "region").agg(
        F.regr_slope("sales", "__t").alias("slope"),
        F.regr_intercept("sales", "__t").alias("intercept"),
        F.count(F.lit(1)).alias("months_used"),
        F.max_by("sales", "__t").alias("last_month_sales"),
        F.max("latest").alias("latest"),
        F.max("__t").alias("__last_t"),
    )
    forecast = F.when(
        F.col("slope").isNull(), F.col("last_month_sales")
    ).otherwise(F.col("intercept") + F.col("slope") * F.lit(1.0))
    return fitted.select(
        "category",
        "region",
        F.add_months("latest", 1).alias("forecast_month"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_sales"),
        "last_month_sales",
        "months_used",
    )


def _with_quantiles(lines: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """``lines`` with ``__q``, where it is null, taken from the group of ``stats`` with the same ``keys``.

    The largest groups go to every task, so their lines needn't be brought
    together. In the join with the other groups, lines that have their
    quantiles carry a hash in place of the first key, which spreads them evenly.
    """
    own = stats.select(*[F.col(k).alias(f"__of_{k}") for k in keys], F.col("__q").alias("__own"), "__lines")
    largest = F.broadcast(own.orderBy(F.desc("__lines")).limit(LARGEST_GROUPS))
    columns = [c for c in lines.columns if c != "__q"]
    spread = F.when(F.col("__q").isNull(), F.col(keys[0])).otherwise(F.xxhash64(*columns).cast(T.StringType()))
    for groups, first in ((largest, F.col(keys[0])), (own, spread)):
        same = [key.eqNullSafe(F.col(f"__of_{k}")) for k, key in zip(keys, [first, *map(F.col, keys[1:])], strict=True)]
        lines = lines.join(groups, same, "left").select(*columns, F.coalesce("__q", "__own").alias("__q"))
    return lines


def anomalous_sales(sales: DataFrame, threshold: float = 3.5, min_lines: int = 8) -> DataFrame:
    """Sales lines whose amount, units or margin sit far from what is usual for their product and region.

    The robust z-score of a value is its distance from the group median over
    the group's spread, estimated from the interquartile range (divided by
    1.349, the ratio for normally distributed values) or, where half the
    lines share one value, from the 5th-95th percentile range (divided by
    3.29). The spread is at least ``LEAST_SPREAD`` of the median, so a value
    far off is flagged even where all others are equal.

    A line is measured against its (product, region); where that has fewer than
    ``min_lines`` lines, against its product in all regions; where that has
    too few as well, or the product is unknown, against its category. A null
    region or category is a label like any other. All quantiles come from one
    pass of mergeable sketches. Returns the flagged lines with the three
    scores and flags.
    """
    shared_work_dir(sales.sparkSession)
    measures = ("total_amount", "quantity", "profit_margin")
    usable = {m: F.nanvl(F.col(m).cast(T.DoubleType()), F.lit(None).cast(T.DoubleType())) for m in measures}
    levels = [0.05, 0.25, 0.5, 0.75, 0.95]
    quantiles = F.struct(*[F.percentile_approx(usable[m], levels, 1000).alias(m) for m in measures])
    groups = [["product_id", "region"], ["product_id"], ["category"]]
    stats = sales.groupingSets(groups, "product_id", "region", "category").agg(
        F.count(F.lit(1)).alias("__lines"), quantiles.alias("__q"), F.grouping_id().alias("__grouping")
    ).checkpoint()
    enough = (F.col("__lines") >= min_lines) & F.col("product_id").isNotNull()
    products = stats.where((F.col("__grouping") == 3) & enough).select("product_id", F.col("__q").alias("__wider"))
    in_region = stats.where(F.col("__grouping") == 1).drop("category").join(products, "product_id", "left")
    in_region = in_region.withColumn("__q", F.when(enough, F.col("__q")).otherwise(F.col("__wider"))).where("__q IS NOT NULL")
    scored = sales.withColumn("__q", F.lit(None).cast(stats.schema["__q"].dataType))
    scored = _with_quantiles(scored, in_region, ["product_id", "region"])
    scored = _with_quantiles(scored, stats.where(F.col("__grouping") == 6), ["category"])
    columns = {}
    for m in measures:
        q = F.col("__q")[m]
        iqr, wide = q[3] - q[1], q[4] - q[0]
        spread = F.when(iqr > 0, iqr / F.lit(IQR_TO_SIGMA)).otherwise(wide / F.lit(WIDE_RANGE_TO_SIGMA))
        columns[f"{m}_score"] = (usable[m] - q[2]) / F.greatest(spread, F.abs(q[2]) * LEAST_SPREAD, F.lit(LEAST_SPREAD))
    flagged = scored.withColumns(columns).withColumns(
        {f"{m}_flag": F.coalesce(F.abs(F.col(f"{m}_score")) > threshold, F.lit(False)) for m in measures}
    )
    return flagged.where(" OR ".join(f"{m}_flag" for m in measures)).select(
        *sales.columns, *[f"{m}_score" for m in measures], *[f"{m}_flag" for m in measures]
    )
