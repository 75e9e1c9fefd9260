"""One trustworthy table out of the three sales feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import text_to_double, text_to_whole_number
from tillroll.operators.normalize import normalize_sales
from tillroll.operators.validation import evident_number, recovered_codes

COLUMNS = ("sold_on", "category", "region", "product_id", "product_name", "total_amount", "quantity", "profit_margin")


def repaired_numbers(feed: DataFrame) -> DataFrame:
    """The text feed with its numbers converted, unreadable ones to the number that each evidently means."""
    return feed.withColumns({
        "sale_amount": F.coalesce(text_to_double(F.col("sale_amount")), evident_number(F.col("sale_amount"))),
        "quantity_sold": F.coalesce(text_to_whole_number(F.col("quantity_sold")), evident_number(F.col("quantity_sold")).try_cast("long")),
        "profit": F.coalesce(text_to_double(F.col("profit")), evident_number(F.col("profit"))),
    })


def _one_per_sale(feed: str, sales: DataFrame, sold_on: Column, first: Column) -> DataFrame:
    """The row of every sale id that comes first by ``first``, then by its values in order, nulls last."""
    label = lambda c: F.nullif(F.lower(F.regexp_replace(F.col(c).cast("string"), r"^\s+|\s+$", "")), F.lit(""))
    number = lambda c: F.nanvl(F.col(c), F.lit(None).cast("double"))
    values = {c: F.col(c) for c in COLUMNS[1:]} | {
        "sold_on": sold_on, "category": label("category"), "region": label("region"),
        "total_amount": number("total_amount"), "profit_margin": number("profit_margin"),
    }
    order = [part for c in COLUMNS for part in (values[c].isNull().alias(f"no_{c}"), values[c].alias(c))]
    chosen = sales.groupBy(F.col("sale_id").cast("string").alias("sale_id")).agg(F.min(F.struct(first.alias("first"), *order)).alias("sale"))
    return chosen.select(F.lit(feed).alias("feed"), "sale_id", *(F.col(f"sale.{c}") for c in COLUMNS))


def sales_ledger(typed: DataFrame, text: DataFrame, legacy: DataFrame, names: tuple[str, str, str]) -> DataFrame:
    """Every sale of the three feeds once, with comparable values; ``names`` are the feeds' names.

    Of a sale delivered again the last arrival stands. Numbers of the text feed
    are repaired, margins are percentages throughout, labels are folded, and
    the feeds without product codes get those found by product name. Each sale
    is settled by a minimum that every task forms before the shuffle.
    """
    nothing = F.lit(0)
    own = _one_per_sale(
        names[0], normalize_sales(typed, keep=["sale_id", "sold_at", "ingested_at"]), F.col("sold_at").cast("date"), -F.unix_micros("ingested_at")
    )
    from_text = _one_per_sale(names[1], normalize_sales(repaired_numbers(text), keep=["sale_id"]), F.lit(None).cast("date"), nothing)
    older = normalize_sales(legacy, keep=["sale_id", "sold_on"]).withColumn("profit_margin", F.col("profit_margin") * 100)
    older = _one_per_sale(names[2], older, F.col("sold_on").cast("date"), nothing)
    codes = recovered_codes({names[1]: text, names[2]: legacy}, typed).select("feed", "sale_id", "product_id")
    coded = from_text.unionByName(older).drop("product_id").join(codes, ["feed", "sale_id"], "left")
    return own.unionByName(coded)
