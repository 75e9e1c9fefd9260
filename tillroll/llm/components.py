"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the links ``a, b``; a component is named by its smallest id.

    Every pass points each node's neighbours at the smallest id around it,
    first those above the node, then those below, until the links are stars
    around the smallest ids. A node with very many links is aggregated in every
    task before the shuffle, and joins may split it.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        least = least.withColumn("least", F.least("node", "least"))
        above = both.join(least, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        above = above.distinct()
        below = above.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        moved = above.join(below, F.col("a") == F.col("node")).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = below.select(F.col("node").alias("a"), F.col("least").alias("b")).union(moved).distinct().checkpoint()
        before, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            roots = pairs.select("b", "b").distinct()
            return pairs.union(roots).toDF("id", "component")
