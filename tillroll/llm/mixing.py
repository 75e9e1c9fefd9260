"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_work_dir

WORD = r"[^\x20\x09-\x0D]+"
_EARLIER = Window.unboundedPreceding


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, source_size``.

    Sources, by code point with null last, carry ``weights`` in turn and share
    ``share`` times all sizes by weight. No target passes ``most`` times its
    source's size: the excess is shared among the others by weight again. The
    outcome is one level L with target = min(most * size, L * weight). In order
    of size per weight the sources below the level come first, so running sums
    find it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # a row per source, not per document
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", turn).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_cap, everything = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()), Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share))
        - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(_EARLIER, -1)), F.lit(0.0))
    ) / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    # a source stays below its cap from the first one on whose cap passes the level computed at it
    levels = ranked.withColumn("place", F.row_number().over(by_cap)).withColumn("level", level)
    shared = F.min_by("level", F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("place"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(shared * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, taken, source, copies``.

    A document's expected copies are its source's target over its source's
    size. Documents stand in order of size within their source; the running
    sum of expected copies, moved by one offset per source, decides: a document
    is taken once for every whole number it crosses. Order of size keeps the
    words taken within about one document of the target. ``seed`` fixes the
    offset and the order of equals, so reruns agree.

    Positions come from a range-partitioned table with a count per slice, so no
    source is gathered in one task. Null texts have size 0; a null source is a
    source of its own; repeated rows each count. Sources without words have
    target 0 and none of their documents are taken. An empty table gives an
    empty result.
    """
    shared_work_dir(documents.sparkSession)
    sized = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text").cast("string")).alias("size")
    )
    slices = (
        sized.withColumn("tie", F.xxhash64("doc_id", F.lit(seed)))
        .repartitionByRange("source", "size", "tie")
        .sortWithinPartitions("source", "size", "tie", "doc_id")
        .select("*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("row"))
        .checkpoint()
    )
    counts = slices.groupBy("source", "slice").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    in_source = Window.partitionBy("source").orderBy("slice")  # a row per slice, not per document
    counts = counts.select(
        F.col("source").alias("of_source"),
        F.col("slice").alias("of_slice"),
        (F.coalesce(F.sum("rows").over(in_source.rowsBetween(_EARLIER, -1)), F.lit(0)) - F.col("first")).alias("shift"),
    )
    sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "named")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 16)) / F.lit(float(1 << 16))
    crossed = lambda place: F.floor(place * F.col("target") / F.col("source_size") + offset)
    placed = (
        slices.join(counts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .join(targets, F.col("source").eqNullSafe(F.col("named")))
        .withColumn("place", F.col("row") + F.col("shift"))
    )
    copies = F.when(F.col("source_size") > 0, crossed(F.col("place") + 1) - crossed(F.col("place"))).otherwise(0)
    return placed.withColumn("copies", copies.cast("long")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def take_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with their own columns.

    Documents that share an id (or have none) are each taken as often as the
    least taken of them.
    """
    copies = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(F.min("copies").alias("times")).where("times > 0")
    # The documents' own columns stay inside one column, so that none can clash with the counts.
    rows = documents.select(F.struct("*").alias("row"))
    taken = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
