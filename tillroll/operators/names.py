"""Product names: which known name a misspelt one probably means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_work_dir

EDITS = 2


def folded(name: str) -> Column:
    """The name in lower case without white space at either end."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def _key(part: int, length: Column, moved: int) -> Column:
    """A hash of a name's digits and of what stands where names of this length have that part, moved by some places."""
    start, end = (F.floor(p * length / (EDITS + 1)) for p in (part, part + 1))
    return F.xxhash64(length, F.lit(part), F.substring("name", (start + moved + 1).cast("int"), (end - start).cast("int")), "digits")


def candidates(unknown: DataFrame, names: DataFrame) -> DataFrame:
    """Ids of all pairs of an unknown and a known name that may be at most ``EDITS`` edits apart.

    Of ``EDITS + 1`` equal parts of the known name, one is left as it was with
    at most as many edits before it as there are parts before it, and at most
    as many edits after it as parts after it. Those edits bound how far the
    part has moved from either end, so few places have to be looked up.
    """
    length = F.length("name").cast("long")
    index = names.select(F.col("id").alias("name_id"), F.explode(F.array(*(_key(part, length, 0) for part in range(EDITS + 1)))).alias("key"))
    probes = []
    for longer in range(-EDITS, EDITS + 1):
        for part in range(EDITS + 1):
            for moved in range(max(-part, longer - EDITS + part), min(part, longer + EDITS - part) + 1):
                start = F.floor(part * (length - longer) / (EDITS + 1)) + moved
                probes.append(F.when((length >= longer) & (start >= 0), _key(part, length - longer, moved)))
    asked = unknown.select(F.col("id").alias("item_id"), F.explode(F.array_compact(F.array(*probes))).alias("key"))
    return asked.join(index, "key").select("item_id", "name_id").distinct()


def suggested_names(sold: DataFrame, known: DataFrame) -> DataFrame:
    """For every ``item_name`` sold that ``known`` doesn't list as ``product_name``, the nearest names it lists.

    Names are compared folded. A suggestion has the same digits in the same
    order and takes at most two edits, and none takes fewer; a name without
    one has a row with null.

    Names can be thousands of characters long. Each is folded once, however
    many rows carry it, and only ids and hashes are paired; the texts of a
    pair meet when its edits are counted.
    """
    shared_work_dir(sold.sparkSession)
    digits, new_id = F.regexp_replace("name", "[^0-9]", "").alias("digits"), F.monotonically_increasing_id().alias("id")
    listed = known.select("product_name").distinct().select(folded("product_name").alias("name"))
    names = listed.where("name IS NOT NULL").distinct().select(new_id, "name", digits).checkpoint()
    spelt = sold.groupBy("item_name").agg(F.count("*").alias("rows"))
    counted = spelt.groupBy(folded("item_name").alias("name")).agg(F.sum("rows").alias("row_count")).where("name IS NOT NULL")
    unknown = counted.join(names, "name", "left_anti").select(new_id, "name", digits, "row_count").checkpoint()

    asked = unknown.select(F.col("id").alias("item_id"), F.col("name").alias("item_name"), F.col("digits").alias("item_digits"))
    pairs = candidates(unknown, names).join(asked, "item_id").join(names.withColumnRenamed("id", "name_id"), "name_id")
    edits = pairs.where("item_digits = digits").select("item_id", "name", F.levenshtein("item_name", "name", EDITS).alias("edits")).where("edits >= 0")
    fewest = F.min("edits").over(Window.partitionBy("item_id"))
    best = edits.withColumn("fewest", fewest).where("edits = fewest").select(F.col("item_id").alias("id"), F.col("name").alias("suggested_name"), "edits")
    return unknown.withColumnRenamed("name", "item_name").join(best, "id", "left").select("item_name", "suggested_name", "edits", "row_count")
