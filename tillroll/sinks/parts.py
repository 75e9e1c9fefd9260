"""Keyed tables of running sums in hash parts, of which a run rewrites only those it touches."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.streaming.jobs import VersionedTable


class SummedTable:
    """Sums per key, stored under ``folder`` in ``parts`` parts by a hash of the key.

    A small index names the folder of every part. A run writes the parts it
    touches to a new folder and then a new index, so until it is done readers
    see the state before it. Runs have ascending numbers; a run starts from the
    index of the numbers below its own, so repeating it after a stop neither
    loses nor counts anything twice.
    """

    def __init__(self, folder: str, keys: Sequence[str], sums: Sequence[str], parts: int = 8) -> None:
        self.folder, self.keys, self.sums, self.parts = folder, list(keys), list(sums), parts
        self.index = VersionedTable(f"{folder}/index")

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def _locations(self, spark: SparkSession, before: int) -> dict[int, str]:
        index = self.index.before(spark, before)
        return {row.part: row.location for row in index.collect()} if index else {}

    def add(self, changes: DataFrame, number: int) -> list[int]:
        """Add one run's sums, a row per key; the parts that this rewrote.

        ``since`` tells which run first had a key.
        """
        spark, columns = changes.sparkSession, [*self.keys, *self.sums]
        touched = sorted(row.part for row in changes.select(self._part().alias("part")).distinct().collect())
        locations = self._locations(spark, number)
        rows = changes.select(*columns, F.lit(number).alias("since"))
        if stored := [locations[part] for part in touched if part in locations]:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*stored))
        merged = rows.groupBy(*self.keys).agg(*(F.sum(c).alias(c) for c in self.sums), F.min("since").alias("since"))
        new = f"{self.folder}/run-{number}-{uuid.uuid4().hex[:8]}"
        merged.withColumn("part", self._part()).repartition("part").write.partitionBy("part").parquet(new)
        locations |= {part: f"{new}/part={part}" for part in touched}
        self.index.write(spark.createDataFrame(sorted(locations.items()), "part int, location string").coalesce(1), number)
        return touched

    def read(self, spark: SparkSession, number: int, parts: Sequence[int] | None = None) -> DataFrame:
        """The table, or some parts of it, as the run of this number left it."""
        locations = self._locations(spark, number + 1)
        wanted = [locations[part] for part in (locations if parts is None else parts)]
        schema = spark.read.parquet(wanted[0]).schema
        return spark.read.schema(schema).parquet(*wanted).withColumn("part", self._part())
