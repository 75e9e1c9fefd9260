"""Keep the sales reports current with Structured Streaming.

Sales arrive as files landed in a folder, in the order they were ingested.
Each stream reads new files only; the file source records which files each
micro-batch took in the checkpoint, and the aggregation state lives in the
state store under the same checkpoint, so a stopped stream resumes where it
stopped and no row is lost or counted twice.

Running totals are kept as a table that every micro-batch merges its changed
rows into and writes anew, so its work depends on the totals and its own rows
and never on how many micro-batches came before. A micro-batch replayed after
a stop starts from the table its predecessor left and writes the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.export import summary_batch
from tillroll.operators.normalize import normalize_sales
from tillroll.operators.ranking import top_products
from tillroll.operators.summaries import product_totals_by_region, summary_by_category_region
from tillroll.schema import SALE_ROWS_SCHEMA, STORED_SUMMARY_SCHEMA, SUMMARY_KEYS, TEXT_FEED_SCHEMA
from tillroll.session import hadoop_path, shared_work_dir
from tillroll.sinks.keyed import merge_by_key, read_stored
from tillroll.sources.readers import CSV_OPTIONS, KEEP_EMPTY_STRINGS

PRODUCT_KEYS = ("region", "product_id", "product_name")


def sales_file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType = SALE_ROWS_SCHEMA,
    files_per_trigger: int | None = None,
    file_format: str = "parquet",
    keep_empty_strings: bool = True,
) -> DataFrame:
    """A stream of the sales rows in files landing under ``source`` (a folder or glob).

    The schema is fixed up front, so no file is read to infer it and a file
    with other columns cannot change the stream's shape. A CSV file whose
    header has other columns, or the same in another order, stops the stream
    with an error instead of filling the wrong columns.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if file_format == "csv":
        options = {**CSV_OPTIONS, **(KEEP_EMPTY_STRINGS if keep_empty_strings else {})}
        return reader.options(**options, enforceSchema="false").csv(source)
    return reader.format(file_format).load(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(micro-batch, folder) of every version of a table that Spark finished writing, oldest first."""
    filesystem, root = hadoop_path(spark, folder)
    if not filesystem.exists(root):
        return []
    paths = [status.getPath() for status in filesystem.listStatus(root)]
    written = [p for p in paths if filesystem.exists(hadoop_path(spark, f"{p.toString()}/_SUCCESS")[1])]
    return sorted((int(p.getName().split("-")[1]), p.toString()) for p in written)


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of a table that a stream keeps in ``folder``."""
    return spark.read.parquet(_versions(spark, folder)[-1][1])


class VersionedTable:
    """A table written anew by every micro-batch, each time to a folder of its own.

    A replayed micro-batch writes another version under its own number, and
    readers take the newest complete one. Of the versions written by this
    object all but the last ``keep`` are removed, which leaves readers time to
    finish with an older one.
    """

    def __init__(self, folder: str, keep: int = 3) -> None:
        self.folder = folder
        self.keep = keep
        self.written: list[str] = []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The table as the micro-batches before ``batch_id`` left it."""
        earlier = [path for number, path in _versions(spark, self.folder) if number < batch_id]
        return spark.read.parquet(earlier[-1]) if earlier else None

    def write(self, table: DataFrame, batch_id: int) -> DataFrame:
        """Write the version of ``batch_id``; the table as read back."""
        spark = table.sparkSession
        path = f"{self.folder}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        table.write.parquet(path)
        self.written.append(path)
        while len(self.written) > self.keep:
            filesystem, old = hadoop_path(spark, self.written.pop(0))
            filesystem.delete(old, True)
        return spark.read.schema(table.schema).parquet(path)


def _keep_totals(
    running: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool,
    publish: Callable[[DataFrame, int], object] | None = None,
) -> StreamingQuery:
    """Merge the totals that each micro-batch changed into ``output_dir/totals``, then publish from them.

    A micro-batch reads the last totals and its own rows, however many came before it.
    """
    totals = VersionedTable(f"{output_dir}/totals")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch is written once first, since the merge reads it twice.
        changed = batch.checkpoint()
        current = totals.write(merge_by_key(changed, totals.before(batch.sparkSession, batch_id), keys), batch_id)
        if publish:
            publish(current, batch_id)

    shared_work_dir(running.sparkSession)
    writer = running.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return _trigger(writer, available_now).start()


def start_summary_stream(
    sales: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the category-region summary of a sales stream in ``output_dir/totals``.

    Every micro-batch is normalised as the batch job does; late sales count
    like any other because no time window applies.
    """
    running = summary_by_category_region(normalize_sales(sales))
    return _keep_totals(running, SUMMARY_KEYS, output_dir, checkpoint_dir, available_now)


def current_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """The category-region summary as of the last finished micro-batch."""
    return current_table(spark, f"{output_dir}/totals")


def start_product_totals_stream(
    sales: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    publish_top: int = 5,
) -> StreamingQuery:
    """Keep running units and revenue per (region, product id, name) in ``output_dir/totals``.

    Every micro-batch also writes the current best sellers per region, ranked
    as the batch report ranks them; :func:`published_top_products` reads them.
    """
    running = product_totals_by_region(normalize_sales(sales))
    top = VersionedTable(f"{output_dir}/top")
    publish = lambda totals, batch_id: top.write(top_products(totals, publish_top), batch_id)
    return _keep_totals(running, PRODUCT_KEYS, output_dir, checkpoint_dir, available_now, publish)


def current_top_products(spark: SparkSession, output_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best sellers per region computed from the current running totals.

    A product can leave the top ``k`` when others overtake it or returns
    lower its total; only the current top ``k`` is returned.
    """
    return top_products(current_table(spark, f"{output_dir}/totals"), k)


def published_top_products(spark: SparkSession, output_dir: str) -> DataFrame:
    """The best sellers per region as published by the last finished micro-batch."""
    return current_table(spark, f"{output_dir}/top")


def start_summary_upsert_stream(
    sales: DataFrame,
    stored_path: str | None,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert the running summary into the stored summary table after every micro-batch.

    The table read from ``stored_path`` is merged with every key's current
    totals, encoded and labelled as the batch upsert does. Because the merge
    always starts from the same stored table and the full current totals, a
    replayed batch writes the same rows, and keys whose labels collide (null
    and empty) are settled over all their groups.
    """
    running = summary_by_category_region(normalize_sales(sales))
    table = VersionedTable(f"{output_dir}/stored")

    def upsert(totals: DataFrame, batch_id: int) -> None:
        stored = read_stored(totals.sparkSession, stored_path, STORED_SUMMARY_SCHEMA)
        table.write(merge_by_key(summary_batch(totals), stored, SUMMARY_KEYS), batch_id)

    return _keep_totals(running, SUMMARY_KEYS, output_dir, checkpoint_dir, available_now, upsert)


def current_stored_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stored summary table as written by the last finished micro-batch."""
    return current_table(spark, f"{output_dir}/stored")


def start_text_feed_ingest(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the canonical rows of every CSV export landing under ``landing`` to ``output_dir``.

    Files are read with a fixed all-text schema; a quoted empty field stays
    an empty string, so empty labels keep their own groups. The file source's log in
    the checkpoint and the file sink's log in ``output_dir`` make each
    landed file count exactly once across stops and restarts.
    """
    raw = sales_file_stream(spark, landing, TEXT_FEED_SCHEMA, files_per_trigger, file_format="csv")
    rows = normalize_sales(raw, keep=["source_file"])
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start(output_dir)


def start_hourly_region_sales(
    sales: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "6 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Sales per region per hour of sale time, each hour written once it closes.

    An hour closes when the latest sale time seen passes its end by
    ``lateness``; rows for an hour that has already closed are dropped.
    Closed hours are appended to ``output_dir`` through the file sink.
    """
    rows = normalize_sales(sales, keep=["sold_at"]).where(F.col("sold_at").isNotNull())
    hourly = (
        rows.withWatermark("sold_at", lateness)
        .groupBy(F.window("sold_at", "1 hour").alias("hour"), "region")
        .agg(
            F.sum("total_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.count(F.lit(1)).alias("sales_lines"),
        )
        .select(
            "region",
            F.col("hour.start").alias("hour_start"),
            F.col("hour.end").alias("hour_end"),
            "total_sales",
            "total_quantity",
            "sales_lines",
        )
    )
    writer = hourly.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start(output_dir)
