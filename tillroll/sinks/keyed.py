"""Keyed result tables stored as Parquet, merged by key on every run.

Plain Parquet has no in-place ``MERGE``, and overwriting a folder while
reading it loses the data being read. An upsert therefore reads the stored
table, writes the merged result to a new location and returns that location;
the previous table is never modified, so a run that stops half way leaves
the last good table readable and a rerun starts from the same input.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.export import summary_batch, top_products_batch
from tillroll.schema import STORED_SUMMARY_SCHEMA, STORED_TOP_PRODUCTS_SCHEMA, SUMMARY_KEYS, TOP_PRODUCTS_KEYS


class SameLocationError(ValueError):
    """An upsert was asked to write over the table it reads."""


def _plain_path(path: str) -> str:
    text = str(path)
    if text.startswith("file://"):
        text = text[len("file://") :]
    elif text.startswith("file:"):
        text = text[len("file:") :]
    return os.path.normpath(text) if "://" not in text else text.rstrip("/")


def same_location(a: str, b: str) -> bool:
    """Whether two paths name the same folder (scheme-less local paths compared normalised)."""
    return _plain_path(a) == _plain_path(b)


def merge_by_key(batch: DataFrame, stored: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key the batch does not have, unchanged, plus every batch row.

    A batch row replaces the stored row whole, so a measure absent now is
    null even if it was stored before. Keys compare exactly. The stored side
    is as large as the keyed table, not the sales, so Spark's size estimate
    decides whether the anti join broadcasts the batch keys.
    """
    if stored is None:
        return batch
    columns = batch.columns
    batch_keys = batch.select(*[F.col(k).alias(f"__key_{k}") for k in keys]).distinct()
    condition = None
    for k in keys:
        part = stored[k].eqNullSafe(batch_keys[f"__key_{k}"])
        condition = part if condition is None else condition & part
    kept = stored.join(batch_keys, condition, "left_anti").select(*columns)
    return kept.unionByName(batch.select(*columns))


def write_keyed_table(table: DataFrame, output: str, stored_path: str | None = None) -> DataFrame:
    """Write ``table`` to a new ``output`` folder and return it as read back.

    Refuses to write where the stored table lives, and fails rather than
    replace an existing folder.
    """
    if stored_path is not None and same_location(output, stored_path):
        raise SameLocationError(f"output {output} is the stored table being merged; write elsewhere")
    table.write.mode("errorifexists").parquet(output)
    return table.sparkSession.read.parquet(output)


def read_stored(spark: SparkSession, path: str | None, schema) -> DataFrame | None:
    """The stored keyed table at ``path`` in its stored column order, or None when there is none."""
    if path is None:
        return None
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def upsert_summary(summary: DataFrame, output: str, stored_path: str | None = None) -> DataFrame:
    """Merge a category-region summary into the stored summary table, written to ``output``.

    The batch is encoded and labelled by :func:`summary_batch`; stored keys
    not in this batch remain. Running it again on its own output changes
    nothing.
    """
    batch = summary_batch(summary)
    stored = read_stored(summary.sparkSession, stored_path, STORED_SUMMARY_SCHEMA)
    return write_keyed_table(merge_by_key(batch, stored, SUMMARY_KEYS), output, stored_path)


def upsert_top_products(top: DataFrame | None, output: str, stored_path: str | None = None) -> DataFrame | None:
    """Merge the top products per region into the stored top-products table at ``output``.

    Stored items that left the top five keep their old rank. An absent batch
    writes nothing and returns None.
    """
    if top is None:
        return None
    batch = top_products_batch(top)
    stored = read_stored(top.sparkSession, stored_path, STORED_TOP_PRODUCTS_SCHEMA)
    return write_keyed_table(merge_by_key(batch, stored, TOP_PRODUCTS_KEYS), output, stored_path)


def stale_items(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key this batch does not refresh."""
    batch_keys = batch.select(*[F.col(k).alias(f"__key_{k}") for k in keys]).distinct()
    condition = None
    for k in keys:
        part = stored[k].eqNullSafe(batch_keys[f"__key_{k}"])
        condition = part if condition is None else condition & part
    return stored.join(batch_keys, condition, "left_anti")
