"""Publish report datasets as Parquet folders under an output folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Published:
    """Where a dataset went and how many rows it holds; ``location`` is None when skipped."""

    dataset: str
    location: str | None
    row_count: int
    error: str | None = None


def publish_dataset(name: str, df: DataFrame, output_dir: str) -> Published:
    """Write one dataset to ``output_dir/name`` unless it is empty.

    Emptiness is checked with a one-row probe rather than a count. The row
    count is read back from the written files' metadata. An existing folder
    of that name is an error: every run publishes into a fresh output folder,
    and earlier runs' files are left alone.
    """
    if df.isEmpty():
        return Published(name, None, 0)
    location = f"{output_dir.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(location)
    return Published(name, location, df.sparkSession.read.parquet(location).count())


def publish_datasets(
    reports: Mapping[str, DataFrame | Callable[[], DataFrame]], output_dir: str
) -> list[Published]:
    """Publish every dataset, in the order given; one failure is recorded and does not stop the others.

    A dataset may be given as a DataFrame or as a function building it, so
    that an error while building is that dataset's failure alone. The
    datasets' small jobs run side by side.
    """

    def publish(name: str, report: DataFrame | Callable[[], DataFrame]) -> Published:
        try:
            return publish_dataset(name, report() if callable(report) else report, output_dir)
        except Exception as exc:  # each output reports its own failure
            return Published(name, None, 0, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, len(reports))) as pool:
        return list(pool.map(publish, reports, reports.values()))


PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def published_table(spark: SparkSession, results: list[Published]) -> DataFrame:
    """The written datasets as ``(dataset, location, row_count)``; skipped ones are left out.

    A failed dataset raises here, so a caller that needs every dataset
    learns of it.
    """
    failed = [r for r in results if r.error is not None]
    if failed:
        raise RuntimeError("; ".join(f"{r.dataset}: {r.error}" for r in failed))
    rows = [(r.dataset, r.location, r.row_count) for r in results if r.location is not None]
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)


def export_report_tables(reports: Mapping[str, DataFrame], output_dir: str) -> dict[str, str]:
    """Publish chart datasets under ``output_dir``; returns where each non-empty one went.

    Empty datasets are skipped; a dataset that fails raises after the others
    have been written.
    """
    results = publish_datasets(reports, output_dir)
    failed = [r for r in results if r.error is not None]
    if failed:
        raise RuntimeError("; ".join(f"{r.dataset}: {r.error}" for r in failed))
    return {r.dataset: r.location for r in results if r.location is not None}
