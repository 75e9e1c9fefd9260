"""Readers for the sales feed: a catalog table, or CSV exports landed in a folder.

Each reader touches the schema inside its call, so a missing table or path
fails there and the fallback can move on; reading the rows happens later,
when a report runs.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import hadoop_path

log = logging.getLogger(__name__)

# CSV as exports write it: header line, comma separated, double quotes around
# values that need them and doubled inside them.
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "false"}

# Read options that keep a quoted empty field ("") as an empty string and
# only an unquoted empty field as null. The null marker is a control
# character that does not occur in exported text.
KEEP_EMPTY_STRINGS = {"nullValue": "\u0000", "emptyValue": ""}


class NoSourceError(RuntimeError):
    """None of the configured sales sources could be opened."""


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_catalog_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """The whole catalog table with its registered schema."""
    name = f"{database}.{table}" if database else table
    df = spark.table(name)
    df.schema  # resolve now so a missing table fails here
    return df


def _header_line(spark: SparkSession, file: str) -> tuple[str, str | None]:
    """The path of a text file given as URI, compressed or not, and its first line; None if it is empty."""
    hadoop, java = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jvm.java
    filesystem, path = hadoop_path(spark, java.net.URI(file))
    stream = filesystem.open(path)
    try:
        codec = hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(path)
        text = codec.createInputStream(stream) if codec else stream
        return path.toString(), java.io.BufferedReader(java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()


def _read_by_header(spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]) -> DataFrame:
    """Headed CSV with every value under its own file's header name.

    Spark takes the column order of one file for all it reads together, so
    files are read in groups of equal header lines, of which there are as many
    as exports changed their layout. Only first lines are read for this. A
    column that a file lacks is null there; one that groups infer to be of
    different types is text.
    """
    together = spark.read.options(**options).csv(list(paths))
    groups: dict[str, list[str]] = defaultdict(list)
    with ThreadPoolExecutor(32) as pool:
        for file, header in pool.map(lambda file: _header_line(spark, file), together.inputFiles()):
            if header is not None:
                groups[header].append(file)
    if len(groups) < 2:
        return together
    parts = [spark.read.options(**options).csv(group) for _, group in sorted(groups.items())]
    types = defaultdict(set)
    for part in parts:
        for name, kind in part.dtypes:
            types[name].add(kind)
    mixed = {name for name, kinds in types.items() if len(kinds) > 1}
    as_text = lambda part: part.select(*(F.col(f"`{c}`").cast("string").alias(c) if c in mixed else F.col(f"`{c}`") for c in part.columns))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(as_text, parts))


def scan_csv_strings(
    spark: SparkSession, paths: str | Sequence[str], sep: str = ",", keep_empty_strings: bool = True
) -> DataFrame:
    """Headed CSV under ``paths`` with every column read as text.

    Leading zeros, white space and accents are kept. An unquoted empty field
    reads as null and a quoted one (``""``) as an empty string, so an export
    that tells them apart keeps them apart; with ``keep_empty_strings`` off
    both read as null. Columns go by each file's own header, in whatever order
    it has them. No inference pass runs over the data.
    """
    options = {**CSV_OPTIONS, "sep": sep, **(KEEP_EMPTY_STRINGS if keep_empty_strings else {})}
    return _read_by_header(spark, _paths(paths), options)


def scan_csv_inferred(spark: SparkSession, paths: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Headed CSV with each column's type inferred from its values.

    Inference reads the data once more before the query, and it turns
    identifiers such as ``007`` into numbers, so it is the last resort. Columns
    go by each file's own header.
    """
    return _read_by_header(spark, _paths(paths), {**CSV_OPTIONS, "sep": sep, "inferSchema": "true"})


def scan_with_fallback(
    spark: SparkSession,
    table: str | None,
    csv_paths: str | Sequence[str] | None,
    database: str | None = None,
) -> tuple[DataFrame, str]:
    """Open the sales source and say which reader won.

    Tries the catalog table, then the CSV exports as text, then the CSV
    exports with inferred types. The first that opens wins, even if it holds
    no rows; errors while reading rows later do not switch source. Raises
    :class:`NoSourceError` naming every source when none opens.
    """
    attempts = []
    if table is not None:
        attempts.append(("catalog", lambda: scan_catalog_table(spark, table, database)))
    if csv_paths is not None:
        attempts.append(("csv_text", lambda: scan_csv_strings(spark, csv_paths)))
        attempts.append(("csv_inferred", lambda: scan_csv_inferred(spark, csv_paths)))
    failures = []
    for reader, attempt in attempts:
        try:
            return attempt(), reader
        except Exception as exc:  # try the next reader
            log.warning("sales source %s did not open: %s", reader, exc)
            failures.append(f"{reader}: {type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}")
    sources = []
    if table is not None:
        sources.append(f"table {database + '.' if database else ''}{table}")
    if csv_paths is not None:
        sources.append(f"CSV under {', '.join(_paths(csv_paths))}")
    raise NoSourceError("no sales source could be opened (" + "; ".join(sources) + "): " + " | ".join(failures))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``tables_dir`` as ``name.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
