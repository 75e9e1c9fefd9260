"""Token ids of a corpus as compact binary files, and their reader."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import portions
from tillroll.llm.tokens import encoder

BLOCK = 1024
IDS_PER_FILE = 1_000_000
FILE = "slice int, first_token long, n_documents long, n_tokens long, data binary"
_HEADER = np.dtype([("count", "<u8"), ("blocks", "<u8")])
_BLOCK = np.dtype([("start", "<u8"), ("least", "<u8"), ("width", "u1"), ("outliers", "<u2")])


def _whole(width: int) -> np.dtype:
    """The smallest whole number type, highest byte first, that holds ``width`` bits."""
    return np.dtype(next(f">u{size}" for size in (2, 4, 8) if width <= 8 * size))


def pack_numbers(values: np.ndarray, percentile: float = 95) -> bytes:
    """Non-negative numbers as patched frame-of-reference blocks.

    Layout: the count and the number of blocks; an index with each block's
    start, least value, bit width and number of outliers; then the blocks. A
    block holds every value less the least one in ``width`` bits, the width
    that suffices for ``percentile`` percent of them, and after that its
    outliers: their places (16 bits each) and their higher bits (64 bits each).
    """
    values = np.asarray(values, np.uint64)
    blocks = -(-len(values) // BLOCK)
    grid = np.pad(values, (0, blocks * BLOCK - len(values)), mode="edge" if blocks else "constant").reshape(blocks, BLOCK)
    index = np.zeros(blocks, _BLOCK)
    index["least"] = grid.min(axis=1) if blocks else 0
    rest = grid - index["least"][:, None]
    usual = np.percentile(rest, percentile, axis=1, method="higher") if blocks else np.zeros(0)
    index["width"] = [int(x).bit_length() for x in usual]
    high = rest >> index["width"].astype(np.uint64)[:, None]
    index["outliers"] = np.count_nonzero(high, axis=1)
    bodies: list[bytes] = [b""] * blocks
    for width in np.unique(index["width"]).tolist():
        own = np.flatnonzero(index["width"] == width)
        whole = _whole(width)
        bits = np.unpackbits(rest[own].astype(whole).view(np.uint8).reshape(-1, whole.itemsize), axis=1)
        bits = bits[:, bits.shape[1] - width :].reshape(len(own), -1)
        for i, packed in zip(own, np.packbits(bits, axis=1), strict=True):
            places = np.flatnonzero(high[i])
            bodies[i] = packed.tobytes() + places.astype("<u2").tobytes() + high[i][places].astype("<u8").tobytes()
    lengths = np.array([len(b) for b in bodies], np.uint64)
    index["start"] = np.cumsum(lengths) - lengths
    return np.array([(len(values), blocks)], _HEADER).tobytes() + index.tobytes() + b"".join(bodies)


def unpack_numbers(data: bytes) -> np.ndarray:
    """The numbers that ``pack_numbers`` wrote."""
    count, blocks = (int(x) for x in np.frombuffer(data, _HEADER, 1)[0])
    index = np.frombuffer(data, _BLOCK, blocks, _HEADER.itemsize)
    body = np.frombuffer(data, np.uint8, offset=_HEADER.itemsize + index.nbytes)
    grid = np.zeros((blocks, BLOCK), np.uint64)
    for width in np.unique(index["width"]).tolist():
        own, whole = np.flatnonzero(index["width"] == width), _whole(width)
        packed = index["start"][own].astype(np.int64)[:, None] + np.arange(BLOCK * width // 8)
        bits = np.zeros((len(own) * BLOCK, 8 * whole.itemsize), np.uint8)
        bits[:, bits.shape[1] - width :] = np.unpackbits(body[packed], axis=1).reshape(len(bits), width)
        grid[own] = np.packbits(bits, axis=1).view(whole).reshape(len(own), BLOCK)
    for i in np.flatnonzero(index["outliers"]):
        n, at = int(index["outliers"][i]), int(index["start"][i]) + BLOCK * int(index["width"][i]) // 8
        places = body[at : at + 2 * n].view("<u2")
        grid[i, places] |= body[at + 2 * n : at + 10 * n].view("<u8") << np.uint64(index["width"][i])
    return (grid + index["least"][:, None]).ravel()[:count]


def _file(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Document ids (8 bytes each and a byte that marks null), lengths and token ids of some documents in a row."""
    missing = np.array([d is None for d in doc_ids], np.uint8)
    parts = [np.array([d or 0 for d in doc_ids], "<i8").tobytes() + missing.tobytes()]
    parts += [pack_numbers(lengths), pack_numbers(ids)]
    return np.array([len(p) for p in parts], "<u8").tobytes() + b"".join(parts)


def read_file(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, tokens per document, and all token ids in a row."""
    ends = np.cumsum(np.frombuffer(data, "<u8", 3)).tolist()
    own, lengths, ids = (data[24 + a : 24 + b] for a, b in zip([0, *ends], ends, strict=False))
    n = len(own) // 9
    doc_ids = [None if gone else d for d, gone in zip(np.frombuffer(own, "<i8", n).tolist(), own[8 * n :], strict=True)]
    return doc_ids, unpack_numbers(lengths).astype(np.int64), unpack_numbers(ids).astype("<u4")


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode every whole text, in ascending ``doc_id`` order, into files under ``path``.

    Documents are dealt into slices by ranges of ``doc_id``, and each task
    writes its slice as a row of files of about a million tokens, kept as the
    binary column of a Parquet table. Spark's writer commits them, so a lost
    executor leaves no half-written file, and any store that Spark reaches will do.

    Null texts count as empty; null ids come first; repeated rows are all
    written. An empty table gives a table without files.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 0
        for batch in portions(batches):
            ids, starts = encoder(tokenizer).encode(batch["text"].to_pylist(), end_id)
            doc_ids, at, rows = batch["doc_id"].to_pylist(), 0, []
            while at < len(doc_ids):
                to = max(at + 1, int(np.searchsorted(starts, starts[at] + IDS_PER_FILE, "right")) - 1)
                own = ids[starts[at] : starts[to]]
                rows.append((batch["slice"][0].as_py(), first, to - at, len(own), _file(doc_ids[at:to], np.diff(starts[at : to + 1]), own)))
                at, first = to, first + len(own)
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = [column.split()[0] for column in FILE.split(", ")]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    ordered = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.monotonically_increasing_id().alias("row"))
        .repartitionByRange("doc_id", "row")  # the row splits an id that very many rows share
        .sortWithinPartitions("doc_id", "row")
        .select("doc_id", "text", F.spark_partition_id().alias("slice"))
    )
    ordered.mapInArrow(encoded, FILE).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, decoded from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, first, data in zip(*(batch[c].to_pylist() for c in ("slice", "first_token", "data")), strict=True):
                doc_ids, lengths, ids = read_file(data)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(first + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                columns.append(pa.array([number] * len(doc_ids), pa.int32()))
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "slice"])

    files = spark.read.parquet(path)
    documents = files.select("slice", "first_token", "data").mapInArrow(
        decoded, "doc_id long, start long, n_tokens long, ids_crc32 long, slice int"
    )
    slices = files.groupBy("slice").agg(F.sum("n_tokens").alias("size"))  # a row per writing task
    before = F.sum("size").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("slice", F.coalesce(before, F.lit(0)).alias("before"))
    return documents.join(slices, "slice").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
