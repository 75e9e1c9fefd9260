"""Packing documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import portions
from tillroll.llm.tokens import encoder
from tillroll.session import shared_work_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
COLUMNS = [column.split()[0] for column in PIECES.split(", ")]
PLACED = f"{PIECES}, sequence_id long, offset long, exchange boolean"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's tokens and end id, cut only where they pass ``capacity``: lengths and checksums."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids, starts = encoder(tokenizer).encode(batch["text"].to_pylist(), end_id)
            ids = ids.astype("<u4")
            rows = [
                (doc_id, piece, at - first, min(capacity, last - at), zlib.crc32(ids[at : min(at + capacity, last)]))
                for doc_id, first, last in zip(batch["doc_id"].to_pylist(), starts.tolist(), starts[1:].tolist())
                for piece, at in enumerate(range(first, last, capacity))
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def fewest_bins(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``counts[i]`` pieces of ``lengths[i]`` need.

    For every threshold t, the dual feasible function that rounds pieces
    longer than ``capacity - t`` up to a whole bin and those shorter than t
    down to nothing gives a bound; the largest holds.
    """
    by_length = np.zeros(capacity + 2, np.int64)
    np.add.at(by_length, lengths, counts)
    from_longest = lambda x: np.cumsum(x[::-1])[::-1]
    number, size = from_longest(by_length), from_longest(by_length * np.arange(capacity + 2))
    t = np.arange(capacity // 2 + 1)
    whole, middle = number[capacity - t + 1], size[t] - size[capacity - t + 1]
    half = capacity // 2 + 1
    halves = number[half] - whole
    return int((whole + np.maximum(halves, -(-middle // capacity))).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest first, each piece into the fullest bin that has room: bin and offset per piece, and free room per bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has exactly r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = number, capacity - room
        free[number] = left = room - length
        if left:
            with_room[left].append(number)
            rooms |= 1 << left
    return bins, offsets, np.array(free, np.int64)


def group_packer(capacity: int, turn: int, exchange: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one group of pieces and marks those in the sequences it hands over, if there is an exchange."""

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        gap = len(free) - fewest_bins(lengths, np.ones_like(lengths), capacity)
        given = np.zeros(len(free), bool)
        given[np.argsort(-free, kind="stable")[: 1 + 4 * gap]] = exchange
        first = (turn << 56) + (int(key[0]) << 24)
        return group[COLUMNS].assign(sequence_id=first + bins, offset=offsets, exchange=(given & (free > 0))[bins])

    return packed


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, pieces_per_group: int = 25_000
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Only documents longer than a sequence are cut.

    Pieces are dealt into groups of bounded size, and each group packs its
    own by best-fit decreasing. A lower bound from dual feasible functions
    tells how far each group and the whole are from the fewest sequences
    possible. Groups then hand over their emptiest sequences, more of them
    the further they are from their bound; the documents in these are dealt
    and packed anew, until the whole meets its bound or one group holds all
    that was handed over.

    Null texts count as empty and take one token, the end id. Repeated rows
    and null ids are packed like any other row. An empty table gives an empty
    result.
    """
    shared_work_dir(documents.sparkSession)
    pieces = token_pieces(documents, tokenizer, capacity, end_id)
    pieces = pieces.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    histogram = pieces.groupBy("length").count().toPandas()  # at most one row per length up to the capacity
    left = int(histogram["count"].sum())
    bound = fewest_bins(histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), capacity)
    settled, sequences, turn = [], 0, 0
    while True:
        groups = max(1, math.ceil(left / pieces_per_group))

        dealt = pieces.withColumn("group", F.pmod(F.xxhash64("number", F.lit(turn)), F.lit(groups)))
        placed = dealt.groupBy("group").applyInPandas(group_packer(capacity, turn, exchange=groups > 1), PLACED).checkpoint()
        kept, handed = F.count_distinct(F.when(~F.col("exchange"), F.col("sequence_id"))), F.count_if("exchange")
        of_exchange = F.count_distinct(F.when(F.col("exchange"), F.col("sequence_id")))
        kept, handed, of_exchange = placed.agg(kept, handed, of_exchange).first()
        if not handed or sequences + kept + of_exchange <= bound:
            settled.append(placed)
            break
        settled.append(placed.where(~F.col("exchange")))
        sequences, left, turn = sequences + kept, handed, turn + 1
        pieces = placed.where("exchange").select(*COLUMNS, F.monotonically_increasing_id().alias("number"))
    result = settled[0]
    for part in settled[1:]:
        result = result.union(part)
    return result.drop("exchange")
