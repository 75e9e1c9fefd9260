"""Block joins of a query set with all vectors, and the heap merge of what each block found."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Finds up to k best candidates per query within one block:
#: (query ids, query matrix, ids, matrix) -> (query ids, ids, scores).
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that have both and only finite components."""
    return table.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    ).where(
        F.col("id").isNotNull()
        & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )


def one_per_id(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id once, with the least of its vectors if they differ."""
    if len(np.unique(ids)) == len(ids):
        return ids, matrix
    order = np.lexsort((*matrix.T[::-1], ids))
    ids, first = np.unique(ids[order], return_index=True)
    return ids, matrix[order[first]]


def fold_copies(ids: np.ndarray, matrix: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` smallest ids of every distinct vector.

    Equal vectors score alike and ties go to smaller ids, so no other copy
    can be among the best ``keep - 1`` of any query, its own row aside.
    """
    order = np.argsort(ids, kind="stable")
    ids, matrix = ids[order], np.ascontiguousarray(matrix[order])
    _, group = np.unique(matrix.view(f"V{matrix.shape[1] * 8}").ravel(), return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    first = np.r_[0, np.flatnonzero(np.diff(group[by_group])) + 1]
    place = np.arange(len(ids)) - np.repeat(first, np.diff(np.r_[first, len(ids)]))
    kept = np.sort(by_group[place < keep])
    return ids[kept], matrix[kept]


def search_in_blocks(
    vectors: DataFrame,
    is_query: Column,
    search: BlockSearch,
    k: int,
    largest_first: bool,
    score_type: str,
    rows_per_block: int = 4096,
    queries_per_block: int = 2048,
) -> DataFrame:
    """The k best rows for every query: ``query_id, rank, vec_id, score``.

    Rows are dealt by a hash of their id into blocks of about
    ``rows_per_block``, queries into blocks of about ``queries_per_block``,
    and every pair of blocks is searched by a task of its own, so neither a
    common vector nor the table's size makes one task large. Vectors meet only
    vectors of their own width. All rows of an id meet in one block and count as
    one row there, with the least of their vectors if they differ.
    """
    rows, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    stripes, groups = max(1, math.ceil(rows / rows_per_block)), max(1, math.ceil(queries / queries_per_block))

    def dealt(part: DataFrame, side: str, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return part.select(
            F.col("id").alias(f"{side}_id"), F.col("vector").alias(side), F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(own_count)).alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)).cast("array<long>")).alias(other),
        )

    def searched(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if left.num_rows and right.num_rows:
            sides = ((side, part[side].combine_chunks().flatten().to_numpy()) for side, part in (("query", left), ("row", right)))
            (query_ids, queries), (ids, rows) = (
                one_per_id(part[f"{side}_id"].to_numpy(), flat.reshape(part.num_rows, -1)) for (side, flat), part in zip(sides, (left, right))
            )
            found = search(query_ids, queries, ids, rows)
        kinds = (pa.int64(), pa.int64(), pa.float64() if score_type == "double" else pa.int64())
        return pa.table([pa.array(x, kind) for x, kind in zip(found, kinds, strict=True)], ["query_id", "vec_id", "score"])

    cell = ["width", "query_block", "row_block"]
    found = (
        dealt(vectors.where(is_query), "query", "query_block", groups, "row_block", stripes)
        .groupBy(*cell)
        .cogroup(dealt(vectors, "row", "row_block", stripes, "query_block", groups).groupBy(*cell))
        .applyInArrow(searched, f"query_id long, vec_id long, score {score_type}")
    )
    sign = -1 if largest_first else 1

    def merged(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[tuple] = []
        for part in parts:
            query = part["query_id"].iloc[0]
            best = heapq.nsmallest(k, [*best, *zip(sign * part["score"], part["vec_id"], strict=True)])
        scores, ids = zip(*best, strict=True)
        yield pd.DataFrame(
            {"query_id": query, "rank": range(1, len(ids) + 1), "vec_id": ids, "score": [sign * s for s in scores]}
        )

    return found.groupBy("query_id").applyInPandas(merged, f"query_id long, rank int, vec_id long, score {score_type}")
