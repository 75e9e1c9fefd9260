"""Nearest neighbours by Euclidean distance: int8 products rule out far rows, the rest is measured exactly."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import finite_vectors, fold_copies, search_in_blocks

TILE = 1024
PAIRS_AT_ONCE = 1 << 16


class Codes:
    """Rows as int8 codes times a scale per row, with the exact norm of what rounding lost.

    Codes are held as float32, in which products of up to 1,024 components are
    exact, so a matrix product of codes has no error of its own.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self.scale = np.maximum(np.abs(matrix).max(axis=1), np.finfo(float).tiny) / 127
        codes = np.rint(matrix / self.scale[:, None])
        self.lost = np.linalg.norm(matrix - codes * self.scale[:, None], axis=1)
        self.square = (codes**2).sum(axis=1) * self.scale**2
        self.codes = codes.astype(np.float32)


def distance_bounds(a: Codes, b: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance possible between every row of ``a`` and of ``b``."""
    product = np.zeros((len(a.scale), len(b.scale)))
    for at in range(0, a.codes.shape[1], 1024):
        product += a.codes[:, at : at + 1024] @ b.codes[:, at : at + 1024].T
    squares = a.square[:, None] + b.square
    between = squares - 2 * product * a.scale[:, None] * b.scale
    slack, lost = 1e-9 * squares, a.lost[:, None] + b.lost
    low = np.sqrt(np.maximum(between - slack, 0)) - lost
    return low - 1e-9 * lost, np.sqrt(np.maximum(between, 0) + slack) + lost * (1 + 1e-9)


def nearest_in_block(k: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray):
    """Each query's k nearest rows of one block, own row excluded."""
    ids, matrix = fold_copies(ids, matrix, k + 1)
    coded, heaps = Codes(queries), [[] for _ in query_ids]
    worst = np.full(len(query_ids), np.inf)
    for start in range(0, len(ids), TILE):
        tile, tile_ids = matrix[start : start + TILE], ids[start : start + TILE]
        low, high = distance_bounds(coded, Codes(tile))
        own = query_ids[:, None] == tile_ids
        low[own] = high[own] = np.inf
        if len(tile_ids) > k:
            worst = np.minimum(worst, np.partition(high, k - 1, axis=1)[:, k - 1])
        query, row = np.nonzero((low <= worst[:, None]) & ~own)
        for at in range(0, len(query), PAIRS_AT_ONCE):
            q, r = query[at : at + PAIRS_AT_ONCE], row[at : at + PAIRS_AT_ONCE]
            distance = np.sqrt(((queries[q] - tile[r]) ** 2).sum(axis=1))
            for i, d, candidate in zip(q.tolist(), distance.tolist(), tile_ids[r].tolist(), strict=True):
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], (-d, -candidate))
                elif (-d, -candidate) > heaps[i][0]:
                    heapq.heapreplace(heaps[i], (-d, -candidate))
        full = [i for i, heap in enumerate(heaps) if len(heap) == k]
        worst[full] = np.minimum(worst[full], [-heaps[i][0][0] for i in full])
    found = [(query_ids[i], -candidate, -d) for i, heap in enumerate(heaps) for d, candidate in heap]
    return tuple(zip(*found, strict=True)) if found else ([], [], [])


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The k nearest other rows of every query row: ``query_id, rank, vec_id, score``.

    A tile of int8 products bounds all distances between two blocks; pairs
    that cannot be among the k nearest go, the rest is measured on the original
    vectors in double precision, so the result is exact. Ties go to the
    smaller id. ``is_query`` is a condition on the column ``id``.

    Rows without an id, and vectors that are null, empty, all zero or hold
    null, NaN or infinite components take no part. A query with fewer than k
    candidates gets all of them; an empty table gives an empty result.
    Rows that share an id count as one, with the least of their vectors.
    """
    vectors = finite_vectors(table, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    return search_in_blocks(
        vectors, is_query, lambda *block: nearest_in_block(k, *block), k, largest_first=False, score_type="double"
    )
