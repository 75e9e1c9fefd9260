"""Exact search for the largest inner products with a cover tree that holds queries and data together."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import finite_vectors, fold_copies, search_in_blocks

LEAF = 64
SMALL = 16
POOLED = 1024


@dataclass
class Node:
    """A ball of points. ``queries`` and ``data`` are the places of its members in their matrices."""

    centre: np.ndarray
    radius: float
    queries: np.ndarray
    data: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(queries: np.ndarray, data: np.ndarray) -> Node:
    """One tree over both sets: children lie within half their parent's radius of their own centre.

    In many dimensions most such balls hold hardly a point. Those with fewer
    than ``SMALL`` are pooled into leaves, which keeps the nodes few.
    """
    points = np.vstack([queries, data])
    squares = (points**2).sum(axis=1)

    def node(members: np.ndarray, centre: int, distance: np.ndarray) -> Node:
        is_query = members < len(queries)
        return Node(
            points[centre], float(distance.max()) * (1 + 1e-9), members[is_query], members[~is_query] - len(queries)
        )

    everything = np.arange(len(points))
    root = node(everything, 0, np.linalg.norm(points - points[0], axis=1))
    todo = [(root, everything)]
    while todo:
        parent, rest = todo.pop()
        if len(rest) <= LEAF or parent.radius == 0:
            continue
        pool = []
        while len(rest):
            centres = rest[:LEAF]
            between = squares[rest][:, None] + squares[centres] - 2 * (points[rest] @ points[centres].T)
            distance, free = np.sqrt(np.maximum(between, 0)), np.ones(len(rest), bool)
            for place, centre in enumerate(centres):
                if free[place]:
                    near = free & (distance[:, place] <= parent.radius / 2)
                    near[place] = True
                    free &= ~near
                    if near.sum() < SMALL:
                        pool.append(rest[near])
                        continue
                    child = node(rest[near], centre, distance[near, place])
                    parent.children.append(child)
                    todo.append((child, rest[near]))
            rest = rest[free]
        loose = np.concatenate([everything[:0], *pool])
        for at in range(0, len(loose), POOLED):
            own = loose[at : at + POOLED]
            parent.children.append(node(own, own[0], np.linalg.norm(points[own] - points[own[0]], axis=1)))
    return root


class Search:
    """The k largest products per query so far, improved by walking pairs of tree nodes."""

    def __init__(self, k: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray) -> None:
        self.k, self.query_ids, self.queries, self.ids, self.data = k, query_ids, queries, ids, data
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def compare(self, queries: np.ndarray, data: np.ndarray) -> None:
        """Score these queries against these rows and keep the best k of each."""
        if not len(queries) or not len(data):
            return
        scores, ids = self.queries[queries] @ self.data[data].T, np.broadcast_to(self.ids[data], (len(queries), len(data)))
        scores[self.query_ids[queries][:, None] == ids] = -np.inf
        useful = (scores >= self.scores[queries, -1:]).any(axis=0)
        scores, ids = scores[:, useful], ids[:, useful]
        scores, ids = np.hstack([self.scores[queries], scores]), np.hstack([self.found[queries], ids])
        ids = np.where(scores == -np.inf, np.iinfo(np.int64).max, ids)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[queries], self.found[queries] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def walk(self, group: Node, others: list[Node]) -> None:
        """Search the data below ``others`` for the queries of ``group``.

        No product between two balls exceeds the product of their centres plus
        each radius times the other centre's norm plus the product of the radii.
        Pairs below the worst kth score of the group are pruned.
        """
        while others and len(group.queries):
            centres, radii = np.array([n.centre for n in others]), np.array([n.radius for n in others])
            bound = centres @ group.centre + group.radius * np.linalg.norm(centres, axis=1)
            bound += radii * np.linalg.norm(group.centre) + group.radius * radii
            bound += 1e-9 * np.abs(bound) + 1e-6
            kept = [others[i] for i in np.argsort(-bound) if bound[i] >= self.scores[group.queries, -1].min()]
            if group.children:
                kept = [child for n in kept for child in n.children or [n] if len(child.data)]
                for child in group.children:
                    self.walk(child, kept)
                return
            if leaves := [n.data for n in kept if n is not group and not n.children]:
                rows = np.concatenate(leaves)
                for at in range(0, len(rows), 16 * LEAF):
                    self.compare(group.queries, rows[at : at + 16 * LEAF])
            others = [child for n in kept for child in n.children if len(child.data)]


def largest_in_block(k: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray):
    """Each query's k largest products within one block, own row excluded."""
    ids, matrix = fold_copies(ids, matrix, k + 1)
    search, root = Search(k, query_ids, queries, ids, matrix), cover_tree(queries, matrix)
    todo = [root]
    while todo:  # neighbours in the same leaf give every query a first kth score to prune by
        node = todo.pop()
        todo += [n for n in node.children if len(n.queries)]
        if not node.children:
            search.compare(node.queries, node.data)
    search.walk(root, [root])
    query, place = np.nonzero(search.scores > -np.inf)
    return query_ids[query], search.found[query, place], search.scores[query, place].astype(np.int64)


def largest_inner_products(
    table: DataFrame,
    is_query: Column,
    k: int = 5,
    steps: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k other rows with the largest inner product for every query row: ``query_id, rank, vec_id, score``.

    Components become ``floor(steps * x)``, and scores are exact whole numbers
    (up to 2**53). Within each pair of blocks one cover tree holds queries and
    data; pairs of its nodes that cannot reach a query group's worst kth score
    are pruned. Ties go to the smaller id. ``is_query`` is a condition on ``id``.

    Rows without an id, and vectors that are null, empty or hold null, NaN or
    infinite components take no part; zero vectors do. A query with fewer than
    k candidates gets all of them; an empty table gives an empty result.
    Rows that share an id count as one, with the least of their vectors.
    """
    vectors = finite_vectors(table, id_column, vector_column).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * steps).cast("double"))
    )
    return search_in_blocks(
        vectors, is_query, lambda *block: largest_in_block(k, *block), k, largest_first=True, score_type="long"
    )
