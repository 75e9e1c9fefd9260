"""Both vector searches against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import blocks
from tillroll.llm.inner_products import largest_inner_products, largest_in_block
from tillroll.llm.neighbours import nearest_in_block, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def made_up_vectors(n: int = 400, width: int = 12) -> dict[int, list]:
    """Clusters, loose rows, a much repeated vector, a zero vector and unusable ones."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, width))
    rows = {i: (centres[i % 5] + 0.02 * rng.normal(size=width)).tolist() for i in range(n // 2)}
    rows |= {i: rng.normal(size=width).tolist() for i in range(n // 2, n)}
    rows |= {i: rows[0] for i in range(100, 160)}
    return rows | {30: [0.0] * width, 40: None, 50: [None, *[1.0] * (width - 1)], 60: [float("nan")] * width, 70: []}


def brute_force(rows, k, score, largest, usable):
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows.items() if v and None not in v and np.isfinite(v).all()}
    good = {i: v for i, v in good.items() if usable(v)}
    out = {}
    for q in (i for i in good if i % 10 == 0):
        scored = [(score(good[q], v), i) for i, v in good.items() if i != q]
        out[q] = [i for _, i in sorted(scored, key=lambda x: (-x[0] if largest else x[0], x[1]))[:k]]
    return out


@pytest.fixture(scope="module")
def table(spark):
    rows = made_up_vectors()
    given = [*rows.items(), *[(i, rows[i]) for i in range(0, 200, 4)]]  # some rows, queries among them, are repeated
    return rows, spark.createDataFrame([(i, v, i % 3, "x") for i, v in given], SCHEMA).repartition(3)


def by_query(result) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for row in result.orderBy("query_id", "rank").collect():
        out.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(out[row.query_id])
    return out


def test_nearest_neighbours_equal_brute_force(table, monkeypatch):
    rows, df = table
    monkeypatch.setattr(blocks.search_in_blocks, "__defaults__", (90, 25))  # many blocks
    found = by_query(nearest_neighbours(df, F.col("id") % 10 == 0))
    assert found == brute_force(rows, 10, lambda a, b: np.sqrt(((a - b) ** 2).sum()), False, np.any)


def test_largest_inner_products_equal_brute_force(table, monkeypatch):
    rows, df = table
    monkeypatch.setattr(blocks.search_in_blocks, "__defaults__", (90, 25))
    result = largest_inner_products(df, F.col("id") % 10 == 0)
    whole = lambda a, b: int(np.floor(a * 256) @ np.floor(b * 256))
    assert by_query(result) == brute_force(rows, 5, whole, True, lambda v: True)
    assert dict(result.dtypes)["score"] == "bigint"


@pytest.mark.parametrize("search", [nearest_neighbours, largest_inner_products])
def test_few_and_no_candidates(spark, search):
    assert search(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    three = spark.createDataFrame([(i, [1.0, float(i)], None, None) for i in range(3)], SCHEMA)
    assert {i: len(v) for i, v in by_query(search(three, F.lit(True))).items()} == {0: 2, 1: 2, 2: 2}


@pytest.mark.parametrize("width", [1, 3, 64])
def test_one_large_block(width):
    """Several tree levels and tiles in one block, whole-number vectors so that scores tie often."""
    rng = np.random.default_rng(width)
    data, ids = rng.integers(-4, 5, size=(3000, width)).astype(float), rng.permutation(3000)
    data[:300] *= 20
    q = np.flatnonzero(ids % 50 == 0)
    for search, scores, largest in (
        (nearest_in_block, lambda x: np.sqrt(((data - x) ** 2).sum(axis=1)), False),
        (largest_in_block, lambda x: data @ x, True),
    ):
        found = sorted(zip(*search(7, ids[q], data[q], ids, data), strict=True))
        expected = []
        for i in q:
            score = scores(data[i])
            order = [j for j in np.lexsort((ids, -score if largest else score)) if j != i][:7]
            expected += [(ids[i], ids[j], score[j]) for j in order]
        assert found == sorted(expected)
