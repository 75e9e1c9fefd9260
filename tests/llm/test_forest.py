"""Near-duplicate groups of the LSH forest against all pairs compared one by one."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.test_similar_texts import made_up_texts, reachable, word_set
from tillroll.llm import forest
from tillroll.llm.forest import near_duplicates


@pytest.mark.parametrize(("percent", "crowded"), [(85, 64), (85, 12), (80, 64)])
def test_components_equal_all_pairs(spark, monkeypatch, percent, crowded):
    monkeypatch.setattr(forest, "CROWDED", crowded)
    texts = made_up_texts(percent)
    df = spark.createDataFrame([(3 * i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, n int")
    found = {r.doc_id: r for r in near_duplicates(df.repartition(5), words=3, percent=percent).collect()}
    sets = {3 * i: word_set(t) for i, t in enumerate(texts)}
    expected = reachable(sets, percent)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i for i, r in found.items() if r.kept} == set(expected.values())


def test_prefixes_agree_as_often_as_the_sets_are_alike():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 200_000).astype(np.uint64).reshape(500, 400)
    pairs = [np.unique(row[at : at + 360]) for row in base for at in (0, 40)]  # 320 of 400 in common
    prefixes = forest.prefix_hashes(forest.min_hashes(pairs)).reshape(500, 2, forest.ORDERS, -1)
    agreeing = (prefixes[:, 0] == prefixes[:, 1]).mean(axis=(0, 1))
    assert np.allclose(agreeing, [0.8**depth for depth in forest.DEPTHS], atol=0.02)


def test_crowded_regions_are_cut_deeper(spark, monkeypatch):
    monkeypatch.setattr(forest, "CROWDED", 3)
    alike = [[1, 2, 3, 4]] * 5 + [[1, 9, 3, 5]] * 2 + [[1, 7, 7, 7]]
    rows = [(i, prefixes + [100 * i + n for n in range(60)]) for i, prefixes in enumerate(alike)]
    found = forest.regions(spark.createDataFrame(rows, "id long, prefixes array<long>"))
    assert sorted(map(tuple, found.collect())) == [(4, i) for i in range(5)] + [(9, 5), (9, 6)]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (2, "A b c d"), (9, None), (9, "a b c d")]
    expected = [(4, 2, 2, False)] * 2 + [(None, 2, None, True), (2, 2, 2, True), (9, 0, 2, False), (9, 2, 2, False)]
    found = near_duplicates(spark.createDataFrame(rows, schema), words=3, percent=85).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    assert near_duplicates(spark.createDataFrame([(1, None), (2, "")], schema)).count() == 2
