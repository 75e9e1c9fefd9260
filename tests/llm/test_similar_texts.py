"""The similarity join against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import shingles, similar_texts
from tillroll.llm.components import components
from tillroll.llm.similar_texts import similar_documents


def word_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:], words[2:], strict=False)) if len(words) > 2 else frozenset([tuple(words)] if words else [])


def reachable(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    """The smallest id each id reaches, from all pairs."""
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def made_up_texts(seed: int) -> list[str | None]:
    """Near copies with a few changed words, shared passages, exact copies, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    passage, texts = [word() for _ in range(40)], [None, "", " \t", "One", "one", "ONE two", "one  two", "É é", "é é", "É é"]
    for length in (6, 20, 60, 150, 400):
        base = [word() for _ in range(length)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(max(2, length // 12))):
                copy[rng.randrange(length)] = word()
            texts.append(" ".join(copy))
        texts += [" ".join(base), "\n".join(base).upper()]
    texts += [" ".join([word() for _ in range(rng.randrange(60))] + passage) for _ in range(40)]
    return texts + [" ".join(passage)] * 3


@pytest.mark.parametrize(("percent", "some_frequent"), [(90, False), (90, True), (80, True)])
def test_components_equal_all_pairs(spark, monkeypatch, percent, some_frequent):
    texts = made_up_texts(percent)
    if some_frequent:  # a fifth of all shingles counts as frequent and is indexed in combinations
        counts = np.where(np.arange(similar_texts.SLOTS) % 5 == 0, 1_000_000, 0)
        monkeypatch.setattr(similar_texts, "shingle_frequencies", lambda *_: counts)
    df = spark.createDataFrame([(3 * i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, n int")
    found = {r.doc_id: r for r in similar_documents(df.repartition(5), percent=percent).collect()}
    sets = {3 * i: word_set(t) for i, t in enumerate(texts)}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == reachable(sets, percent)


@pytest.mark.parametrize("frequent", [0, 3, 10])
def test_similar_sets_share_a_signature(frequent):
    rng = np.random.default_rng(frequent)
    order = rng.integers(0, 12, similar_texts.SLOTS).astype(np.uint16)
    for percent in (50, 80, 90):
        for n in [*range(1, 60), 200, 700]:
            base = rng.integers(0, 2**63, n + n // 2).astype(np.uint64)
            a, b = np.unique(base[:n]), np.unique(base[int(rng.integers(0, n * (100 - percent) // 190 + 1)) :][:n])
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                own, other = (set(similar_texts.signatures(s, order, frequent, percent)[0].tolist()) for s in (a, b))
                assert own & other, (percent, n)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (2, "A b c d")]
    assert sorted(similar_documents(spark.createDataFrame(rows, schema)).collect(), key=str) == sorted(
        [(4, 2, 2), (4, 2, 2), (None, 2, None), (2, 2, 2)], key=str
    )
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    texts = ["The cat sat", None, "on\x0bTHE\tcat sat ", "x" * 50 + " é ß", "the\xa0cat"] * 3
    whole = shingles.shingle_sets(texts, 2)
    monkeypatch.setattr(shingles, "PIECE", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, shingles.shingle_sets(texts, 2), strict=True))
    assert len(np.intersect1d(whole[0], whole[2])) == 2 and len(whole[1]) == 0 and len(whole[4]) == 1


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101), (7, 7)]
    random.Random(1).shuffle(links)
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}
