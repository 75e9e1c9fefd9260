"""Ranked search against a plain scoring of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms_of(text):
    return TERM.findall((text or "").translate(CAPITALS))


def plain_ranking(documents, items, k):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    n_documents = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms_of(text))
    rows = set()
    for item, terms in asked.items():
        scores = []
        for place, (doc_id, counts) in enumerate(counted):
            damping = 10 + 90 * counts.total() * n_documents // max(total, 1)
            score = 0
            for term in terms & set(counts):
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[term] + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * damping))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id, place))
        rows |= {(item, rank, doc_id, -score) for rank, (score, doc_id, _) in enumerate(sorted(scores)[:k], 1)}
    return rows


def search(spark, documents, items, k=10, parts=3):
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(parts)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_documents(docs, asked, k)
    assert found.columns[:4] == ["item_id", "rank", "doc_id", "score"]
    return {tuple(row) for row in found.collect()}


def test_equals_plain_scoring_of_skewed_texts(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    weights = [1 / (n + 1) for n in range(400)]
    documents = [(n, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300])))) for n in range(600)]
    documents += [(n + 1000, documents[n][1]) for n in range(40)]
    items = [(n, " ".join(rng.choices(words, weights, k=rng.choice([2, 8, 30])))) for n in range(40)]
    assert search(spark, documents, items, k=7) == plain_ranking(documents, items, 7)


def test_odd_texts(spark):
    documents = [
        (1, None), (2, ""), (3, " .,;"), (4, "Émile über-Straße 2nd"), (5, "ÉMILE"), (6, "the end"),
        (None, "rare"), (7, "rare rare"), (8, "x " * 50_000 + "rare"), (9, "The the THE"), (9, "The the THE"),
    ]
    items = [(1, "RARE über"), (1, "the"), (2, None), (3, ""), (None, "the end"), (4, "absent"), (5, "the end Émile")]
    assert search(spark, documents, items) == plain_ranking(documents, items, 10)


@pytest.mark.parametrize(("documents", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([], []), ([(1, None)], [(1, "a")])])
def test_empty_tables(spark, documents, items):
    assert search(spark, documents, items) == set()


def test_extra_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "x")], "doc_id long, text string, score int, terms string")
    items = spark.createDataFrame([(1, "a", 3)], "item_id long, text string, rank int")
    assert ranked_documents(docs, items).count() == 1


def test_whole_tables(spark, sf01):
    docs, items = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain_ranking(
        [tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 10
    )
    assert {tuple(row) for row in ranked_documents(docs, items).collect()} == expected
