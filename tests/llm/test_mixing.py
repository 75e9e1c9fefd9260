"""Mixing against a step-by-step sharing of the excess and against the promised totals."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm.mixing import mix_sources, take_mix


def shared_out(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    """Targets by the rule itself: cap what is above, share its excess by weight, repeat."""
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, (s or "").encode())), list(weights) * len(sizes)))
    target, left = dict.fromkeys(sizes, 0.0), set(sizes)
    rest = share * sum(sizes.values())
    while left:
        total = sum(weight[s] for s in left)
        over = {s for s in left if rest * weight[s] / total >= most * sizes[s]}
        for s in over or left:
            target[s] = most * sizes[s] if over else rest * weight[s] / total
        rest -= sum(target[s] for s in over)
        left -= over or left
    return target


def made_up_documents():
    rng = np.random.default_rng(5)
    names = ["b", None, "a", "é", "zz", "", "tiny"]
    rows = [(i, " ".join("w" * int(rng.lognormal(3, 1) + 1)), names[min(int(rng.exponential(1.5)), 5)], "x") for i in range(1500)]
    return rows + [(2000, None, "tiny", None), (2001, " \t\n", "tiny", None), (2002, "one", "tiny", None), (2003, "", "empty", None)]


def test_mix_meets_targets(spark):
    rows = made_up_documents()
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, times string").repartition(7)
    mix = mix_sources(df)
    found = {r.doc_id: r for r in mix.collect()}
    sizes, most, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for doc_id, text, source, _ in rows:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert found[doc_id].size == words and found[doc_id].taken in (0, words, 2 * words)
        sizes[source] += words
        most[source] = max(most[source], words)
        taken[source] += found[doc_id].taken
    targets = shared_out(dict(sizes))
    for doc_id, _, source, _ in rows:
        assert found[doc_id].target == pytest.approx(targets[source]) and found[doc_id].source_size == sizes[source]
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= 2 * most[source]
    again = {r.doc_id: r.copies for r in mix_sources(df.repartition(3)).collect()}
    assert again == {d: r.copies for d, r in found.items()}
    repeated = take_mix(df, mix)
    assert repeated.columns == df.columns
    assert {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()} == {d: n for d, n in again.items() if n}


def test_no_documents_and_no_words(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    row = mix_sources(spark.createDataFrame([(1, None, None)], schema)).first()
    assert (row["size"], row["target"], row["taken"]) == (0, 0, 0)
