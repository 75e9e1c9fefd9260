"""Packing: every token placed once, bins within capacity, counts near or at the lower bound."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.packing import best_fit_decreasing, fewest_bins, pack_documents
from tillroll.llm.tokens import WordEncoder, default_tokenizer

#: Made-up texts with letters, marks and spaces that are easy to split wrongly.
ODD_TEXTS = ["", None, "á ́b\n\n x y\tz", "<|endoftext|> hi<|startoftext|>x", "ΑΣ ΑΣ. İstanbul H̱", "   ",
             "a" * 9000, "it's we'LL 123 ½ \x1c\x85q \r\n", "e ̧́ ᄀ ᅡ 가", "\xa0x　y", "İ<|ENDOFTEXT|>", "<|ENDOFTEXT|>"]


def test_words_encode_like_whole_texts():
    texts, plain = ODD_TEXTS * 2, Tokenizer.from_file(default_tokenizer())
    ids, starts = WordEncoder(default_tokenizer()).encode(texts, 7)
    for text, first, last in zip(texts, starts, starts[1:], strict=False):
        assert ids[first:last].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 7]


def test_best_fit_never_beats_the_bound():
    rng = np.random.default_rng(1)
    for n in (0, 1, 5, 300):
        for most in (3, 40, 100):
            lengths = rng.integers(1, most + 1, n)
            bins, offsets, free = best_fit_decreasing(lengths, 100)
            assert np.array_equal(100 - np.bincount(bins, lengths, len(free)), free) and (free >= 0).all()
            assert fewest_bins(lengths, np.ones_like(lengths), 100) <= len(free)
    assert fewest_bins(np.array([51, 50]), np.array([3, 3]), 100) == 5
    assert fewest_bins(np.array([60, 41]), np.array([4, 4]), 100) == 8 - 2
    assert fewest_bins(np.array([100]), np.array([9]), 100) == 9


@pytest.mark.parametrize("per_group", [40, 10_000])
def test_sequences_hold_every_token_once(spark, per_group):
    rng = np.random.default_rng(2)
    texts = ODD_TEXTS + [" ".join(["word"] * int(n)) for n in rng.integers(0, 90, 400)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(7, "again", None), (7, "again", None), (None, "x", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, number string").repartition(5)
    placed = pack_documents(df, default_tokenizer(), capacity=128, pieces_per_group=per_group).toPandas()
    plain = Tokenizer.from_file(default_tokenizer())
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc_id, i // 128, i, len(ids[i : i + 128]), zlib.crc32(ids[i : i + 128])) for i in range(0, len(ids), 128)]
    own = placed[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object).where(placed.notna(), None)
    key = lambda r: tuple(-1 if x is None else int(x) for x in r)
    assert sorted(map(key, own.itertuples(index=False))) == sorted(map(key, expected))
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()][:-1] and sequence["length"].sum() <= 128
    lengths = placed["length"].to_numpy()
    assert placed["sequence_id"].nunique() <= fewest_bins(lengths, np.ones_like(lengths), 128) * 1.02 + 1


def test_nothing_to_pack(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
