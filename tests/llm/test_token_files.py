"""Token files: exact round trips of numbers and of whole documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import token_files
from tillroll.llm.tokens import default_tokenizer
from tillroll.session import new_run_dir


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("most", [1, 2, 50_000, 2**40])
def test_numbers_survive(n, most):
    rng = np.random.default_rng(n)
    values = rng.integers(0, most, n).astype(np.uint64) + np.uint64(7)
    values[rng.random(n) < 0.02] = 2**63
    assert np.array_equal(token_files.unpack_numbers(token_files.pack_numbers(values)), values)


def test_usual_tokens_take_less_than_four_bytes():
    assert len(token_files.pack_numbers(np.random.default_rng(0).integers(0, 49_408, 100_000))) < 210_000


def test_files_hold_all_documents_in_order(spark):
    texts = ["", None, "some words, and MORE", "word " * 3000, "é\n|x|"] * 9
    ids = [5 * i % 43 - 20 for i in range(43)] + [3, None]
    df = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, slice int")
    path = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(df.repartition(4), default_tokenizer(), path)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(ids, key=lambda i: (i is not None, i))
    plain, at, left = Tokenizer.from_file(default_tokenizer()), 0, list(zip(ids, texts, strict=True))
    for row in found:
        same = [(i, np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4")) for i, t in left if i == row.doc_id]
        assert row.start == at and (row.n_tokens, row.ids_crc32) in [(len(x), zlib.crc32(x)) for _, x in same]
        at += row.n_tokens


def test_no_documents(spark):
    path = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer(), path)
    assert token_files.read_token_files(spark, path).count() == 0
