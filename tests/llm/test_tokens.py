"""Word by word encoding against the tokenizer itself."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from tillroll.llm import tokens
from tillroll.llm.tokens import WordEncoder, default_tokenizer

PARTS = [
    "foo", "Bar", "it's", "'TIS", "'", "''s", ",", ".", "...", "12", "x²", "é", "é", "́", "É", "ß", "Σ", "ΟΔΟΣ", "İ", "K",
    "日本", "क़", "ﬁ", "_", "-", "<|endoftext|>", "<|", "|>", "<|ENDOFTEXT|>", "\t", "\r", "\x0b", "\xa0", " ", " ", "  ", "\n", "\x00", "😀", "ª", "ǅ",
]


def test_equals_the_tokenizer_on_odd_texts(monkeypatch):
    rng, plain = random.Random(8), Tokenizer.from_file(default_tokenizer())
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(6000)] + [None, ""]
    monkeypatch.setattr(tokens, "WORDS_KEPT", 700)  # words and pieces are dropped on the way
    encoder = WordEncoder(default_tokenizer())
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        ids, starts = encoder.encode(part, 7)
        for text, first, last in zip(part, starts.tolist(), starts[1:].tolist(), strict=False):
            assert ids[first:last].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 7], text
    assert encoder.encode([], 7)[0].tolist() == []
