"""Token ids of whole texts, with every distinct piece of a word encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from itertools import chain, compress

import numpy as np
from tokenizers import Tokenizer

WORDS_KEPT = 400_000
#: Letters that the tokenizer neither joins with what follows nor splits.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
#: Between such a letter and an ASCII mark or digit a token ends, but for the | of marks such as <|endoftext|>.
PIECE_END = re.compile(rf"(?<={LETTER})(?=[!-@\[-`{{}}~])")


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _simple(text: str) -> bool:
    """Whether lower case cannot change a token: no letters beyond Latin-1, and no marks such as <|endoftext|>."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return "<|" not in text


def text_words(text: str) -> list[str]:
    """The text's pieces between spaces and line breaks, in lower case where that cannot change a token."""
    if _simple(text):
        text = text.lower()
    return text.replace("\n", " ").split(" ")


class _Runs(dict):
    """Numbers keys in the order they are first asked for, and keeps a run of token ids for each."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number

    def numbered(self, keys: Iterable[str], count: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, count)

    def keep(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Keep the ids of the keys that are new since the last time, all in a row."""
        self.ids, self.new = np.concatenate([self.ids, ids]), []
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these keys in a row, and how many each has."""
        lengths = np.diff(self.starts)[numbers]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.starts[numbers] - before, lengths) + np.arange(int(lengths.sum()))], lengths


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer whose tokens never span a space or line break.

    Such a tokenizer gives a text the ids of its words in a row, so a word met
    again costs a lookup. A new word is cut where a mark or digit follows a
    letter, which ends a token, and its pieces are looked up in turn: words
    with different marks around them share a piece. Words are dropped when
    they pass ``WORDS_KEPT``, and so are pieces, which bounds a worker's memory.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.words, self.pieces = _Runs(), _Runs()

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum())), lengths

    def letter_tokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces of plain letters, encoded many at once: each ends where a token ends a word."""
        ids, _ = self.tokens([" ".join(pieces[at : at + 100]) for at in range(0, len(pieces), 100)])
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0)

    def learn_pieces(self) -> None:
        """Find the ids of the pieces numbered since the last time."""
        letters = np.array([re.fullmatch(f"{LETTER}+", piece) is not None for piece in self.pieces.new], bool)
        found = _Runs()
        found.keep(*self.letter_tokens(list(compress(self.pieces.new, letters))))
        found.keep(*self.tokens(list(compress(self.pieces.new, ~letters))))
        self.pieces.keep(*found.joined(np.argsort(np.argsort(~letters, kind="stable"))))

    def learn(self) -> None:
        """Find the ids of the words numbered since the last time."""
        if not self.words.new:
            return
        cut = PIECE_END.sub(" ", "\n".join(self.words.new))
        marks = np.frombuffer(cut.encode("utf-8", "surrogatepass"), np.uint8)
        marks = marks[(marks == 0x20) | (marks == 0x0A)]
        starts = np.concatenate([[0], np.flatnonzero(marks == 0x0A) + 1])
        numbers = self.pieces.numbered(cut.replace("\n", " ").split(" "), len(marks) + 1)
        self.learn_pieces()
        ids, lengths = self.pieces.joined(numbers)
        self.words.keep(ids, np.add.reduceat(lengths, starts))

    def encode(self, texts: Sequence[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end_id``, and where each text begins (and the last ends).

        Null counts as empty.
        """
        if len(self.words) > WORDS_KEPT:
            self.words = _Runs()
        if len(self.pieces) > WORDS_KEPT:
            self.pieces = _Runs()
        words = [text_words(text or "") for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        numbers = self.words.numbered(chain.from_iterable(words), int(counts.sum()))
        self.learn()
        ids, lengths = self.words.joined(numbers)
        per_text = np.add.reduceat(lengths, np.cumsum(counts) - counts) if len(words) else lengths
        starts = np.concatenate([[0], np.cumsum(per_text + 1)])
        out, keep = np.full(starts[-1], end_id, np.uint32), np.ones(starts[-1], bool)
        keep[starts[1:] - 1] = False
        out[keep] = ids
        return out, starts


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
