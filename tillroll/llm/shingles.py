"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes hashed at once.
PIECE = 1 << 20
_RANDOM = np.random.default_rng(20_240_229)
_BYTES = _RANDOM.integers(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_ORDER = _RANDOM.integers(0, 2**63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _hashed(data: bytes) -> np.ndarray:
    """A 64-bit hash per word."""
    data = np.frombuffer(b" " + data + b" ", np.uint8)
    space = _SPACE[data]
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * _powers(_BACK, len(data))[starts])


def _pieces(text: str | None) -> Iterator[bytes]:
    """The text's bytes with A-Z as a-z, cut at spaces into pieces of about ``PIECE`` bytes."""
    data, at = (text or "").encode("utf-8", "surrogatepass").lower(), 0
    while len(data) - at > PIECE and (cut := data.find(b" ", at + PIECE)) > 0:
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts in a row, and where each text's words begin (and the last ends).

    Words stand between ASCII white space; A-Z count as a-z. Null has no words.
    """
    hashes, counts, waiting, size = [np.zeros(0, np.uint64)], [], [], 0
    for text in texts:
        counts.append(0)
        for piece in _pieces(text):
            counts[-1] += len(piece.split())
            waiting.append(piece)
            size += len(piece)
            if size > PIECE:
                hashes.append(_hashed(b" ".join(waiting)))
                waiting, size = [], 0
    hashes.append(_hashed(b" ".join(waiting)))
    return np.concatenate(hashes), np.cumsum([0, *counts])


def shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as one shingle, a text
    without words has none.
    """
    hashes, bounds = word_hashes(texts)
    shingles = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for place in range(words):
        shingles += hashes[place : place + len(shingles)] * _ORDER[place]
    shingles, out = mixed(shingles), []
    for first, last in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
        if last - first >= words:
            out.append(np.unique(shingles[first : last - words + 1]))
        else:
            whole = (hashes[first:last] * _ORDER[: last - first]).sum(dtype=np.uint64, keepdims=True)
            out.append(mixed(whole + np.uint64(last - first)) if last > first else whole[:0])
    return out
