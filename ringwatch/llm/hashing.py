"""Vectorised word hashing over batches of texts, for use inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

import numpy as np

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = b" \t\n\v\f\r"

_RADIX = 0x9E3779B97F4A7C15
_UNRADIX = pow(_RADIX, -1, 1 << 64)


def blocks(texts: Sequence[str | None], size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, about ``size`` bytes at a time, each with its first index.

    A null is an empty text.  A text longer than ``size`` comes alone or last.
    """
    held, first, total = [], 0, 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        held.append(data)
        total += len(data)
        if total >= size:
            yield first, held
            held, first, total = [], i + 1, 0
    if held:
        yield first, held


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all of them."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


class WordHasher:
    """64-bit hash of every word of a block of texts.

    ``white``: the bytes between words.  ``letters_only``: words are runs of
    ASCII letters and digits and of non-ASCII characters instead.  A-Z count
    as a-z.
    """

    def __init__(self, letters_only: bool = False) -> None:
        codes = np.arange(256)
        fold = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
        if letters_only:
            self.inside = (codes >= 128) | ((fold >= 97) & (fold <= 122)) | ((codes >= 48) & (codes <= 57))
        else:
            self.inside = ~np.isin(codes, list(WHITE))
        self.value = mix((fold + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 1 << 21)
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, r, np.uint64))])
                for r in (_RADIX, _UNRADIX))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and how many each text has."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self._powers(len(data) + 1)
        inside = self.inside[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.up[:len(data)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.down[starts])
        bounds = np.cumsum([len(t) + 1 for t in texts])
        return hashes, np.diff(np.searchsorted(starts, bounds), prepend=0)


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """An object that a Python worker makes once and keeps from task to task."""
    holder = sys.modules.setdefault("_kept_in_worker", ModuleType("_kept_in_worker")).__dict__
    if name not in holder:
        holder[name] = make()
    return holder[name]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the elements of several runs, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
