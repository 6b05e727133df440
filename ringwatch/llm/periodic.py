"""Periodic runs: stretches of a text that repeat the same few words over and over.

All suffixes of a text are sorted, and classes of suffixes are united by
falling common prefix, as Kruskal's algorithm unites trees by rising cost.
Each class keeps its positions in order.  Two positions that become
neighbours in a class, no farther apart than their common prefix is long, are
one period of a run: nothing between them starts the same way, so the period
is the smallest one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.hashing import blocks

#: Words in the shortest run.
LEAST_LENGTH = 12


def prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until no two are equal.

    Only suffixes that still tie are sorted again.
    """
    n = len(symbols)
    rank, tied, ahead = np.zeros(n, np.int64), np.arange(n), symbols
    levels: list[np.ndarray] = []
    while len(tied):
        group = rank[tied]
        order = np.lexsort((ahead, group))
        tied, group, ahead = tied[order], group[order], ahead[order]
        old = np.flatnonzero(np.diff(group, prepend=-1))
        place = group + np.arange(len(tied)) - np.repeat(old, np.diff(old, append=len(tied)))
        new = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(ahead, prepend=ahead[0]) != 0))
        sizes = np.diff(new, append=len(tied))
        rank = rank.copy()
        rank[tied] = np.repeat(place[new], sizes)
        tied = tied[np.repeat(sizes, sizes) > 1]
        beyond = tied + (1 << len(levels))
        ahead = np.where(beyond < n, rank[np.minimum(beyond, n - 1)], -1)
        levels.append(rank)
    return levels


def neighbours(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of suffixes that share at least ``least`` symbols, and how many they share."""
    levels = prefix_ranks(symbols)
    if not levels:
        return (np.zeros(0, np.int64),) * 3
    suffixes = np.empty(len(symbols), np.int64)
    suffixes[levels[-1]] = np.arange(len(symbols))
    left, right = suffixes[:-1], suffixes[1:]
    for level in levels[:least.bit_length()]:  # these prefixes are no longer than ``least``
        same = level[left] == level[right]
        left, right = left[same], right[same]
    shared = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = np.maximum(a, b) < len(symbols)
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        shared += (inside & (levels[k][a] == levels[k][b])).astype(np.int64) << k
    long = shared >= least
    return left[long], right[long], shared[long]


def new_neighbours(left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Positions that become neighbours in a class as classes are united, and the prefix they share then."""
    order = np.argsort(-shared, kind="stable")
    pairs = list(zip(left[order].tolist(), right[order].tolist(), shared[order].tolist()))
    root: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    following: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := root.setdefault(top, top)) != top:
            top = up
        while root[x] != top:
            root[x], x = top, root[x]
        return top

    at = 0
    while at < len(pairs):
        length, moved = pairs[at][2], []
        while at < len(pairs) and pairs[at][2] == length:
            a, b = find(pairs[at][0]), find(pairs[at][1])
            large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
            if len(large) < len(small):
                a, b, large, small = b, a, small, large
            root[b] = a
            moved += small
            if len(small) < 8:
                for x in small:
                    insort(large, x)
            else:
                large += small
                large.sort()
            members[a] = large
            at += 1
        for x in moved:
            positions = members[find(x)]
            i = bisect_left(positions, x)
            for k in (i - 1, i):
                if 0 <= k < len(positions) - 1 and following.get(positions[k]) != positions[k + 1]:
                    following[positions[k]] = positions[k + 1]
                    yield positions[k], positions[k + 1], length


def find_runs(symbols: np.ndarray, least_length: int = LEAST_LENGTH) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run that no neighbour extends, by start, then period.

    A run is at least two periods and ``least_length`` symbols long.
    """
    runs = []
    for a, b, shared in new_neighbours(*neighbours(symbols, max(1, (least_length + 1) // 2))):
        period = b - a
        if period <= shared and period + shared >= least_length and (a == 0 or symbols[a - 1] != symbols[b - 1]):
            runs.append((a, period + shared, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def word_numbers(texts: list[list[bytes]]) -> np.ndarray:
    """One number per word of all texts in a row; equal for equal words of one text only."""
    known: dict[bytes, int] = {}
    fresh = count()
    numbers = np.fromiter((known[w] if w in known else known.setdefault(w, next(fresh)) for words in texts for w in words),
                          np.int64, sum(map(len, texts)))
    return numbers + np.repeat(np.arange(len(texts)) * len(known), [len(words) for words in texts])


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  least_length: int = LEAST_LENGTH) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``runs`` and ``collapsed``.

    ``runs`` holds ``start`` (number of its first word, from 0), ``length``
    and ``period`` of each run, in words, by start and period.  ``collapsed``
    is the text with one period of each run: its words joined by single
    spaces, without those that any run holds after its first period.

    Words are what stands between white space (ASCII), compared exactly.  A
    null text, or one without words, has no runs and an empty ``collapsed``.
    Whole texts are read; no text is compared with another.  Other columns of
    ``docs`` are ignored, repeated rows come back as often as they came.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                words = [t.split() for t in texts]
                bounds = np.cumsum([0, *map(len, words)])
                found: list[list[dict[str, int]]] = [[] for _ in words]
                for start, length, period in find_runs(word_numbers(words), least_length):
                    i = int(np.searchsorted(bounds, start, "right")) - 1
                    found[i].append({"start": start - int(bounds[i]), "length": length, "period": period})
                for i, runs in enumerate(found):
                    if runs:
                        stays = np.ones(len(words[i]), bool)
                        for r in runs:
                            stays[r["start"] + r["period"]:r["start"] + r["length"]] = False
                        words[i] = list(compress(words[i], stays))
                yield pd.DataFrame({key: batch[key].iloc[first:first + len(texts)].to_numpy(), "runs": found,
                                    "collapsed": [b" ".join(w).decode("utf-8", "replace") for w in words]})

    narrow = docs.select(F.col(key), F.col(text).alias("text"))
    return narrow.mapInPandas(run, f"`{key}` {narrow.schema[key].dataType.simpleString()}, "
                              "runs array<struct<start: long, length: long, period: long>>, collapsed string")
