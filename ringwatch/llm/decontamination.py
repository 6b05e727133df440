"""Finds benchmark items in documents, also with small changes.

A passage that differs from an item of m characters by at most e edits shares
at least m - q + 1 - q * e of its windows of q characters (the q-gram lemma),
and all of them lie on diagonals at most e apart.  So shared windows are
counted in overlapping bands of diagonals, and only bands that reach this
bound are checked by an alignment inside the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.hashing import WHITE, blocks, gather

#: Edits allowed for each character of an item.
EDIT_RATE = 0.08
#: UTF-8 bytes of benchmark items that are sent to the tasks at a time.
BLOCK_BYTES = 4 << 20

Q = 8
_FLAG_BITS = 22

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[list(WHITE)] = 32


def normalize(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with single spaces, and the offset of each in ``text``."""
    data = _FOLD[np.frombuffer(text, np.uint8)]
    space = data == 32
    kept = np.flatnonzero(~(space & np.concatenate([[False], space[:-1]])))
    return data[kept], kept


def _windows(data: np.ndarray) -> np.ndarray:
    """Every window of 8 bytes as one number."""
    return np.ndarray(max(len(data) - Q + 1, 0), "<u8", np.ascontiguousarray(data), strides=(1,))


def _flag(windows: np.ndarray) -> np.ndarray:
    return (windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FLAG_BITS)


def align(item: bytes, text: bytes, first: int, width: int, limit: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and a passage of ``text``, and the passage's end.

    Only diagonals from ``first`` to ``first + width`` count.  Gives ``limit`` + 1
    edits as soon as no passage can do better.
    """
    columns = np.arange(width + 1)
    padded = np.full(len(item) + width + 1, 256, np.int16)
    low, high = max(first, 0), min(first + len(padded), len(text))
    padded[low - first:max(high, low) - first] = np.frombuffer(text[low:high], np.uint8)
    cost = np.zeros(width + 1, np.int64)
    for i, letter in enumerate(item):
        cost = cost + (padded[i:i + width + 1] != letter)
        cost[:-1] = np.minimum(cost[:-1], previous[1:] + 1) if i else cost[:-1]
        cost = np.minimum.accumulate(cost - columns) + columns
        if cost.min() > limit:
            return limit + 1, 0
        previous = cost
    best = int(np.argmin(cost))
    return int(cost[best]), first + best + len(item)


class Items:
    """Index of the windows of some benchmark items."""

    def __init__(self, ids: list, texts: list[bytes], edit_rate: float) -> None:
        cleaned = [normalize(t.strip())[0] for t in texts]
        kept = [i for i, t in enumerate(cleaned) if len(t) >= Q]
        self.ids = [ids[i] for i in kept]
        self.texts = [cleaned[i].tobytes() for i in kept]
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum(np.floor(lengths * edit_rate).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - Q * self.edits
        windows = np.concatenate([_windows(cleaned[i]) for i in kept] or [np.zeros(0, np.uint64)])
        order = np.argsort(windows, kind="stable")
        counts = np.maximum(lengths - Q + 1, 0)
        self.windows = windows[order]
        self.item = np.repeat(np.arange(len(kept)), counts)[order]
        self.offset = gather(np.zeros(len(kept), np.int64), counts)[order]
        self.flags = np.zeros(1 << _FLAG_BITS, bool)
        self.flags[_flag(self.windows)] = True

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, object, int, int]]:
        """(index of the text, id of the item, edits, byte offset of the passage's end), once for each pair."""
        data, kept = normalize(b"\0".join(texts))
        bounds = np.searchsorted(kept, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        windows = _windows(data)
        at = np.flatnonzero(self.flags[_flag(windows)])
        low, high = (np.searchsorted(self.windows, windows[at], side) for side in ("left", "right"))
        shared = gather(low, high - low)
        at = np.repeat(at, high - low)
        item, text = self.item[shared], np.searchsorted(bounds, at, "right") - 1
        longest = int(self.offset.max(initial=0)) + 1
        step = self.edits[item] + 1
        band = (at - self.offset[shared] + longest) // step
        n_bands = len(data) + longest + 2
        keys, counts = np.unique((text * len(self.ids) + item) * n_bands + band, return_counts=True)
        # A band is two steps wide: its own and the next one, which it shares with the next band.
        following = np.searchsorted(keys, keys + 1)
        both = counts + np.where(np.append(keys, -1)[following] == keys + 1, np.append(counts, 0)[following], 0)
        before = np.searchsorted(keys, keys - 1)
        alone = np.append(keys, -1)[before] != keys - 1
        pair, first = keys // n_bands, keys % n_bands
        enough = both >= self.least[pair % max(len(self.ids), 1)]
        best: dict[int, tuple[int, int]] = {}
        for p, b, single in zip(pair[enough].tolist(), first[enough].tolist(), alone[enough].tolist()):
            text_, item_ = divmod(p, len(self.ids))
            limit = best.get(p, (int(self.edits[item_]) + 1, 0))[0] - 1
            if limit < 0:
                continue
            start, end = int(bounds[text_]), int(bounds[text_ + 1])
            spread = int(self.edits[item_])
            diagonal = b * (spread + 1) - longest - spread - start
            edits, stop = align(self.texts[item_], data[start:end].tobytes(), diagonal, 4 * spread + 2, limit)
            if edits <= limit:
                best[p] = edits, int(kept[start + stop - 1]) + 1 - sum(len(t) + 1 for t in texts[:text_])
        for p, (edits, end) in best.items():
            yield p // len(self.ids), self.ids[p % len(self.ids)], edits, end


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text", edit_rate: float = EDIT_RATE,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document and item it holds: ``key``, ``item_key``, ``edits`` and ``end``.

    ``end`` counts characters up to the end of the passage with the fewest
    edits.  Case and runs of white space don't matter.  Whole texts are
    searched, each document in one task with no shuffle.  The items are the
    queries; they are sent to the tasks in blocks of about ``block_bytes``,
    and each block is a pass over ``docs``.  Null and empty texts hold
    nothing, null items and those under 8 bytes are never found.  Equal items
    under two ids are both reported.
    """
    asked = items.select(F.col(item_key).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    narrow = docs.select(F.col(key), F.col(text).alias("text"))
    schema = (f"`{key}` {narrow.schema[key].dataType.simpleString()}, "
              f"`{item_key}` {asked.schema['id'].dataType.simpleString()}, edits int, end long")
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(total // block_bytes) + 1

    def search(block: int) -> DataFrame:
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            ([r["id"] for r in rows], [r["text"].encode("utf-8", "surrogatepass") for r in rows]))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = Items(*shared.value, edit_rate)
            for batch in batches:
                for first, texts in blocks(batch["text"]):
                    found = list(index.find(texts)) if index.ids else []
                    yield pd.DataFrame({
                        key: batch[key].iloc[[first + i for i, *_ in found]].to_numpy(),
                        item_key: [f[1] for f in found], "edits": [f[2] for f in found],
                        "end": [len(texts[i][:end].decode("utf-8", "replace")) for i, _, _, end in found]})
        return narrow.mapInPandas(run, schema)

    return reduce(DataFrame.union, [search(block) for block in range(passes)])
