"""Removes passages that repeat earlier text byte for byte, down to a given length.

Every window of ``width`` bytes has an anchor, the position in it whose next
``GRAM`` bytes hash lowest, so equal windows have equal anchors.  Neighbouring
windows mostly share one; together they form its span.  Spark groups spans by
the bytes at their anchors.  Of equal spans all but the first go, without
looking at text again.  Spans that agree at the anchor but not throughout are
compared window by window through a suffix array of their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.hashing import gather, mix
from ringwatch.llm.storage import saved

#: Bytes that a repeated passage has at least.
WIDTH = 100
GRAM = 32
#: Spans with one anchor that a task compares at a time; more are dealt to several groups.
GROUP = 10_000
#: Bytes that go into one suffix array, beyond which a new one begins.
BLOCK = 1 << 20

_RADIX = 0x9E3779B97F4A7C15


class Anchors:
    """Finds the spans of a text."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            size = max(2 * n, 1 << 16)
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size - 1, r, np.uint64)))
                                  for r in (_RADIX, pow(_RADIX, -1, 1 << 64)))

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each span: hash at the anchor, hash of the whole span, first byte, length."""
        n = len(text)
        if n < self.width:
            none = np.zeros(0, np.int64)
            return none, none, none, none
        self._powers(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.value[np.frombuffer(text, np.uint8)] * self.up[:n], out=total[1:])
        grams = mix((total[GRAM:] - total[:-GRAM]) * self.down[:n - GRAM + 1])
        # The leftmost of the lowest hashes in each window, by minima from both ends of blocks.
        bits = np.uint64(n.bit_length())
        size = self.width - GRAM + 1
        ranked = np.full(-(-len(grams) // size) * size + size, np.iinfo(np.uint64).max)
        ranked[:len(grams)] = (grams >> bits << bits) + np.arange(len(grams), dtype=np.uint64)
        parts = ranked.reshape(-1, size)
        ahead = np.minimum.accumulate(parts, axis=1).ravel()
        behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = n - self.width + 1
        anchor = (np.minimum(behind[:windows], ahead[size - 1:size - 1 + windows])
                  & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        length = np.diff(np.append(start, windows)) + self.width - 1
        whole = mix((total[start + length] - total[start]) * self.down[start] + length.astype(np.uint64))
        whole = mix(whole + (anchor[start] - start).astype(np.uint64))
        return grams[anchor[start]].view(np.int64), whole.view(np.int64), start, length


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` bytes, or more, that follow them.

    Two stages: suffixes that are smaller than their successors are sorted
    directly.  The others follow from them, bucket by bucket in the order of
    their first byte: such a suffix is a run of one byte and then a suffix
    with a smaller first byte, which has its rank already.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    following = padded[1:n + 1]
    changes = np.flatnonzero(np.append(text[:-1] != text[1:], True))  # last byte of each run
    run_end = changes[np.searchsorted(changes, np.arange(n))]
    smaller = text[run_end] < following[run_end]
    direct = np.flatnonzero(smaller)
    keys = np.ndarray(n, f"S{depth}", padded, strides=(1,))[direct]
    order = np.argsort(keys, kind="stable")
    direct, keys = direct[order], keys[order]
    fresh = np.append(True, keys[1:] != keys[:-1])[:len(direct)]
    rank = np.zeros(n + 1, np.int64)  # equal for suffixes that aren't told apart; the end comes first
    rest = np.flatnonzero(~smaller)
    rest = rest[np.argsort(text[rest], kind="stable")]
    letters = np.arange(257)
    rest_at, direct_at = np.searchsorted(text[rest], letters), np.searchsorted(text[direct], letters)
    result, used = [], 1
    for letter in np.unique(text):
        induced = rest[rest_at[letter]:rest_at[letter + 1]]
        if len(induced):
            run, after = run_end[induced] - induced, rank[run_end[induced] + 1]
            by_rank = np.lexsort((after, run))
            induced, run, after = induced[by_rank], run[by_rank], after[by_rank]
            differ = np.append(True, (run[1:] != run[:-1]) | (after[1:] != after[:-1]))
            rank[induced] = used + np.cumsum(differ)
            used += len(induced) + 1
        sorted_ = slice(direct_at[letter], direct_at[letter + 1])
        rank[direct[sorted_]] = used + np.cumsum(fresh[sorted_])
        used += sorted_.stop - sorted_.start + 1
        result += [induced, direct[sorted_]]
    return np.concatenate(result)


def equal_windows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of the texts as (text, offset, group); equal windows have the same group."""
    lengths = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    first = np.cumsum(lengths) - lengths
    windows = np.maximum(lengths - width + 1, 0)
    whole = np.zeros(len(data), bool)
    whole[gather(first, windows)] = True
    order = suffix_array(data, width)
    order = order[whole[order]]
    # Adjacent suffixes whose common prefix is as long as a window.
    views = np.ndarray(max(len(data) - width + 1, 0), f"V{width}", data, strides=(1,))
    same = np.concatenate([views[a] == views[b] for a, b in (
        (order[i + 1:i + 65537], order[i:i + 65536][:len(order[i + 1:i + 65537])]) for i in range(0, len(order), 65536))]
        or [np.zeros(0, bool)])
    group = np.cumsum(np.append(True, ~same))[:len(order)]
    text = np.searchsorted(first, order, "right") - 1
    return text, order - first[text], group


def _compare(spans: pd.DataFrame, width: int) -> pd.DataFrame:
    """Repeated passages among the spans; of groups dealt apart, also the first of each window."""
    texts = spans["bytes"].tolist()
    text, offset, group = equal_windows(texts, width)
    doc, at = spans["doc"].to_numpy()[text], spans["start"].to_numpy()[text] + offset
    order = np.lexsort((at, doc, group))
    text, doc, at, group, offset = (x[order] for x in (text, doc, at, group, offset))
    first = np.diff(group, prepend=0) > 0
    gone = pd.DataFrame({"doc": doc[~first], "start": at[~first]}).drop_duplicates().sort_values(["doc", "start"])
    starts = (gone["start"].diff() != 1) | (gone["doc"].diff() != 0)
    runs = gone.groupby(starts.cumsum()).agg(doc=("doc", "first"), start=("start", "first"), end=("start", "last"))
    runs["end"] += width
    apart = first & spans["apart"].to_numpy()[text]
    found = np.flatnonzero(apart)
    single = pd.DataFrame({"doc": doc[found], "start": at[found], "end": at[found] + width, "window": [
        hashlib.blake2b(texts[t][o:o + width], digest_size=16).digest()
        for t, o in zip(text[found].tolist(), offset[found].tolist())]})
    return pd.concat([runs.assign(window=None), single])


def repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc``, ``start`` and ``end`` of passages that occur earlier; they may overlap.  ``docs`` has ``doc`` and ``text``."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(width)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.iloc[first:first + 256]
                found = [anchors(_bytes(t)) for t in part["text"]]
                gram, span, start, length = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"gram": gram, "span": span, "start": start, "length": length,
                                    "doc": np.repeat(part["doc"].to_numpy(), [len(f[0]) for f in found])})

    spans = docs.mapInPandas(find, "gram long, span long, start long, length long, doc long")
    again = spans.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), (F.min("span") != F.max("span")).alias("varied")) \
        .where("n > 1")
    again = saved(spans.join(again, "gram"), "spans")
    place = F.struct("doc", "start")
    marked = again.join(again.groupBy("gram", "span").agg(F.min(place).alias("first")), ["gram", "span"])
    copies = marked.where(place != F.col("first")).select("doc", "start", (F.col("start") + F.col("length")).alias("end"))

    asked = marked.where((place == F.col("first")) & F.col("varied")).groupBy("doc").agg(
        F.collect_list(F.struct("start", "length", "gram", "n")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.iloc[first:first + 64]
                yield pd.DataFrame(
                    [(doc, s["start"], s["gram"], s["n"], data[s["start"]:s["start"] + s["length"]])
                     for doc, data, found in zip(part["doc"], map(_bytes, part["text"]), part["spans"]) for s in found],
                    columns=["doc", "start", "gram", "n", "bytes"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(int(b["bytes"].map(len).sum()) for b in held) >= BLOCK:
                rows = pd.concat(held, ignore_index=True)
                last = (rows["gram"] == rows["gram"].iloc[-1]) & (rows["part"] == rows["part"].iloc[-1])
                held = [rows[last]]
                if not last.all():
                    yield _compare(rows[~last].reset_index(drop=True), width)
        if held:
            yield _compare(pd.concat(held, ignore_index=True), width)

    texts = docs.join(asked, "doc").mapInPandas(cut, "doc long, start long, gram long, n long, bytes binary") \
        .withColumns({"apart": F.col("n") > GROUP, "part": F.pmod(F.xxhash64("doc", "start"), F.ceil(F.col("n") / GROUP))}) \
        .drop("n").repartition("gram", "part").sortWithinPartitions("gram", "part")
    compared = saved(texts.mapInPandas(compare, "doc long, start long, end long, window binary"), "compared")
    firsts = compared.where("window is not null")
    late = firsts.join(firsts.groupBy("window").agg(F.min(place).alias("first")), "window").where(place != F.col("first"))
    return copies.union(compared.where("window is null").drop("window")).union(late.select("doc", "start", "end"))


def _bytes(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``removed`` and ``kept``.

    A byte goes if it lies in a string of ``width`` bytes that also starts
    earlier, in a document with a smaller ``key``, a number, or before in the same
    one.  ``removed`` lists the byte ranges that go, as (start, end) in order
    and apart from each other; ``kept`` is what remains of the text's UTF-8
    bytes.  Strings are compared as they were in the input.  A null text has no bytes.
    Rows that share a ``key`` lose the passages of all of them.  Other
    columns are ignored.
    """
    narrow = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    gone = repeated_passages(narrow.where("doc is not null"), width).groupBy("doc").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.iloc[first:first + 256]
                rows = []
                for doc, value, starts, ends in part[["doc", "text", "starts", "ends"]].itertuples(index=False):
                    data = _bytes(value)
                    runs = merged(starts, ends) if starts is not None else []
                    edges = [0, *(x for run in runs for x in run), len(data)]
                    rows.append((doc, len(data), [{"start": a, "end": b} for a, b in runs],
                                 b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
                yield pd.DataFrame(rows, columns=[key, "n_bytes", "removed", "kept"])

    return narrow.join(gone, "doc", "left").mapInPandas(
        cut, f"`{key}` long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Ranges without overlaps or touching neighbours that cover the same numbers."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return list(zip(starts[new].tolist(), reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)].tolist()))
