"""Exact similarity join of documents by their shared word shingles.

A document's set of shingles is hashed into a parity sketch: the sketch has
segments, and each shingle is XORed into one of them.  One differing shingle
changes one segment at most, so two sets with at most ``k`` differing shingles
and ``k + t`` segments have ``t`` equal segments or more.  Documents are joined on equal
segments, bands of similar set sizes having their own number of segments.
A second sketch of 512 bits bounds the difference of each candidate pair from
below, and the pairs that pass are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.llm.components import components
from ringwatch.llm.hashing import WordHasher, blocks, gather, mix
from ringwatch.llm.storage import discard, saved

#: Ratio of the largest set size of a band to the smallest.
BAND = 1.6
#: 64-bit words of the second sketch.
WORDS = 8
#: Size of the table by which documents are filtered before their whole sets are compared, 8 MB.
FILTER_BITS = 26


def shingle_sets(texts: list[bytes], hasher: WordHasher, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``length`` words, and how many each text has.

    A text with fewer words has them all as its one shingle, one without words has none.
    """
    words, counts = hasher(texts)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    starts = gather(np.cumsum(counts) - counts, runs)
    text = np.repeat(np.arange(len(texts)), runs)
    short = np.repeat(counts < length, runs)
    hashes = np.zeros(len(starts), np.uint64)
    padded = np.append(words, np.zeros(length, np.uint64))
    for i in range(length):
        inside = ~short | (i < counts[text])
        hashes = np.where(inside, mix(hashes * np.uint64(0x2545F4914F6CDD1D) + padded[starts + i] + np.uint64(1)), hashes)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(texts))


class Bands:
    """Set sizes cut into bands, each with a number of segments that finds every pair it must."""

    def __init__(self, percent: int, largest: int) -> None:
        self.percent = percent
        tops = [1]
        while tops[-1] <= largest:
            tops.append(int(tops[-1] * BAND) + 1)
        self.tops = np.array(tops)  # band b holds sizes from tops[b - 1] to tops[b] - 1

    def differing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Most elements in just one of two similar sets of these sizes."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def schemes(self, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(sets, band, segments, equal segments at least), once for the smaller and once for the larger of a pair."""
        own = np.searchsorted(self.tops, sizes, "right")
        found = []
        for band in (own, own - 1):
            small = self.tops[np.minimum(band, len(self.tops) - 1)] - 1  # largest size of the band
            partner = small * 100 // self.percent
            k = self.differing(small, partner)
            used = np.flatnonzero((sizes > 0) & (band > 0) & (sizes <= partner))
            spare = 3 + k // 8
            found.append((used, band[used], (k + spare)[used], spare[used]))
        return found


def segment_keys(hashes: np.ndarray, counts: np.ndarray, bands: Bands) -> list[np.ndarray]:
    """Join keys of each set: all its segments but the few that hold least.

    Both sets of a pair leave out the same number of segments in the same
    order, so an equal one stays.  Those left out hold few shingles or none,
    and many unrelated sets have them in common.
    """
    starts = np.cumsum(counts) - counts
    owners, keys = [], []
    for used, band, segments, spare in bands.schemes(counts):
        at = gather(starts[used], counts[used])
        first = np.cumsum(segments) - segments
        owner = np.repeat(np.arange(len(used)), counts[used])
        # Hashes are sorted, and so are the segments that their upper bits name.
        place = first[owner] + (((hashes[at] >> np.uint64(32)) * segments[owner].astype(np.uint64))
                                >> np.uint64(32)).astype(np.int64)
        held = np.bincount(place, minlength=int(segments.sum()))
        value = np.zeros(len(held), np.uint64)
        full = np.flatnonzero(held)
        if len(full):
            value[full] = np.bitwise_xor.reduceat(mix(hashes[at] + np.uint64(7)), (np.cumsum(held) - held)[full])
        owner = np.repeat(np.arange(len(used)), segments)
        number = gather(np.zeros(len(used), np.int64), segments)
        key = mix(value + mix((band[owner] << 32 | number + 1).astype(np.uint64)))
        order = np.lexsort((key, -held, owner))
        kept = order[number < (segments - spare + 1)[owner]]
        owners.append(used[owner[kept]])
        keys.append(key[kept])
    owner, key = np.concatenate(owners), np.concatenate(keys)
    return np.split(key[np.argsort(owner, kind="stable")],
                    np.cumsum(np.bincount(owner, minlength=len(counts)))[:-1])


def parity(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of ``WORDS`` words for each set; each element flips one bit."""
    bit = (hashes % np.uint64(64 * WORDS)).astype(np.int64)
    odd = np.bincount(np.repeat(np.arange(len(counts)), counts) * 64 * WORDS + bit,
                      minlength=len(counts) * 64 * WORDS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(counts), -1), axis=1, bitorder="little").view(np.int64)


def _set_ids(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(3)))])
    ends = np.cumsum(counts)
    return mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def describe(docs: DataFrame, percent: int, length: int) -> DataFrame:
    """Set id, size, join keys and parity sketch of each document's shingles."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                hashes, counts = shingle_sets(texts, hasher, length)
                sketch = parity(hashes, counts)
                keys = segment_keys(hashes, counts, Bands(percent, int(counts.max(initial=1))))
                yield pd.DataFrame({"id": batch["id"].iloc[first:first + len(texts)].to_numpy(),
                                    "set": _set_ids(hashes, counts), "n": counts,
                                    "keys": [k.view(np.int64) for k in keys],
                                    **{f"s{i}": sketch[:, i] for i in range(WORDS)}})
    return docs.mapInPandas(run, "id long, set long, n long, keys array<long>, "
                            + ", ".join(f"s{i} long" for i in range(WORDS)))


def wanted_bits(sets: DataFrame) -> np.ndarray:
    """A table of ``1 << FILTER_BITS`` bits in which those of the given set ids are 1."""
    slot = F.expr(f"set & {(1 << FILTER_BITS) - 1}")
    words = sets.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(set & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words["at"]] = words["bits"]
    return table


def whole_sets(docs: DataFrame, length: int, sets: DataFrame) -> DataFrame:
    """Set id and hashed shingles of the documents with the given sets.

    The documents are read again and filtered where they lie, by a table of
    fixed size, so their texts aren't shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted_bits(sets))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, table = WordHasher(), shared.value
        for batch in batches:
            for _, texts in blocks(batch["text"]):
                hashes, counts = shingle_sets(texts, hasher, length)
                ids = _set_ids(hashes, counts)
                asked = np.flatnonzero(table[(ids & ((1 << FILTER_BITS) - 1)) >> 6] >> (ids & 63) & 1)
                ends = np.cumsum(counts)
                if len(asked):
                    yield pd.DataFrame({"set": ids[asked], "items": [
                        hashes[ends[i] - counts[i]:ends[i]].view(np.int64) for i in asked.tolist()]})
    return docs.select("text").mapInPandas(run, "set long, items array<long>") \
        .join(sets, "set", "left_semi").dropDuplicates(["set"])


def near(percent: int) -> Column:
    """Whether sketches and sizes allow the sets of rows ``a`` and ``b`` to be similar."""
    apart = " + ".join(f"bit_count(a.s{i} ^ b.s{i})" for i in range(WORDS))
    return F.expr(f"({apart}) * {100 + percent} <= (a.n + b.n) * {100 - percent} and "
                  f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)")


def verified(pairs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """The pairs of set ids ``a`` and ``b`` whose whole sets are similar."""
    both = pairs.join(items.toDF("a", "left"), "a").join(items.toDF("b", "right"), "b")
    common = both.select("a", "b", (F.size("left") + F.size("right")).alias("total"),
                         F.size(F.array_intersect("left", "right")).alias("common"))
    return common.where(f"100 * common >= {percent} * (total - common)").select("a", "b")


def link_similar(docs: DataFrame, percent: int = 80, length: int = 5, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when at least ``percent`` % of the union of their sets of
    ``length``-word shingles is in both; A-Z count as a-z.  The component id
    is the smallest ``key``, a number, that a document reaches by links,
    itself included.  Null and empty texts have no shingles and link with
    nothing; a text with fewer words is one shingle.  Other columns are
    ignored, and repeated rows link like any copies.

    Equal sets are one from the start, so copies never meet in a join.  Of
    the sets with an equal segment, all are first compared with one of them,
    another one for each segment.  That makes most groups of near copies one
    component, and only pairs from different components are compared further.
    """
    narrow = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    with_keys = saved(describe(narrow, percent, length), "described")
    sketch = ["set", "n", *(f"s{i}" for i in range(WORDS))]
    by_key = Window.partitionBy("key")
    shared = saved(with_keys.where("n > 0").select("set", "keys").dropDuplicates(["set"])
                   .select("set", F.explode("keys").alias("key"))
                   .withColumns({"least": F.min("set").over(by_key), "most": F.max("set").over(by_key)})
                   .where("least < most").select("set", "key"), "shared")
    # The keys are most of the table, and they are needed no more.
    described = saved(with_keys.drop("keys"), "described")
    discard(with_keys)
    sets = saved(shared.select("set").distinct(), "sets")
    sketches = described.select(sketch).join(sets, "set", "left_semi").dropDuplicates(["set"])
    groups = saved(shared.join(sketches, "set"), "groups")
    items = saved(whole_sets(narrow, length, sets), "items")
    discard(shared, sets)

    one = F.min(F.struct(F.xxhash64("key", "set").alias("order"), *sketch)).over(by_key)
    with_one = groups.select(one.alias("a"), F.struct(*sketch).alias("b")).where(F.expr("a.set <> b.set") & near(percent))
    pairs = with_one.select(F.expr("least(a.set, b.set)").alias("a"), F.expr("greatest(a.set, b.set)").alias("b")).distinct()
    links = saved(verified(pairs, items, percent), "links")
    part = F.coalesce("component", "set")
    found = components(links)
    apart = groups.join(found.withColumnRenamed("node", "set"), "set", "left") \
        .withColumn("part", part).drop("component") \
        .withColumns({"least": F.min("part").over(by_key), "most": F.max("part").over(by_key)}) \
        .where("least < most").drop("least", "most")
    apart = saved(apart, "apart")
    discard(groups, found)
    across = apart.alias("a").join(apart.alias("b"), F.expr("a.key = b.key and a.set < b.set and a.part <> b.part")
                                   & near(percent)).select(F.col("a.set").alias("a"), F.col("b.set").alias("b"))
    linked = components(links.union(verified(across.distinct(), items, percent)))
    discard(links, apart, items)

    classes = described.where("n > 0").groupBy("set").agg(F.min("id").alias("first")) \
        .join(linked.withColumnRenamed("node", "set"), "set", "left").select("set", "first", part.alias("part"))
    firsts = classes.groupBy("part").agg(F.min("first").alias("component_id"))
    return described.select("id", "set", "n").join(
        classes.join(firsts, "part").select("set", "component_id"), "set", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
