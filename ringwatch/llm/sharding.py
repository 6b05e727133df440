"""Shards of near-equal size that keep documents with similar metadata together.

A k-d tree splits the documents again and again: each part is cut along the
metadata dimension in which it is widest, at the point that halves its bytes.
The points are found from histograms that Spark sums, so no row moves while
the tree grows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.llm.storage import saved

#: Steps that a dimension's range is divided into; rows on one step are told apart by a hash.
STEPS = 1 << 20
_TIES = 1 << 30
_BINS = 512
#: A cut may miss its point by this share of the part that it cuts.
TOLERANCE = 0.0005
#: Rows that are numbered in one task.
SLOT_BLOCK = 200_000


@dataclass
class Part:
    """A box of the tree; ``shards`` of them come out of it, from number ``first`` on."""
    first: int
    shards: int
    dimension: int = -1
    cut: int = 0
    below: Part | None = None
    above: Part | None = None

    def place(self, keys: list[Column]) -> Column:
        """First shard of the part that a row falls into."""
        if self.below is None:
            return F.lit(self.first)
        return F.when(keys[self.dimension] < self.cut, self.below.place(keys)).otherwise(self.above.place(keys))


def _cut_points(rows: DataFrame, parts: dict[int, Part], bounds: dict[int, tuple[int, int]],
                weights: dict[int, int]) -> None:
    """Set the cut of each part where its bytes divide as its shards do."""
    left = {p: weights[p] * (part.shards // 2) / part.shards for p, part in parts.items()}
    open_ = dict(bounds)
    while open_:
        widths = {p: -(-(high - low + 1) // _BINS) for p, (low, high) in open_.items()}
        ranges = F.create_map(*[F.lit(x) for p in open_ for x in (p, p)])
        low = F.create_map(*[F.lit(x) for p, (a, _) in open_.items() for x in (p, a)])
        high = F.create_map(*[F.lit(x) for p, (_, b) in open_.items() for x in (p, b)])
        width = F.create_map(*[F.lit(x) for p, w in widths.items() for x in (p, w)])
        inside = rows.where(ranges[F.col("part")].isNotNull()
                            & F.col("place").between(low[F.col("part")], high[F.col("part")]))
        bins = inside.groupBy("part", F.floor((F.col("place") - low[F.col("part")]) / width[F.col("part")])
                              .cast("long").alias("bin")).agg(F.sum("size").alias("size")).collect()
        for p in list(open_):
            start, wanted = open_[p][0], left[p]
            for b, size in sorted((r["bin"], r["size"]) for r in bins if r["part"] == p):
                at = start + b * widths[p]
                if wanted < size:
                    break
                wanted -= size
            near_start = wanted <= size - wanted
            miss = wanted if near_start else size - wanted
            if widths[p] == 1 or miss <= TOLERANCE * weights[p]:
                parts[p].cut = at if near_start else at + widths[p]
                del open_[p]
            else:
                open_[p], left[p] = (at, min(at + widths[p] - 1, open_[p][1])), wanted


def shard(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None,
          target_bytes: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes and one more; a null text counts as an
    empty one.  Shards are numbered from 0, near equal in bytes, and as many
    as asked for or as ``target_bytes`` needs.  A few may stay empty if there
    are fewer rows than shards.  ``dimensions`` are numbers; nulls count as
    the smallest.  ``slot`` numbers the rows of a shard from 0 without a gap.
    Copies may go to different shards, as a large group of them must.
    """
    names = [f"d{i}" for i in range(len(dimensions))]
    value = F.coalesce(F.col(text), F.lit(""))
    table = saved(docs.select(
        F.col(key).alias("key"), (F.octet_length(value) + 1).cast("long").alias("size"),
        F.crc32(value).alias("text_crc32"),
        *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values())]), "shards")
    totals = table.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size"),
                       *[f(n).alias(f.__name__ + n) for n in names for f in (F.min, F.max)]).first()
    shards = shards or max(1, -(-(totals["size"] or 0) // target_bytes))
    root = Part(0, shards)
    tie = F.pmod(F.xxhash64("key", "text_crc32"), F.lit(_TIES))
    keys = []
    for n in names:
        low, high = totals["min" + n] or 0.0, totals["max" + n] or 0.0
        step = F.coalesce(F.floor((F.col(n) - low) / ((high - low) or 1.0) * (STEPS - 1)), F.lit(0))
        keys.append((step * _TIES + tie).cast("long"))
    growing = {0: root} if shards > 1 and totals["rows"] else {}
    while growing:
        placed = table.select("size", root.place(keys).alias("part"), *[k.alias(n) for k, n in zip(keys, names)])
        seen = {r["part"]: r for r in placed.groupBy("part").agg(
            F.sum("size").alias("size"), *[f(n).alias(f.__name__ + n) for n in names for f in (F.min, F.max)]).collect()}
        growing = {p: part for p, part in growing.items() if p in seen}
        for p, part in growing.items():
            part.dimension = max(range(len(names)), key=lambda d: seen[p][f"maxd{d}"] - seen[p][f"mind{d}"])
        if growing:
            widest = F.create_map(*[F.lit(x) for p, part in growing.items() for x in (p, part.dimension)])
            place = F.coalesce(*[F.when(widest[F.col("part")] == d, F.col(n)) for d, n in enumerate(names)])
            _cut_points(placed.select("part", "size", place.alias("place")), growing,
                        {p: (seen[p][f"mind{x.dimension}"], seen[p][f"maxd{x.dimension}"]) for p, x in growing.items()},
                        {p: seen[p]["size"] for p in growing})
        for part in growing.values():
            half = part.shards // 2
            part.below, part.above = Part(part.first, half), Part(part.first + half, part.shards - half)
        growing = {x.first: x for part in growing.values() for x in (part.below, part.above) if x.shards > 1}

    blocks = totals["rows"] // SLOT_BLOCK * 2 + 16
    rows = table.select("key", "size", "text_crc32", root.place(keys).alias("shard"),
                        F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "block").count() \
        .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "text_crc32"))
    return rows.withColumn("number", number).join(offsets, ["shard", "block"]).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
