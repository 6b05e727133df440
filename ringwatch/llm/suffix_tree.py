"""Language model: a probabilistic suffix tree over words, learnt from and applied to a whole corpus.

The tree holds the contexts (runs of words before a word) that foretell the
next word better than the same context without its first word does.  Each has
a distribution of next words, smoothed with that of the shorter context, and a
word is scored in the longest context before it that the tree holds.

The counts grow with the corpus and are never held in one place.  Documents
are dealt into blocks.  A block sends its distinct word runs, with how often
it has them, to the tasks that add them up over all blocks, and gets back
their sums in the order in which it sent them.  A run that fills a third of
the corpus is thus one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.hashing import WordHasher, blocks, kept_in_worker, mix
from ringwatch.llm.storage import BucketedTable

#: Words in a context at most.
DEPTH = 2
#: Times that a context must occur to enter the tree.
LEAST_COUNT = 4
#: What a context must gain over the shorter one, in natural logarithms summed over its occurrences.
LEAST_GAIN = 2.0
#: Weight of the shorter context's distribution, in occurrences.
PRIOR = 10.0
#: Added to the count of each word where there is no context.
FLOOR = 0.1
#: Bytes of text in a block, about.
BLOCK_BYTES = 8 << 20

_END = np.uint64(0x5851F42D4C957F2D)
_PARTS = "block long, kind int, bucket long, keys binary, amounts binary"
_SUMS = "block long, kind int, bucket long, sums binary, distinct long, total long"


Amounts = tuple[np.ndarray, np.ndarray]  # ascending keys, whole numbers


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys, ascending, and the place of each given one among them."""
    codes, found = pd.factorize(keys)
    order = np.argsort(found)
    place = np.empty(len(found), np.int64)
    place[order] = np.arange(len(found))
    return found[order], place[codes]


class Block:
    """The words of some texts, each followed by an end, and how often word runs occur in the corpus.

    ``known`` holds what came back, by kind: for ``k``, how often training
    texts have each of this block's runs of ``k`` words; for ``-k``, what each
    of its contexts gains.  Runs of up to ``longest`` words are looked at.
    """

    def __init__(self, texts: list[str | None], train: np.ndarray, known: dict[int, np.ndarray],
                 longest: int, least_count: int) -> None:
        hasher = kept_in_worker("word hasher", WordHasher)
        words, counts = [], []
        for _, part in blocks(texts):
            hashes, lengths = hasher(part)
            words.append(np.insert(hashes, np.cumsum(lengths), _END))
            counts.append(lengths + 1)
        self.lengths = np.concatenate(counts)
        self.train = np.repeat(train, self.lengths)
        self.known = known
        run = word = np.concatenate(words)
        place = np.arange(len(run)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.keys: list[np.ndarray] = []  # of runs of 1, 2, ... words that end at each word
        self.amounts: list[np.ndarray] = []  # how often the corpus has them
        self.own: dict[int, Amounts] = {}  # how often this block has them
        for k in range(1, longest + 1):
            if k > 1:
                run = mix(np.roll(run, 1) * np.uint64(0x9E3779B97F4A7C15) + word)
            use = place >= k - 1
            if k > 2:  # what follows a rare context doesn't matter
                use &= np.roll(self.amounts[-1], 1) >= least_count
            at = np.flatnonzero(use)
            keys, where = distinct(run[at])
            own = np.bincount(where, weights=self.train[at], minlength=len(keys)).astype(np.int64)
            self.own[k] = keys, own
            self.keys.append(run)
            self.amounts.append(np.zeros(len(run), np.int64))
            self.amounts[-1][at] = known.get(k, own)[where]

    def without_context(self, words: int, vocabulary: int, but: int = 0) -> np.ndarray:
        """Probability of each word; with ``but`` = 1 as if it had not been counted itself."""
        return (np.maximum(self.amounts[0] - but, 0) + FLOOR) / (words - but + FLOOR * (vocabulary + 1))

    def contexts(self, depth: int, least_count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the places with a context that may be in the tree, its key and count, and that of the word in it."""
        for k in range(1, depth + 1):
            before = np.roll(self.amounts[k - 1], 1)
            before[np.cumsum(self.lengths) - self.lengths] = 0
            at = np.flatnonzero(before >= least_count)
            yield k, at, self.keys[k - 1][at - 1], before[at], self.amounts[k][at]

    def gains(self, words: int, vocabulary: int, depth: int, least_count: int) -> dict[int, Amounts]:
        """What each context gains over the shorter one in this block's training texts, in thousandths.

        A word is foretold from all other occurrences, so a context that only
        remembers its own words gains nothing.
        """
        chance, out = self.without_context(words, vocabulary, but=1), {}
        for k, at, keys, before, both in self.contexts(depth, least_count):
            better = (np.maximum(both - 1, 0) + PRIOR * chance[at]) / (before - 1 + PRIOR)
            names, where = distinct(keys)
            gain = np.log(better / chance[at]) * self.train[at]
            out[-k] = names, np.rint(1000 * np.bincount(where, weights=gain, minlength=len(names))).astype(np.int64)
            chance[at] = better
        return out

    def chances(self, words: int, vocabulary: int, depth: int, least_count: int, least_gain: float) -> np.ndarray:
        """Probability of each word in the longest context that the tree holds."""
        chance = self.without_context(words, vocabulary)
        for k, at, keys, before, both in self.contexts(depth, least_count):
            if len(at):
                held = self.known[-k][distinct(keys)[1]] >= 1000 * least_gain
                at, before, both = at[held], before[held], both[held]
                chance[at] = (both + PRIOR * chance[at]) / (before + PRIOR)
        return chance


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of 8 bytes as first bytes of all, second bytes of all and so on, which compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(parts: list[bytes]) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(part, np.uint8).reshape(8, -1).T).view(np.int64).ravel() for part in parts]


def parts_of(block: int, runs: dict[int, Amounts], buckets: int) -> pd.DataFrame:
    """Rows that carry a block's amounts to the buckets that add them up, keys as steps from one to the next."""
    rows = []
    width = (1 << 64) // buckets + 1
    for kind, (keys, amounts) in runs.items():
        edges = np.searchsorted(keys, np.array([b * width for b in range(1, buckets)], np.uint64))
        edges = np.concatenate([[0], edges, [len(keys)]])
        for bucket in np.flatnonzero(np.diff(edges)):
            a, b = edges[bucket], edges[bucket + 1]
            rows.append((block, kind, bucket, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(amounts[a:b])))
    return pd.DataFrame(rows, columns=["block", "kind", "bucket", "keys", "amounts"])


def add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """Sums of one bucket's amounts over all blocks, for each block in the order of its keys."""
    steps = unpacked(parts["keys"])
    codes, keys = pd.factorize(np.concatenate([np.cumsum(part.view(np.uint64)) for part in steps]))
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, codes, np.concatenate(unpacked(parts["amounts"])))
    back = np.split(sums[codes], np.cumsum([len(part) for part in steps])[:-1])
    first = np.arange(len(parts)) == 0  # carries what holds for the whole bucket
    return parts[["block", "kind", "bucket"]].assign(
        sums=list(map(packed, back)), distinct=first * (sums > 0).sum(), total=first * sums.sum())


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text", depth: int = DEPTH,
                least_count: int = LEAST_COUNT, least_gain: float = LEAST_GAIN,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: its log10 probability under a suffix tree learnt from the rows where ``train`` holds.

    Columns: ``key``, ``n_tokens`` (words and one end), ``n_known`` (those
    that training texts have), ``train_tokens``, ``base_score`` (by the
    frequency of single words) and ``score`` (by the tree).

    Words are what stands between white space (ASCII); A-Z count as a-z.  A
    null text, or one without words, is an end alone.  Where ``train`` is
    null, a row teaches nothing.  Other columns are ignored, repeated rows
    teach and come back as often as they came.
    """
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    kind = narrow.schema["key"].dataType.simpleString()
    size = narrow.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(size // block_bytes) + 1
    # Saved, so that a document stays in its block when a task runs again.
    spark = docs.sparkSession
    dealt = BucketedTable(spark, "blocks", "block", count).append(
        narrow.withColumn("block", F.monotonically_increasing_id() % count))
    known_sums = BucketedTable(spark, "sums", "block", count)

    def visit(sums: DataFrame | None, longest: int, schema: str, use: Callable[[pd.DataFrame, Block], pd.DataFrame]) -> DataFrame:
        """``use`` of every block, with the sums that belong to it."""
        def run(rows: pd.DataFrame, known: dict[int, np.ndarray]) -> pd.DataFrame:
            return use(rows, Block(rows["text"], rows["train"].to_numpy(bool), known, longest, least_count))

        if sums is None:
            return dealt.groupBy("block").applyInPandas(lambda rows: run(rows, {}), schema)
        return dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInPandas(lambda rows, own: run(
            rows, {k: np.concatenate(unpacked(part["sums"])) for k, part in own.sort_values("bucket").groupby("kind")}), schema)

    def gathered(parts: DataFrame) -> DataFrame:
        return known_sums.append(parts.groupBy("kind", "bucket").applyInPandas(add_up, _SUMS))

    def send(runs: dict[int, Amounts], rows: pd.DataFrame) -> pd.DataFrame:
        return parts_of(int(rows["block"].iloc[0]), runs, count)

    # Single words and pairs come first; longer runs only where a frequent context comes before the last word.
    sums = gathered(visit(None, 2, _PARTS, lambda rows, block: send(block.own, rows)))
    vocabulary, words = (x or 0 for x in sums.where("kind = 1").agg(F.sum("distinct"), F.sum("total")).first())
    for k in range(3, depth + 2):
        sums = gathered(visit(sums, k, _PARTS, lambda rows, block, k=k: send({k: block.own[k]}, rows)))
    sums = gathered(visit(sums, depth + 1, _PARTS,
                          lambda rows, block: send(block.gains(words, vocabulary, depth, least_count), rows)))

    def score(rows: pd.DataFrame, block: Block) -> pd.DataFrame:
        starts = np.cumsum(block.lengths) - block.lengths
        chance = block.chances(words, vocabulary, depth, least_count, least_gain)
        return pd.DataFrame({
            "key": rows["key"], "n_tokens": block.lengths,
            "n_known": np.add.reduceat((block.amounts[0] > 0).astype(np.int64), starts), "train_tokens": words,
            "base_score": np.add.reduceat(np.log10(block.without_context(words, vocabulary)), starts),
            "score": np.add.reduceat(np.log10(chance), starts)})

    scored = visit(sums, depth + 1, f"key {kind}, n_tokens long, n_known long, train_tokens long, "
                   "base_score double, score double", score)
    return scored.withColumnRenamed("key", key)
