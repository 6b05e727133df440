"""Toxicity scores from a factorization machine over hashed words.

The machine scores a text by a weight for each of its words plus the inner
product of the factors of each pair of its words.  So a pair that is toxic
together, such as an insult and the group it is aimed at, counts even where
neither word does alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.hashing import WordHasher, blocks

#: Labelled texts of each class that a model learns from at most.
TEXTS_PER_CLASS = 4000
#: Hashed words that a model keeps, the most telling ones.
TERMS = 512
FACTORS = 8


@dataclass
class Machine:
    terms: np.ndarray      # sorted word hashes
    bias: float
    weights: np.ndarray    # one per term
    factors: np.ndarray    # one row per term

    def margin(self, present: np.ndarray) -> np.ndarray:
        """Log-odds of texts, given as rows of 0 and 1 for each term."""
        paired = ((present @ self.factors) ** 2 - present @ self.factors ** 2).sum(axis=1) / 2
        return self.bias + present @ self.weights + paired


def fit(present: np.ndarray, toxic: np.ndarray, terms: np.ndarray, factors: int = FACTORS,
        steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> Machine:
    """Fit the machine by Adam on the mean log loss, both classes weighing the same."""
    x, y = present.astype(np.float32), toxic.astype(np.float32)
    share = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
    rng = np.random.default_rng(7)
    values = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32),
              rng.normal(0, 0.01, (x.shape[1], factors)).astype(np.float32)]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        machine = Machine(terms, float(values[0][0]), values[1], values[2])
        miss = share * (1 / (1 + np.exp(-np.clip(machine.margin(x), -30, 30))) - y)
        seen = x.T @ miss
        slopes = [np.array([miss.sum()]), seen + decay * values[1],
                  x.T @ (miss[:, None] * (x @ values[2])) - seen[:, None] * values[2] + decay * values[2]]
        for v, g, a, b in zip(values, slopes, first, second):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            v -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return Machine(terms, float(values[0][0]), values[1], values[2])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          per_class: int = TEXTS_PER_CLASS, terms: int = TERMS) -> Machine:
    """Learn from the texts of ``docs`` whose ``label`` in ``labels`` is 0 or 1.

    Of each class, about ``per_class`` labels are used, picked by a hash of
    ``key`` before the join, so few texts move.  Tasks hash their words; the
    driver gets the distinct hashes of these texts, keeps the ``terms`` that
    tell the classes apart best and fits the machine.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, per_class / sizes.get(1, 1))) \
        .otherwise(min(1.0, per_class / sizes.get(0, 1)))
    picked = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30))
    # About 2 * per_class rows of two numbers each, whatever the number of labels.
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(letters_only=True)
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                hashes, counts = hasher(texts)
                yield pd.DataFrame({
                    "label": batch["label"].iloc[first:first + len(texts)],
                    "words": [np.unique(h).view(np.int64) for h in np.split(hashes, np.cumsum(counts)[:-1])]})

    sample = texts.select("label", "text").mapInPandas(hashed, "label int, words array<long>").toPandas()
    toxic = sample["label"].to_numpy(dtype=np.int64)
    if not len(toxic) or toxic.min() == toxic.max():
        return Machine(np.zeros(0, np.int64), 2.0 * toxic.mean() - 1 if len(toxic) else -1.0,
                       np.zeros(0, np.float32), np.zeros((0, FACTORS), np.float32))
    lengths = sample["words"].map(len).to_numpy()
    words, at = np.unique(np.concatenate(sample["words"].to_list()), return_inverse=True)
    row = np.repeat(np.arange(len(toxic)), lengths)
    bad = np.bincount(at, weights=toxic[row], minlength=len(words))
    good = np.bincount(at, minlength=len(words)) - bad
    n_bad, n_good = toxic.sum(), len(toxic) - toxic.sum()
    # Chi-squared of the word against the class, texts of both classes weighing the same.
    p, q = bad / n_bad, good / n_good
    telling = (p - q) ** 2 / np.maximum((p + q) * (2 - p - q), 1e-9)
    telling[bad + good < 5] = 0
    chosen = np.sort(np.argsort(-telling, kind="stable")[:terms])
    column = np.full(len(words), -1)
    column[chosen] = np.arange(len(chosen))
    present = np.zeros((len(toxic), len(chosen)), np.float32)
    hit = column[at] >= 0
    present[row[hit], column[at[hit]]] = 1
    return fit(present, toxic, words[chosen])


def score(docs: DataFrame, machine: Machine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``score``, the probability that the text is toxic.

    Whole texts are read.  A null or empty text holds no word, so it gets the
    score of the bias alone.  Other columns of ``docs`` are ignored, repeated
    rows come back as often as they came.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(machine))

    def probabilities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, hasher = Machine(**shared.value), WordHasher(letters_only=True)
        known = np.zeros(1 << 16, bool)  # most words are told apart from the terms by 16 bits
        known[model.terms.view(np.uint64) >> np.uint64(48)] = True
        for batch in batches:
            margins = []
            for _, texts in blocks(batch["text"]):
                hashes, counts = hasher(texts)
                row = np.repeat(np.arange(len(texts)), counts)
                near = np.flatnonzero(known[hashes >> np.uint64(48)])
                found, row = hashes[near].view(np.int64), row[near]
                present = np.zeros((len(texts), len(model.terms)), np.float32)
                if len(found):
                    at = np.minimum(np.searchsorted(model.terms, found), len(model.terms) - 1)
                    same = model.terms[at] == found
                    present[row[same], at[same]] = 1
                margins.append(model.margin(present))
            margin = np.clip(np.concatenate(margins), -30, 30) if margins else np.zeros(0)
            yield pd.DataFrame({key: batch[key], "score": (1 / (1 + np.exp(-margin))).astype(float)})

    narrow = docs.select(F.col(key), F.col(text).alias("text"))
    kind = narrow.schema[key].dataType.simpleString()
    return narrow.mapInPandas(probabilities, f"`{key}` {kind}, score double")
