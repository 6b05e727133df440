"""Language identification: naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts of one language that a model learns from at most.
TEXTS_PER_LANGUAGE = 2000
BUCKETS = 1 << 15
UNKNOWN = "und"


def trigrams(text: str) -> np.ndarray:
    """Bucket of every window of three characters; digits, signs and case don't count."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 170)), np.uint32(32), codes)
    mixed = (codes[:-2] * np.uint32(2654435761)) ^ (codes[1:-1] * np.uint32(2246822519)) \
        ^ (codes[2:] * np.uint32(3266489917))
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(17)


def has_letter(text: str | None) -> bool:
    return isinstance(text, str) and any(map(str.isalpha, text))


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
          per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each bucket in each of them.

    Of each language, about ``per_language`` texts are counted, picked by a
    hash of ``key``.  Rows without a label or a letter teach nothing.  Counts
    are summed by Spark; the driver gets one small array per language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"),
                           F.col(label).alias("label")).where("label is not null")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return [], np.zeros((BUCKETS, 0), np.float32)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    picked = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share[F.col("label")] * (1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch["label"], batch["text"]):
                if has_letter(value):
                    totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                    totals[name] += np.bincount(trigrams(value), minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"label": name, "bucket": used, "n": total[used]})

    counts = (picked.select("label", "text").mapInPandas(count, "label string, bucket int, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["label"].unique())
    table = np.full((BUCKETS, len(languages)), 0.1)
    table[counts["bucket"], np.searchsorted(languages, counts["label"])] += counts["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``lang_pred`` and ``score``, the share of belief in it.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    any text if the model knows no language.  Whole texts are read; the
    model, a few hundred kB per language, is broadcast.  Other columns of
    ``docs`` are ignored, repeated rows come back as often as they came.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages, table = shared.value
        for batch in batches:
            names, beliefs = [], []
            for value in batch["text"]:
                if not languages or not has_letter(value):
                    names.append(UNKNOWN)
                    beliefs.append(0.0)
                    continue
                grams = np.bincount(trigrams(value), minlength=BUCKETS) if len(value) > BUCKETS else None
                fit = grams @ table if grams is not None else table[trigrams(value)].sum(axis=0, dtype=np.float64)
                best = int(np.argmax(fit))
                names.append(languages[best])
                beliefs.append(float(1 / np.exp(np.maximum(fit - fit[best], -700)).sum()))
            yield pd.DataFrame({key: batch[key], "lang_pred": names, "score": beliefs})

    narrow = docs.select(F.col(key), F.col(text).alias("text"))
    kind = narrow.schema[key].dataType.simpleString()
    return narrow.mapInPandas(score, f"`{key}` {kind}, lang_pred string, score double")

