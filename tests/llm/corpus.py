"""Small documents, all made up for the tests, with the odd rows that tables can hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, n string, shard string, kept string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(count)]


def edited(text: str, seed: int, share: float) -> str:
    """The text with some words replaced."""
    rng = random.Random(seed)
    return " ".join("new" + w if rng.random() < share else w for w in text.split(" "))


def rows() -> list[tuple]:
    base = [" ".join(words(i, 60 + 10 * i)) for i in range(12)]
    lined = ["\n".join(" ".join(words(100 + i * 7 + k, 12)) for k in range(5)) for i in range(6)]
    shared = "\n".join(lined[0].split("\n")[:2])
    texts = [None, "", " ", "\n\n", "one", "two words", "ÀÉ ß İstanbul   x", "Th " * 400, *base,
             base[0], base[0].upper(), edited(base[1], 1, 0.005), edited(base[1], 2, 0.02), edited(base[2], 3, 0.02),
             *lined, *[f"{t}\n{shared}" for t in lined], edited(lined[1], 4, 0.05),
             " ".join(words(55, 30_000))]
    return [(i, t, None if t is None else "ab"[i % 2], None if i % 5 == 0 else "src", None, "x", "y", "z", None)
            for i, t in enumerate(texts)]


def documents(spark, repeat: bool = True):
    """All rows, some of them twice, with columns whose names operators use themselves."""
    data = rows()
    return spark.createDataFrame(data + data[5:15] * repeat, SCHEMA).repartition(3)
