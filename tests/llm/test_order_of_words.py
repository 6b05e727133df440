"""Operators that look at the order of words or of turns; all rows are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringwatch.llm import periodic, suffix_tree, turns

from tests.llm.corpus import documents, rows, words


def plain_runs(w: list, least: int) -> list[tuple[int, int, int]]:
    """Runs by the definition, longest periods last."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(w) // 2 + 1):
        for i in range(len(w) - q):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if (i == 0 or w[i - 1] != w[i + q - 1]) and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
    return sorted(((i, length, q) for (i, length), q in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(0, 9),
       st.sampled_from([2, 5, 12]))
def test_runs_are_those_of_the_definition(head, period, times, least):
    text = head + period * times + head[:5]
    assert periodic.find_runs(np.array(text, np.int64), least) == plain_runs(text, least)


def test_runs_of_odd_texts(spark):
    got = {r["doc_id"]: r for r in periodic.collapse_runs(documents(spark, repeat=False)).collect()}
    for key, text, *_ in rows():
        assert got[key]["collapsed"] == ("Th" if text and text.startswith("Th ") else " ".join(re.findall(r"[^ \t-\r]+", text or "")))
    assert [tuple(r) for r in got[7]["runs"]] == [(0, 400, 1)]
    assert periodic.collapse_runs(documents(spark)).count() == documents(spark).count()
    assert periodic.collapse_runs(documents(spark).where("false")).collect() == []


def test_single_words_count_as_they_should_and_blocks_do_not_matter(spark):
    docs, train = documents(spark), F.col("doc_id") % 3 != 0
    whole = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, train).collect()}
    parts = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, train, block_bytes=20_000).collect()}
    texts = [(r["doc_id"], [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w)
                            for w in re.findall(r"[^ \t-\r]+", r["text"] or "")] + [None]) for r in docs.collect()]
    counts = Counter(w for key, text in texts if key % 3 for w in text)
    total = sum(counts.values())
    for key, text in texts:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in text)
        row = whole[key]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(counts[w] > 0 for w in text), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(parts[key]["score"])


def test_contexts_foretell_words(spark):
    """In these texts each word settles the next one, which single words can't tell."""
    cycle = words(1, 50)
    texts = [(i, " ".join(cycle[(i * 7 + k) % 50] for k in range(60))) for i in range(60)]
    scored = suffix_tree.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") < 50)
    held_out = scored.where("doc_id >= 50").agg(F.sum("base_score"), F.sum("score")).first()
    assert held_out[1] > 0.3 * held_out[0]


def test_probabilities_of_next_words_sum_to_one():
    """After any context, the known words, an end and one new word share the whole probability."""
    known = ["a b a b c", "b a c a b", "a b c"] * 4
    for context in ("", "b", "a b", "c a", "new"):
        texts = known + [f"{context} {word}" for word in ("a", "b", "c", "new", "")]
        block = suffix_tree.Block(texts, np.arange(len(texts)) < len(known), {}, 3, 2)
        counts = block.own[1][1]
        block.known = {kind: gains for kind, (_, gains) in block.gains(counts.sum(), (counts > 0).sum(), 2, 2).items()}
        chances = block.chances(counts.sum(), (counts > 0).sum(), 2, 2, 0.0)
        starts = np.cumsum(block.lengths) - block.lengths
        assert chances[starts[len(known):] + len(context.split())].sum() == pytest.approx(1)


def test_repair_of_odd_conversations(spark):
    talk = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello."),
            (2, 1, "user", "Hi!"), (2, 2, "user", "Hi!"), (2, 4, "assistant", "I was cut"),
            (3, None, None, None), (3, None, "", "x."), (None, 1, "assistant", "Yes?"), (None, 1, "assistant", "Yes?")]
    df = spark.createDataFrame(talk, "conv_id long, turn long, role string, text string").withColumn("key", F.lit("x"))
    got = {r["conv_id"]: tuple(r)[1:] for r in turns.summarize_repairs(df, turns.repair_turns(df)).collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hi!\nassistant:Hello."),
                   2: (1, 0, 1, 1, 1, 4, "KDK", "user:Hi!\nassistant:I was cut"),
                   3: (0, 1, 0, 0, 1, 6, "DD", ""),
                   None: (0, 0, 1, 0, 1, 5, "IKD", "user:\nassistant:Yes?")}
    assert turns.repair_turns(df.where("false")).collect() == []


def test_long_conversations_are_repaired_piece_by_piece(spark):
    """A turn is missing in each ten; all pieces together give what one table over all turns gives."""
    roles = [("user", "assistant")[i % 2] for i in range(400) if i % 10 != 3]
    df = spark.createDataFrame([(1, i, role, f"Turn {i}.") for i, role in enumerate(roles)],
                               "conv_id long, turn long, role string, text string")
    repaired = turns.repair_turns(df)
    assert repaired.count() > 4
    row = turns.summarize_repairs(df, repaired).first()
    assert (row["cost"], row["audit"]) == turns.nearest([(role[0], None) for role in roles], "", "ua", 2)
    assert re.fullmatch(r"(user:.*\nassistant:.*\n?)+", row["text"])
