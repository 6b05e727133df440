"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ringwatch.llm import decontamination, lines, sharding, similarity, storage, substrings
from ringwatch.llm.components import components
from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMA, documents, edited, rows, words


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(5, i) for i in range(6, 50)] + [(70, 70), (80, 79)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 100 for i in range(100, 131)} | {i: 5 for i in range(5, 50)} | {79: 79, 80: 79}
    assert {k: v for k, v in got.items()} == {k: v for k, v in want.items() if k in got}
    assert set(want) - set(got) <= {5, 79, 100}


def shingles(text: str | None, length: int) -> frozenset:
    found = (text or "").translate({i: i + 32 for i in range(65, 91)})
    parts = [w for w in found.replace("\n", " ").replace("\t", " ").split(" ") if w]
    runs = [tuple(parts[i:i + length]) for i in range(len(parts) - length + 1)]
    return frozenset(runs or ([tuple(parts)] if parts else []))


@pytest.mark.parametrize("percent,length", [(85, 4), (60, 2)])
def test_similarity_join_finds_every_link(spark, percent, length):
    near = " ".join(words(9, 120))
    data = rows() + [(1000 + i, edited(near, i, 0.03), *[None] * 7) for i in range(40)]
    sets = {r[0]: shingles(r[1], length) for r in data}
    group = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    docs = spark.createDataFrame(data + data[5:15], SCHEMA)
    got = similarity.link_similar(docs, percent, length).collect()
    assert len(got) == len(data) + 10
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        d: (len(s), group[d]) for d, s in sets.items()}


def test_repeated_passages_go_byte_by_byte(spark):
    got = {r["doc_id"]: r for r in substrings.remove_repeated_passages(documents(spark, repeat=False)).collect()}
    seen = set()
    for doc, text, *_ in rows():
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        assert bytes(got[doc]["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone), doc
        assert sum(r["end"] - r["start"] for r in got[doc]["removed"]) == len(gone)


def test_equal_windows_of_random_texts():
    rng = random.Random(2)
    for _ in range(100):
        texts = [bytes(rng.choice(b"abc\0") for _ in range(rng.randint(0, 60))) for _ in range(rng.randint(1, 8))]
        text, offset, group = substrings.equal_windows(texts * 2, 5)
        found: dict[int, set] = {}
        for t, o, g in zip(text, offset, group):
            found.setdefault(g, set()).add((texts * 2)[t][o:o + 5])
        assert len(text) == 2 * sum(max(len(t) - 4, 0) for t in texts)
        assert all(len(v) == 1 for v in found.values())
        assert len(found) == len({t[i:i + 5] for t in texts for i in range(len(t) - 4)})


def test_groups_dealt_apart_still_find_their_windows(spark, monkeypatch):
    whole = substrings.remove_repeated_passages(documents(spark, repeat=False)).select("doc_id", "kept").collect()
    monkeypatch.setattr(substrings, "GROUP", 1)
    split = substrings.remove_repeated_passages(documents(spark, repeat=False)).select("doc_id", "kept").collect()
    assert sorted(whole) == sorted(split)


def test_lines_that_stay_are_unlike_and_those_that_go_are_not(spark):
    got = {r["doc_id"]: r for r in lines.remove_repeated_lines(documents(spark)).collect()}
    stay, gone = [], []
    for doc, text, *_ in rows():
        assert (got[doc]["text"] is None) == (text is None)
        left = (got[doc]["text"] or "").split("\n")
        for line in (text or "").split("\n"):
            found = [w for w in line.lower().split(" ") if w]
            kept = bool(left) and left[0] == line
            left = left[1:] if kept else left
            assert kept or found
            if found:
                (stay if kept else gone).append(frozenset(found))
        assert not [x for x in left if x]
    alike = lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    assert gone and not any(alike(a, b) for a, b in combinations(stay, 2))
    assert all(any(alike(a, b) for b in stay + gone if b is not a) for a in gone)


def test_lines_of_few_words_go_too(spark):
    texts = ["All rights reserved.\n\nred green blue grey pink", "all  rights reserved.\n\nred green blue grey\nHome",
             "home home home home home home\nred green blue\nreserved. rights all\nHome page"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in lines.remove_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("\nHome", 2), 2: ("red green blue\nHome page", 2)}


@pytest.mark.parametrize("white", ["\t", "\v", "\f", "\r", " \t "])
def test_any_white_space_parts_the_words_of_a_line(spark, white):
    texts = ["red green blue grey pink", white.join(["Red", "green", "blue", "grey", "pink"]) + f"\n{white}\nHome"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in lines.remove_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: (f"{white}\nHome", 1)}


def test_work_on_similar_lines_grows_with_their_number_not_its_square(spark, monkeypatch):
    shared = [f"word{i}" for i in range(30)]
    # The earliest line with any of the shared words is unlike all lines of the group, and its other words are frequent.
    unlike = [" ".join(shared[6 * k:6 * k + 6] + [f"other{k}x{i}" for i in range(24)] * 100) for k in range(5)]
    group = [" ".join([*shared, f"own{i}"]) for i in range(60)]
    tables = []
    monkeypatch.setattr(lines, "saved", lambda df, name: tables.append(storage.saved(df, name)) or tables[-1])
    monkeypatch.setattr(lines, "discard", lambda *used: None)
    docs = spark.createDataFrame([(1, "\n".join(unlike + group))], "doc_id long, text string")
    got = lines.remove_repeated_lines(docs).first()
    assert (got["text"].split("\n"), got["n_lines_removed"]) == ([*unlike, group[0]], 59)
    assert max(table.count() for table in tables) <= 10 * len(unlike + group)


def test_line_goes_if_its_only_match_went(spark):
    base, common = [f"base{i}" for i in range(12)], ["often", "seen"]
    chain = [base, ["often", *base[1:]], [*common, *base[2:]]]
    others = [[*common, *(f"other{i}x{k}" for k in range(10))] for i in range(8)]
    text = "\n".join(" ".join(line) for line in chain + others)
    got = lines.remove_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got["text"].split("\n"), got["n_lines_removed"]) == ([" ".join(line) for line in [base, *others]], 2)


def edits(item: str, text: str) -> int:
    """Fewest edits between the item and any passage of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_items_are_found_within_their_edits(spark):
    rng = random.Random(4)
    items = [" ".join(words(300 + i, 12)) for i in range(5)]
    texts = []
    for i in range(40):
        letters = list(items[i % 5])
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(letters))
            letters[at] = rng.choice(["", "x", letters[at] + "y"])
        texts.append(" ".join(words(400 + i, 9)) + " \n " + "".join(letters).upper() + "  " + " ".join(words(500 + i, 9)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, edits string")
    asked = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "tiny")], "item_id int, text string")
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            found = edits(item, " ".join(text.lower().split()))
            if found <= int(len(item) * decontamination.EDIT_RATE):
                want[d, i] = found
    for size in (1 << 20, 100):  # all items at a time, and in several passes
        got = decontamination.find_items(docs, asked, block_bytes=size).collect()
        assert {(r["doc_id"], r["item_id"]): r["edits"] for r in got} == want


def test_shards_are_even_and_numbered_without_gaps(spark):
    data = [(i, "x" * (1 + i * 37 % 501), "ab"[i % 2], "s", None, *[None] * 4) for i in range(3000)] + rows()[:8]
    docs = spark.createDataFrame(data, SCHEMA)
    got = sharding.shard(docs, {"lang": F.crc32("lang"), "id": F.col("doc_id")}, shards=6).collect()
    assert len(got) == len(data)
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(6)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)
    for s in range(6):
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))
    by_target = sharding.shard(docs, {"id": F.col("doc_id")}, target_bytes=sum(sizes) // 3 + 1)
    assert by_target.agg(F.countDistinct("shard")).first()[0] == 3
