"""Operators that look at each text by itself."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringwatch.llm import encoding, language, personal_data, quality, toxicity
from ringwatch.llm.hashing import blocks

from tests.llm.corpus import SCHEMA, documents, rows, words


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = {k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lined = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lined) - len(set(lined)), len(covered))


def test_measures_and_verdict(spark):
    judged = quality.judge(documents(spark))
    assert judged.where("kept").count() == judged.groupBy("kept").count().where("kept").first()["count"]
    texts = {r[0]: r[1] for r in rows()}
    for r in judged.collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == measures(texts[r["doc_id"]])
        assert r["base_failed"] == (got[0] < 50 or 2 * got[4] > got[0])
        assert not (r["base_failed"] and r["kept"])


def test_cascade_puts_the_rule_that_rejects_first(spark):
    table = spark.range(1000)
    rules = {"never": "id < 0", "often": "id > 10"}
    assert quality.cascade_order(table, rules) == ["often", "never"]
    for order in (["never", "often"], ["often", "never"]):
        assert table.where(quality.passes(rules, order)).count() == 11


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def test_personal_data_equals_plain_patterns():
    rng = random.Random(1)
    automaton = personal_data.anchors()
    parts = ["1", "0", "25", "4111111111111111", ".", ".", "-", " ", "@", "a", "b.c", "+", "(", "é", "1.2.3.4"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        want = []
        for kind, pattern in enumerate(PATTERNS):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                valid = (True, all(int(x) <= 255 for x in match[0].split(".")) if kind == 1 else True,
                         14 <= len(digits) <= 19 and personal_data.luhn(digits), 10 <= len(digits) <= 15)[kind]
                want += [(match.start(), kind, match.end())] * valid
        assert [s for s in personal_data.find(text, automaton) if s[1] < 4] == sorted(want), text


def test_accounts_and_logins(spark):
    text = 'Made up: token = "a1b2c3d4e5" and ftp://ann:pw@host.example/x, IBAN: DE00123456'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]]
           for r in personal_data.find_personal_data(docs).collect()}
    assert got == {1: [("account", "a1b2c3d4e5"), ("url_login", "ftp://ann:pw@host.example"), ("email", "pw@host.example"),
                       ("account", "DE00123456")], 2: [], 3: []}


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.mark.parametrize("name,spacing", [("word_bpe_49k.json", 1), ("word_bpe_49k.json", 5), ("byte_bpe_50k.json", 20)])
def test_ids_equal_those_of_whole_texts(tokenizers, name, spacing):
    rng = random.Random(3)
    parts = ["a", "'s", " ", " ", "\n", "1", "é", "́", "<|endoftext|>", ".", "\x85", *words(1, 20)]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 300))) for _ in range(300)] \
        if name.startswith("word") else [" ".join(words(i, 200)) for i in range(50)]
    tokenizer = encoding.load(os.path.join(tokenizers, name))
    encoder = encoding.ChunkEncoder(tokenizer, spacing)
    got = [ids.tolist() for _, block in blocks(texts) for ids in encoder.encode(block)]
    assert got == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_capitals_that_do_not_compose_with_their_mark(tokenizers):
    tokenizer = encoding.load(os.path.join(tokenizers, "word_bpe_49k.json"))
    texts = ["Some H\u0331 J\u030c, T\u0308. W\u030a Y\u030aa. and More.", "J\u030c"]
    got = [ids.tolist() for ids in encoding.ChunkEncoder(tokenizer).encode([t.encode() for t in texts])]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_encoding_and_decoding_of_a_table(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer, texts = encoding.load(path), {r[0]: r[1] for r in rows()}
    at_once = encoding.encode_texts(documents(spark), path, decode=True).collect()
    in_two = encoding.decode_ids(encoding.encode_texts(documents(spark), path), path).collect()
    assert sorted(at_once) == sorted(in_two) and len(at_once) == len(texts) + 10
    for r in at_once:
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["ids"], r["decoded"]) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_pair_of_words_is_toxic_where_neither_is(spark):
    rng = random.Random(8)
    filler = words(77, 300)
    data = []
    for i in range(3000):
        pair = [("blip", "zorb"), ("blip",), ("zorb",)][i % 3]
        text = rng.sample(filler, 20) + list(pair)
        rng.shuffle(text)
        data.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    machine = toxicity.train(docs.where("doc_id % 4 > 0").select("doc_id", "text"), docs.where("doc_id % 4 > 0"))
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs.where("doc_id % 4 = 0"), machine).collect()}
    assert sum((got[i] >= 0.5) == bool(t) for i, _, t in data if i in got) >= 0.95 * len(got)
    scored = toxicity.score(documents(spark), machine).collect()
    assert len(scored) == len(rows()) + 10 and all(0 <= r["score"] <= 1 for r in scored)


def test_held_out_languages(spark):
    texts = {"xx": "abcde", "yy": "vwxyz", "zz": "éàüöñ"}
    rng = random.Random(5)
    data = [(i, " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(12)), lang)
            for i, (lang, letters) in enumerate(list(texts.items()) * 60)]
    docs = spark.createDataFrame([*data, (998, None, "xx"), (999, "12 .", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, language.train(docs.where("doc_id % 4 > 0"))).collect()}
    assert all(got[i] == lang for i, _, lang in data)
    assert got[998] == got[999] == "und"


def test_empty_tables(spark, tokenizers):
    from ringwatch.llm import decontamination, lines, sharding, similarity, substrings
    docs = spark.createDataFrame([], SCHEMA)
    model = language.train(docs)
    machine = toxicity.train(docs, docs.withColumn("toxic", F.lit(1)))
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    for result in (language.identify(docs, model), toxicity.score(docs, machine), quality.judge(docs),
                   personal_data.find_personal_data(docs), encoding.encode_texts(docs, path),
                   sharding.shard(docs, {"id": F.col("doc_id")}, 4), similarity.link_similar(docs),
                   substrings.remove_repeated_passages(docs), lines.remove_repeated_lines(docs),
                   decontamination.find_items(docs, docs.withColumnRenamed("n", "item_id"))):
        assert result.count() == 0
    some = documents(spark)
    assert {r["lang_pred"] for r in language.identify(some, model).collect()} == {"und"}
    assert toxicity.score(some, machine).count() == some.count()
