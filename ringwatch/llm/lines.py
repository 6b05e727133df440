"""Removes lines that repeat earlier ones, also with small changes.

An exact set-similarity join on the words of lines.  The words of a line are
ordered from the rarest to the most frequent, so similar lines must share one
of their first few words.  Lengths, the places of the shared word and a small
parity sketch tell which lines may be similar to another, and only those are
compared on all words.  Both steps ask whether there is such a line, not for
all of them, so large groups of similar lines don't give a row for each pair.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.storage import discard, saved

#: Share of the words of either line, in %, that similar lines have in common.
PERCENT = 80
#: Counters for the frequency of words; words that fall on one counter count as equally rare.
COUNTERS = 1 << 16
#: The counter of a word: the upper 16 bits of its hash.
COUNTER = "cast(shiftrightunsigned({}, 48) as int)"

#: Words of 64 bits in the table that picks lines for verification.
FILTER_WORDS = 1 << 16

#: Hashes of the distinct words of a line. Numbers are told apart faster than strings, so words are hashed first.
HASHES = "array_remove(array_distinct(transform(split(lower(line), ' '), word -> xxhash64(word))), xxhash64(''))"
HAS_WORD = "line rlike '[^ \\\\t-\\\\r]'"


def as_array(entries: DataFrame, size: int) -> DataFrame:
    """One row with ``values``, an array of ``size`` numbers, from rows of ``at`` and ``value``; others are 0."""
    places = entries.sparkSession.range(size).withColumnRenamed("id", "at")
    dense = places.join(entries, "at", "left").select(F.struct("at", F.coalesce("value", F.lit(0)).alias("value")).alias("e"))
    return dense.agg(F.expr("transform(array_sort(collect_list(e)), e -> e.value)").alias("values"))


def lines_with_words(docs: DataFrame) -> DataFrame:
    """``doc``, ``line_no`` and ``line`` of all lines with a word; a space stands for any other white space in them."""
    # Few texts have other white space, and looking for it costs less than replacing it.
    other = reduce(or_, [F.contains(F.col("text"), F.lit(white)) for white in "\t\v\f\r"])
    text = F.when(other, F.regexp_replace("text", r"[\t\x0B\f\r]", " ")).otherwise(F.col("text"))
    return docs.select("doc", F.posexplode(F.split(text, "\n")).alias("line_no", "line")).where("trim(line) <> ''")


def rarity(lines: DataFrame) -> list[int]:
    """For the words of each counter, a small number that grows with the times they occur."""
    counted = lines.select(F.explode(F.split(F.lower("line"), " ")).alias("word")) \
        .groupBy(F.expr(COUNTER.format("xxhash64(word)")).alias("at")).count()
    ranks = [0] * COUNTERS
    for at, rank in counted.select("at", F.expr("cast(32 * log2(count + 1) as int)")).collect():
        ranks[at] = rank
    return ranks


def by_rarity(lines: DataFrame, ranks: list[int], percent: int) -> DataFrame:
    """For each line the number of distinct words, ``n``, a sketch, and hashes of its rarest words, rarest first.

    A hash has the rank of its word in the upper bits, so numeric order is
    the order of rarity.  Each word flips one bit of the 128 bits ``s0`` and
    ``s1``.  Similar lines have one of the words in ``rare`` in common; it is
    empty where one more word makes a line too different.  ``same`` is equal
    for equal sets of words.
    """
    bits = "aggregate({}, 0L, (bits, h) -> bits ^ shiftleft(1L, cast(h & 63 as int)))"
    # What turns the upper 12 bits of a hash on each counter into the rank, so that one step per word does it; signed, as 64 bits are.
    turns = [((rank ^ at >> 4 ^ 2048) - 2048) << 52 for at, rank in enumerate(ranks)]
    # The table is a constant; as a column it would be copied for every line.
    table = "cast(split('" + ",".join(map(str, turns)) + "', ',') as array<long>)"
    # Never null, so that Spark sorts plain numbers.
    ranked = f"h ^ coalesce({table}[{COUNTER.format('h')}], 0L)"
    first = f"if(100 * size(words) < {percent} * (size(words) + 1), 0, cast(size(words) * {100 - percent} div 100 + 1 as int))"
    return lines.select("doc", "line_no", F.expr(f"sort_array(transform({HASHES}, h -> {ranked}))").alias("words")).select(
        "doc", "line_no", F.xxhash64("words").alias("same"), F.size("words").alias("n"),
        F.expr(bits.format("words")).alias("s0"), F.expr(bits.format("filter(words, h -> (h & 64) = 0)")).alias("s1"),
        F.expr(f"slice(words, 1, {first})").alias("rare")).withColumn("s0", F.expr("s0 ^ s1"))


def may_match(percent: int) -> Column:
    """Whether the lengths, the places of the shared word and the sketches allow lines ``a`` and ``b`` to be similar."""
    most = f"(a.n + b.n) * {100 - percent}"  # words in just one of them, times 100 + percent
    return F.expr(
        f"(a.place + b.place) * {100 + percent} <= {most} and 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n) and "
        f"(bit_count(a.s0 ^ b.s0) + bit_count(a.s1 ^ b.s1)) * {100 + percent} <= {most}")


def with_words(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """``entries`` with ``words``, hashes of all words of their line.

    A table of bits, of fixed size, picks the lines where they lie, so few
    others are shuffled.
    """
    slot = f"pmod(xxhash64(doc, line_no), {64 * FILTER_WORDS})"
    asked = entries.select("doc", "line_no").distinct()
    table = saved(as_array(asked.groupBy(F.expr(f"shiftright({slot}, 6)").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({slot} & 63 as int))")).alias("value")), FILTER_WORDS), "asked")
    word = F.get(table.scalar(), F.expr(f"cast(shiftright({slot}, 6) as int)"))
    picked = lines.where(F.call_function("getbit", word, F.expr(f"cast({slot} & 63 as int)")) == 1)
    found = saved(entries.join(picked.select("doc", "line_no", F.expr(HASHES).alias("words")).distinct(),
                               ["doc", "line_no"]), "words")
    discard(table)
    return found


def lines_that_stay(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Places (``doc``, ``line_no``) of the lines that stay, among those with a word; ``docs`` has ``doc`` and ``text``."""
    lines, place = lines_with_words(docs), ["doc", "line_no"]
    first = F.min(F.struct(*place, "n", "s0", "s1", "rare")).alias("first")
    described = saved(by_rarity(lines, rarity(lines), percent).groupBy("same").agg(first).select("first.*"), "ranked")

    entries = described.select(*place, "n", "s0", "s1", F.posexplode("rare").alias("place", "word"))
    alike = F.expr("a.word = b.word") & may_match(percent)
    close = saved(entries.alias("a").join(
        entries.alias("b"), alike & F.expr("(a.doc <> b.doc or a.line_no <> b.line_no)"), "left_semi"), "close")
    whole = with_words(close, lines)
    common = "size(array_intersect(a.words, b.words))"
    # Written as it is: with a step like distinct() behind it, Spark would shuffle the two equal sides one by one.
    gone = saved(whole.alias("a").join(whole.alias("b"), alike & F.expr(
        "(b.doc < a.doc or b.doc = a.doc and b.line_no < a.line_no) and "
        f"100 * {common} >= {percent} * (size(a.words) + size(b.words) - {common})"), "left_semi").select(place), "gone")
    discard(close, whole)
    stay = saved(described.select(place).join(gone, place, "left_anti"), "kept")
    discard(described, gone)
    return stay


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and ``n_lines_removed``.

    Lines are ordered by ``key`` and their place in the text.  A line goes if
    an earlier one has ``percent`` % of the words of both in common or more,
    case aside.  Every line that goes is similar to an earlier one, and no two
    lines that stay are similar.  Lines without a word stay.  A null text
    stays null.  Rows that share a ``key`` and a text are one document
    and keep the same lines; other columns are passed on.
    """
    narrow = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    kept = lines_that_stay(narrow, percent).groupBy("doc").agg(F.collect_set("line_no").alias("_kept"))
    marked = docs.drop("n_lines_removed").join(kept.withColumnRenamed("doc", key), key, "left") \
        .withColumn("_lines", F.split(text, "\n"))
    # Places of the lines that stay: those without a word, and all those of a row without a key.
    blank = f"filter(transform(_lines, (line, i) -> if(`{key}` is null or not ({HAS_WORD}), i, -1)), i -> i >= 0)"
    stay = F.expr(f"sort_array(array_union({blank}, coalesce(_kept, array())))")
    return marked.withColumn("_stay", stay).withColumn(
        text, F.expr("array_join(transform(_stay, i -> _lines[i]), '\n')")).withColumn(
        "n_lines_removed", F.coalesce(F.size("_lines") - F.size("_stay"), F.lit(0)).cast("long")) \
        .select(*[c for c in docs.columns if c != "n_lines_removed"], "n_lines_removed")
