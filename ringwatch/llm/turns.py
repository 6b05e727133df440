"""Repair of conversations whose turns don't alternate as they should.

A sound conversation is empty, or has a system turn or none and then pairs of
a user and an assistant turn.  Its turns are aligned with such a string of
roles by dynamic programming, once for each length that could still beat the
best alignment found; that cost also narrows the band of the table to fill.

Long conversations are cut into pieces of consecutive turns.  A piece is
aligned from each place in the grammar where it can start to each where it can
end, and the cheapest chain of pieces is the cheapest alignment of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringwatch.llm.storage import saved

#: Costs of edits, by the letter that stands for them in an audit; keeping a turn is free.
DELETE, INSERT, REROLE = 3, 2, 2
#: Cost of a truncated turn that stays.
TRUNCATED = 1
#: Turns in a piece at most.
PIECE = 64

#: Places in the grammar: nothing yet, after a system turn, after a user turn, after a full pair.
START, SYSTEM, USER, PAIR = range(4)
NAMES = {"u": "user", "a": "assistant"}

Turn = tuple[str, str | None]  # initial of the role, fault
Alignment = tuple[int, str]  # cost, audit

PIECES = ("part int, piece long, before array<struct<role: string, text: string, fault: string>>, initials string, "
          "ways array<struct<source: int, target: int, cost: long, audit: string>>")


def align(turns: list[Turn], roles: str, limit: float) -> Alignment | None:
    """The cheapest edits that give ``roles``, unless they cost more than ``limit``.

    Of equally cheap ones, those whose letters come first: D(elete),
    I(nsert), K(eep), R(erole).
    """
    n, m = len(turns), len(roles)
    doomed = [fault in ("blank", "duplicate") for _, fault in turns]
    left = n - sum(doomed)
    surplus = left - m
    slack = limit - DELETE * (n - left) - (DELETE * surplus if surplus > 0 else -INSERT * surplus)
    if slack < 0:
        return None
    # A path that leaves the diagonals between its ends must come back: one more deletion and insertion each.
    spare = n + m if slack == float("inf") else int(slack) // (DELETE + INSERT)
    never = float("inf")
    table: list[dict[int, float]] = [{} for _ in range(n + 2)]
    behind = left

    def stay(i: int, j: int) -> float:
        """Cost of using turn ``i`` as role ``j``."""
        initial, fault = turns[i]
        if doomed[i] or (initial != roles[j] and roles[j] == "s"):
            return never
        return (initial != roles[j]) * REROLE + (fault == "truncated") * TRUNCATED

    for i in range(n, -1, -1):
        if i < n:
            behind -= not doomed[i]
        row, below = table[i], table[i + 1]
        for j in range(min(m, behind - min(0, surplus) + spare), max(0, behind - max(0, surplus) - spare) - 1, -1):
            best = 0 if i == n and j == m else never
            if i < n:
                best = DELETE + below.get(j, never)
            if j < m:
                if roles[j] != "s":
                    best = min(best, INSERT + row.get(j + 1, never))
                if i < n:
                    best = min(best, stay(i, j) + below.get(j + 1, never))
            row[j] = best
    cost = table[0].get(0, never)
    if cost > limit or cost == never:
        return None
    i = j = 0
    audit = []
    while i < n or j < m:
        here = table[i][j]
        if i < n and here == DELETE + table[i + 1].get(j, never):
            audit.append("D")
            i += 1
        elif j < m and roles[j] != "s" and here == INSERT + table[i].get(j + 1, never):
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i][0] == roles[j] else "R")
            i, j = i + 1, j + 1
    return int(cost), "".join(audit)


def nearest(turns: list[Turn], opening: str, pair: str, least: int) -> Alignment:
    """The best alignment with ``opening`` and then ``pair`` over and over, ``least`` roles long or 2, 4, ... more."""
    left = sum(fault not in ("blank", "duplicate") for _, fault in turns)
    deleted = DELETE * (len(turns) - left)
    # The lengths nearest to the number of turns come first, so that the others are soon too dear.
    lengths = sorted((deleted + (DELETE * (left - m) if m < left else INSERT * (m - left)), m)
                     for m in range(least, 2 * len(turns) + 4, 2))
    best: tuple[float, str] = (float("inf"), "")
    for bound, m in lengths:
        if bound > best[0]:
            break
        # Without an opening, giving every turn that stays a new role is always possible.
        limit = best[0] if opening else min(best[0], bound + (REROLE + TRUNCATED) * min(left, m))
        best = min(best, align(turns, (opening + pair * (m // 2 + 1))[:m], limit) or best)
    return best


def ways(turns: list[Turn]) -> list[tuple[int, int, int, str]]:
    """The best alignment of a piece from each place in the grammar to each that it can reach.

    Each is a source, a target, a cost and an audit.
    """
    none = (DELETE * len(turns), "D" * len(turns))
    user, pair = nearest(turns, "", "ua", 1), nearest(turns, "", "ua", 2)
    found = {(START, START): none, (START, USER): user, (START, PAIR): pair,
             (SYSTEM, SYSTEM): none, (SYSTEM, USER): user, (SYSTEM, PAIR): pair,
             (USER, USER): min(none, nearest(turns, "", "au", 2)), (USER, PAIR): nearest(turns, "", "au", 1),
             (PAIR, USER): user, (PAIR, PAIR): min(none, pair)}
    if any(initial == "s" for initial, _ in turns):
        found[START, SYSTEM] = align(turns, "s", float("inf")) or (float("inf"), "")
        found[START, USER] = min(user, nearest(turns, "s", "ua", 2))
        found[START, PAIR] = min(pair, nearest(turns, "s", "ua", 3))
    return [(*places, *way) for places, way in found.items() if way[0] < float("inf")]


def chain(pieces: list[list[tuple[int, int, int, str]]]) -> list[tuple[int, int, int, str]]:
    """The ways through several pieces in a row.

    Neighbours are joined two by two, so an audit is copied once for each
    doubling.  Equally dear audits never begin with one another, so the first
    of the joined ones comes from the first of each part.
    """
    while len(pieces) > 1:
        joined = []
        for a, b in zip(pieces[::2], pieces[1::2]):
            best: dict[tuple[int, int], Alignment] = {}
            for source, middle, cost, audit in a:
                for start, target, more, rest in b:
                    if start == middle:
                        way = (cost + more, audit + rest)
                        best[source, target] = min(best.get((source, target), way), way)
            joined.append([(*places, *way) for places, way in best.items()])
        pieces = joined + pieces[len(joined) * 2:]
    return pieces[0]


def cheapest(found: list[tuple[int, int, int, str]]) -> Alignment:
    """The best way from nothing to a sound conversation."""
    return min((cost, audit) for source, target, cost, audit in found if source == START and target in (START, PAIR))


def split_audit(audit: str, sizes: list[int]) -> list[str]:
    """The part of an audit for each of several pieces; insertions go with the turns before them."""
    parts, at = [], 0
    for size in sizes:
        start = at
        while at < len(audit) and (size or audit[at] == "I"):
            size -= audit[at] != "I"
            at += 1
        parts.append(audit[start:at])
    return parts


def edited(turns: list[tuple[str, str]], audit: str, place: int) -> tuple[list[tuple[str, str]], int]:
    """Role and text of the turns that an audit makes of a piece, and the place in the grammar after them."""
    out, rest = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = NAMES["a" if place == USER else "u"]
        place = SYSTEM if place == START and role[:1] == "s" else PAIR if place == USER else USER
        out.append((role, text))
    return out, place


def find_faults(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """All turns as ``key, turn, role, text, fault``; the first fault of each counts.

    ``blank``: no character but white space.  ``duplicate``: role and text
    occur earlier in the conversation.  ``truncated``: the last such character
    is no point, exclamation or question mark.  Null roles and texts count as
    one space.  Turns are in order of ``turn``, nulls first, then role and text.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text"))
    # Equal rows are counted, so that one turn repeated without end stays one row until it is written out.
    rows = rows.groupBy("key", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")) \
        .withColumn("said", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    first = rows.groupBy(F.col("key").alias("in"), F.col("said").alias("what")) \
        .agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    joined = rows.join(first, F.col("key").eqNullSafe(F.col("in")) & (F.col("said") == F.col("what")))
    fault = (F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank")
             .when((F.col("copy") > 1) | ~F.col("turn").eqNullSafe(F.col("first.turn")), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "truncated"))
    return joined.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))) \
        .select("key", "turn", "role", "text", fault.alias("fault")).withColumnRenamed("key", key)


def price(faults: list[str | None], audit: str) -> int:
    """Cost of the edits of a piece."""
    stay = sum(edit != "D" and fault == "truncated" for edit, fault in zip(audit.replace("I", ""), faults))
    return DELETE * audit.count("D") + INSERT * audit.count("I") + REROLE * audit.count("R") + TRUNCATED * stay


def in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def repair_turns(turns: DataFrame, key: str = "conv_id", **columns: str) -> DataFrame:
    """The cheapest edits that make each conversation alternate, and the turns they leave.

    One row per piece of a conversation: ``key``, ``part`` and ``piece`` (its
    order in the conversation), ``before`` (``role, text, fault`` of its turns
    by ``find_faults``, which names the other arguments), ``audit`` (one
    letter per edit, see ``align``), ``cost`` and ``after`` (``role, text``).
    Blank and repeated turns are always deleted, inserted ones have an empty
    text.  Of equally cheap audits, the first by letters is taken.

    Null keys are one conversation.  Other columns are ignored.  A long
    conversation is spread over many tasks; only its costs and audit, a few
    bytes a turn, come together in one.
    """
    faults = find_faults(turns, key, **columns).withColumnRenamed(key, "key")
    order = ["key", F.col("turn").asc_nulls_first(), "role", "text", F.coalesce(F.col("fault") == "duplicate", F.lit(False))]
    ranged = (faults.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("key", "role", "text", "fault", F.spark_partition_id().alias("part")))
    piece_schema = StructType([ranged.schema["key"]] + StructType.fromDDL(PIECES).fields)
    piece_arrow = to_arrow_schema(piece_schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[dict]:
            number = count()
            rows = (row for batch in batches for row in batch.to_pylist())
            for (name, part), run in groupby(rows, lambda r: (r["key"], r["part"])):
                for _, some in groupby(zip(count(), run), lambda numbered: numbered[0] // PIECE):
                    before = [row for _, row in some]
                    initials = [row["role"][:1] or " " for row in before]
                    found = ways([(i, row["fault"]) for i, row in zip(initials, before)])
                    yield {"key": name, "part": part, "piece": next(number), "before": before, "initials": "".join(initials),
                           "ways": [dict(zip(("source", "target", "cost", "audit"), way)) for way in found]}
        return in_batches(pieces(), piece_arrow)

    pieces = saved(ranged.mapInArrow(cut, piece_schema), "turns")

    plan_schema = StructType.fromDDL("part int, piece long, audit string, place int")
    plan_arrow = to_arrow_schema(plan_schema)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans() -> Iterator[dict]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                parts = row["parts"]
                _, audit = cheapest(chain([[tuple(way.values()) for way in p["ways"]] for p in parts]))
                place = START
                for p, own in zip(parts, split_audit(audit, [len(p["initials"]) for p in parts])):
                    yield {"part": p["part"], "piece": p["piece"], "audit": own, "place": place}
                    place = edited([(initial, "") for initial in p["initials"]], own, place)[1]
        return in_batches(plans(), plan_arrow)

    plans = (pieces.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("part", "piece", "initials", "ways"))).alias("parts"))
             .select("parts").mapInArrow(choose, plan_schema))

    after_schema = StructType(piece_schema.fields[:4]).add("audit", "string").add("cost", "long") \
        .add("after", StructType.fromDDL("a array<struct<role: string, text: string>>")["a"].dataType)
    after_arrow = to_arrow_schema(after_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[dict]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                left, _ = edited([(turn["role"], turn["text"]) for turn in row["before"]], row["audit"], row["place"])
                cost = price([turn["fault"] for turn in row["before"]], row["audit"])
                yield row | {"cost": cost, "after": [{"role": role, "text": text} for role, text in left]}
        return in_batches(results(), after_arrow)

    return pieces.drop("initials", "ways").join(plans, ["part", "piece"]).mapInArrow(apply, after_schema) \
        .withColumnRenamed("key", key)


def summarize_repairs(turns: DataFrame, repaired: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row per conversation of ``turns``, with ``repaired``, what ``repair_turns`` made of them.

    ``gaps``: numbers missing between the first and last of ``turn``.
    ``blank, duplicate, truncated``: turns with that fault.  ``illegal``:
    neighbours whose roles may not follow each other.  ``cost, audit``: the
    edits.  ``text``: the turns that are left, as lines of ``role:text``.
    """
    numbers = turns.groupBy(F.col(key).alias("of")).agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"))
    faults = [F.expr(f"sum(size(filter(before, t -> t.fault = '{name}')))").alias(name)
              for name in ("blank", "duplicate", "truncated")]
    lines = F.expr("if(size(after) > 0, array_join(transform(after, t -> concat(t.role, ':', t.text)), '\n'), null)")
    initials = F.expr("array_join(transform(before, t -> rpad(t.role, 1, ' ')), '')")
    whole = repaired.groupBy(key).agg(*faults, F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct(
        "part", "piece", "audit", initials.alias("initials"), lines.alias("lines")))).alias("parts"))
    joined = F.array_join("parts.initials", "")
    return whole.join(numbers, F.col(key).eqNullSafe(F.col("of"))).select(
        key, "gaps", "blank", "duplicate", "truncated",
        (F.length(joined) - 1 - F.regexp_count(joined, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"), "cost",
        F.array_join("parts.audit", "").alias("audit"), F.array_join("parts.lines", "\n").alias("text"))
