"""Quality rules for documents, applied as a cascade that stops at the first rejection.

The verdict is the same in any order of the rules, but the work isn't: a rule
only sees what the rules before it let pass.  So each rule is timed on a
sample, and those that reject most for their cost go first.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that the rules are timed on.
SAMPLE_ROWS = 1000

#: Rejections of the base rules: too few words, or most of them in repeated passages.
TOO_SHORT = "n_words < 50"
REPETITIVE = "100 * n_repeat_words > 50 * n_words"

#: Rules beyond the base ones, as conditions on the measures and the text.
RULES = {
    "symbols": "10 * n_symbols > 2 * n_words",
    "repeated_lines": "n_dup_lines > 3 and 100 * n_dup_lines > 30 * size(split(text, '\\n'))",
    "word_length": "word_chars > 15 * n_words or word_chars < 2 * n_words",
    "shouting": "2 * length(regexp_replace(text, '[^A-Z]+', '')) > word_chars",
    "exclamations": "2 * length(regexp_replace(text, '[^!]+', '')) > n_words",
}

WHITE = "[ \\\\t-\\\\r]+"  # as in a SQL string


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over the whole text, in place of columns of these names.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words inside a run of three words that occurs
    again in the text.  A null text counts as an empty one.
    """
    text_ = f"coalesce(`{text}`, '')"
    # Windows of three words, as numbers that sort equal ones side by side: the
    # upper bits are a hash, the lower ones the place of the window.
    steps = [
        {"_words": f"array_remove(split({text_}, '{WHITE}'), '')",
         "_lines": f"filter(split({text_}, '\\n'), line -> line rlike '[^ \\\\t-\\\\r]')"},
        {"_bits": "length(bin(size(_words)))"},
        {"_windows": "sort_array(transform(slice(_words, 3, greatest(size(_words), 1)), (w, i) -> "
                     "shiftleft(xxhash64(_words[i], _words[i + 1], w), _bits) + i))"},
        {"_again": "filter(_windows, (x, i) -> "
                   "shiftright(x, _bits) = shiftright(get(_windows, i + 1), _bits) or "
                   "shiftright(x, _bits) = shiftright(get(_windows, i - 1), _bits))"},
        {"_places": "sort_array(transform(_again, x -> x & (shiftleft(1L, _bits) - 1)))"},
        {"n_words": "cast(size(_words) as long)",
         "word_chars": "cast(length(array_join(_words, '')) as long)",
         "n_symbols": f"cast(length({text_}) - length(regexp_replace({text_}, '[#*$%&|<>]+', '')) as long)",
         "n_dup_lines": "cast(size(_lines) - size(array_distinct(_lines)) as long)",
         "n_repeat_words": "aggregate(transform(_places, (x, i) -> least(3L, coalesce(get(_places, i + 1), x + 3) - x)),"
                           " 0L, (total, x) -> total + x)"}]
    measured = reduce(lambda df, step: df.withColumns({k: F.expr(v) for k, v in step.items()}), steps, docs)
    return measured.drop("_words", "_lines", "_bits", "_windows", "_again", "_places")


def cascade_order(measured: DataFrame, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, from the most rejections per second on a sample to the fewest."""
    sample = measured.limit(sample_rows).persist()
    sample.count()
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=gain.get, reverse=True)


def passes(rules: dict[str, str], order: list[str]) -> Column:
    """True where no rule rejects; a rule isn't evaluated once an earlier one has rejected."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(F.expr(rules[name]), False).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, text: str = "text", rules: dict[str, str] | None = None,
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    ``kept`` is false where a base rule or one of ``rules`` rejects the text,
    so also for null, empty and very short texts.  Columns of ``docs`` with
    the name of an added one are replaced; each row is judged by itself.
    """
    rules = RULES if rules is None else rules
    measured = with_measures(docs.withColumn("text", F.col(text)), "text")
    order = cascade_order(measured, rules, sample_rows)
    judged = measured.withColumn("base_failed", F.expr(f"{TOO_SHORT} or {REPETITIVE}"))
    verdict = F.when(F.col("base_failed"), False).otherwise(passes(rules, order))
    # From a generator, so that a filter on the verdict isn't pushed below the measures and repeats them all.
    return judged.drop("kept").select("*", F.explode(F.array(verdict)).alias("kept"))
