"""Entity lists: the seven labels, replies of the model service, spans and keyword rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringwatch.functions import json as J

# The entity labels the model service returns, in reply order.
ENTITY_LABELS = ("SERVICE", "ISSUE", "AMOUNT", "PERSON", "ACTION", "ORG", "LOCATION")

# Fallback keyword rules: label, tag, and the lower-case substrings that trigger it.
KEYWORD_RULES = (
    ("AMOUNT", "payment_related", ("$", "dollar")),
    ("SERVICE", "telecom_service", ("internet", "phone")),
    ("ISSUE", "customer_issue", ("problem", "complaint")),
)


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def reply_entities(doc: Column) -> list[Column]:
    """The seven arrays of a parsed reply object (missing or non-array keys give [])."""
    return [J.string_array(J.member(doc, label)).alias(label) for label in ENTITY_LABELS]


def keyword_entities(text: Column) -> list[Column]:
    """Coarse tags from keywords in the lower-cased text; labels without rules stay []."""
    lowered = F.lower(text)
    out = {label: empty_strings() for label in ENTITY_LABELS}
    for label, tag, words in KEYWORD_RULES:
        hit = F.lit(False)
        for word in words:
            hit = hit | lowered.contains(word)
        out[label] = F.when(F.coalesce(hit, F.lit(False)), F.array(F.lit(tag))).otherwise(empty_strings())
    return [out[label].alias(label) for label in ENTITY_LABELS]


def span_entities(spans: Column, distinct: bool = True) -> list[Column]:
    """Group tagged spans (text, label) into the seven lists, in span order.

    Spans with another label (case-sensitive) or a null text are dropped;
    with ``distinct`` only the first occurrence of each text is kept.
    """
    def has_label(label):
        return lambda s: (s.getField("label") == label) & s.getField("text").isNotNull()

    cols = []
    for label in ENTITY_LABELS:
        picked = F.transform(F.filter(spans, has_label(label)), lambda s: s.getField("text"))
        picked = F.array_distinct(picked) if distinct else picked
        cols.append(F.coalesce(picked, empty_strings()).alias(label))
    return cols
