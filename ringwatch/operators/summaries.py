"""Readable one-line views of raw call messages for operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions import json as J
from ringwatch.functions.text import strip_controls

# Placeholders shown for missing call fields.
UNKNOWN = "Unknown"
UNKNOWN_LOCATION = "Unknown Location"
UNKNOWN_ZONE = "Unknown Zone"

SUMMARY_KEYS = ("from_address", "from_location", "to_address", "to_location")


def _value_or(doc: Column, key: str, default: str) -> Column:
    node = J.member(doc, key)
    return F.when(node.isNull() | F.is_variant_null(node), F.lit(default)) \
        .otherwise(F.variant_get(node, "$", "string"))


def summarize_calls(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``CALL: a (loc) -> b (loc) [Zone: z]`` for JSON, ``NON-JSON: ...`` for text.

    Text that looks like a broken JSON object (starts with '{' once trimmed)
    yields no row.  ``records`` has ``partition, offset, value`` (extra
    columns such as ``topic`` are carried along).  With ``keep_empty`` such
    records stay with a null summary, for callers that filter later.
    """
    v = J.payload_text(F.col("value"))
    keep = [c for c in records.columns if c != "value"]
    staged = records.where(F.col("value").isNotNull()) \
        .select(*keep, v.alias("_v")) \
        .withColumn("_doc", J.parse_payload(F.col("_v")))
    doc = F.col("_doc")
    is_json = (F.col("_v") == "") | doc.isNotNull()
    call = F.format_string(
        "CALL: %s (%s) -> %s (%s) [Zone: %s]",
        _value_or(doc, "from_address", UNKNOWN), _value_or(doc, "from_location", UNKNOWN_LOCATION),
        _value_or(doc, "to_address", UNKNOWN), _value_or(doc, "to_location", UNKNOWN_LOCATION),
        _value_or(doc, "capture_zone", UNKNOWN_ZONE))
    summary = F.when(is_json, call) \
        .when(~strip_controls(F.col("_v")).startswith("{"), F.concat(F.lit("NON-JSON: "), "_v"))
    out = staged.select(*keep, summary.alias("summary"))
    return out if keep_empty else out.where(F.col("summary").isNotNull())


def _strict_qualifies(value: Column, doc: Column) -> Column:
    ok = J.is_utf8(value) & doc.isNotNull() & J.is_object_text(value.cast("string"))
    for key in SUMMARY_KEYS:
        ok = ok & J.has_key(doc, key)
    return F.coalesce(ok, F.lit(False))


def _strict_stage(records: DataFrame) -> DataFrame:
    doc = J.parse_payload(F.when(J.is_utf8(F.col("value")), F.col("value").cast("string")))
    staged = records.select("partition", "offset", "value", doc.alias("_doc"))
    return staged.withColumn("_ok", _strict_qualifies(F.col("value"), F.col("_doc")))


def strict_call_summaries(records: DataFrame) -> DataFrame:
    """``CALL: a (loc) -> b (loc)`` for records holding all four keys (JSON null as 'null')."""
    doc = F.col("_doc")
    summary = F.format_string(
        "CALL: %s (%s) -> %s (%s)",
        *[J.text_or_null_word(J.member(doc, k)) for k in SUMMARY_KEYS])
    return _strict_stage(records).where("_ok").select("partition", "offset",
                                                       summary.alias("summary"))


def strict_summary_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be summarised strictly, for the reject output."""
    return _strict_stage(records).where(~F.col("_ok")).select(
        "partition", "offset", J.payload_text(F.col("value")).alias("value"))


def classify_messages(records: DataFrame) -> DataFrame:
    """``JSON Message: <compact JSON>`` or ``String Message: <raw text>``."""
    v = J.payload_text(F.col("value"))
    staged = records.where(F.col("value").isNotNull()).select("partition", "offset", v.alias("_v"))
    compact = J.compact_json(F.col("_v"))
    is_json = ((F.col("_v") == "") | J.parse_payload(F.col("_v")).isNotNull()) & compact.isNotNull()
    label = F.when(is_json, F.concat(F.lit("JSON Message: "), compact)) \
        .otherwise(F.concat(F.lit("String Message: "), F.col("_v")))
    return staged.select("partition", "offset", label.alias("label"))
