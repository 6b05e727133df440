"""Typed customer notes from note messages, with a quarantine of rejects.

A record is a note when its value decodes as UTF-8 to a JSON object that has
the keys ``can``, ``note_type`` and ``text`` (a key holding JSON null counts).
Nulls get the service's defaults: ``can`` and ``text`` read ``'null'``, the
type reads ``'UNKNOWN'``; a bad ``timestamp`` reads 0 and a missing one takes
the broker timestamp, standing in for the time of reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions import json as J
from ringwatch.sources.tables import distinct_records

REQUIRED_KEYS = ("can", "note_type", "text")
UNKNOWN_TYPE = "UNKNOWN"

NOTE_COLUMNS = ["partition", "offset", "can", "note_type", "text", "timestamp",
                "meta_source", "meta_row_index", "meta_generation_time"]


def note_reject_reason(value: Column, text: Column, doc: Column) -> Column:
    missing = F.lit(False)
    for key in REQUIRED_KEYS:
        missing = missing | ~J.has_key(doc, key)
    return (F.when(value.isNull() | (F.length(value) == 0) | doc.isNull(), F.lit("not_json"))
            .when(~J.is_object_text(text), F.lit("not_object"))
            .when(missing, F.lit("missing_field")))


def with_note_document(messages: DataFrame) -> DataFrame:
    text = F.when(J.is_utf8(F.col("value")), F.col("value").cast("string"))
    staged = messages.withColumn("_text", text).withColumn("doc", J.parse_payload(F.col("_text")))
    return staged.withColumn("reject_reason", note_reject_reason(
        F.col("value"), F.col("_text"), F.col("doc"))).drop("_text")


def _note_time(doc: Column, broker_ts: Column) -> Column:
    node = J.member(doc, "timestamp")
    kind = J.json_type(node)
    text = F.variant_get(node, "$", "string")
    return (F.when(node.isNull(), F.unix_millis(broker_ts))
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), text.try_cast("bigint"))
            .when((kind == "STRING") & text.rlike("^[0-9]+$"),
                  F.coalesce(text.try_cast("bigint"), F.lit(0)))
            .otherwise(F.lit(0)).cast("bigint"))


def note_fields(doc: Column, broker_ts: Column) -> list[Column]:
    meta = J.member(doc, "metadata")
    meta_obj = F.when(J.is_object(meta), meta)
    return [
        J.text_or_null_word(J.member(doc, "can")).alias("can"),
        F.when(F.is_variant_null(J.member(doc, "note_type")), F.lit(UNKNOWN_TYPE))
        .otherwise(J.text_or_null_word(J.member(doc, "note_type"))).alias("note_type"),
        J.text_or_null_word(J.member(doc, "text")).alias("text"),
        _note_time(doc, broker_ts).alias("timestamp"),
        J.scalar_text(J.member(meta_obj, "source")).alias("meta_source"),
        J.integer_or_null(J.member(meta_obj, "row_index"), "bigint").alias("meta_row_index"),
        J.integer_or_null(J.member(meta_obj, "generation_time"), "bigint")
        .alias("meta_generation_time"),
    ]


def ingest_notes(messages: DataFrame) -> DataFrame:
    """One typed row per distinct note record (see ``NOTE_COLUMNS``)."""
    parsed = with_note_document(messages)
    typed = parsed.select("topic", "partition", "offset", "reject_reason",
                          *note_fields(F.col("doc"), F.col("timestamp")))
    # Filter after deduplication so the optimizer cannot push the parsed
    # condition below it (which would parse every payload again).
    return distinct_records(typed).where(F.col("reject_reason").isNull()).select(*NOTE_COLUMNS)


def received_notes(messages: DataFrame) -> DataFrame:
    """Account, type and text of every distinct note record, and ``seen``, its time at the broker."""
    typed = with_note_document(messages).select("topic", "partition", "offset", "reject_reason", F.col("timestamp").alias("seen"),
                                                *note_fields(F.col("doc"), F.col("timestamp")))
    return distinct_records(typed).where(F.col("reject_reason").isNull()).select("can", "note_type", "text", "seen")


def is_note_reject(value: Column) -> Column:
    """True for a message that is not a note; reads and parses the payload once."""
    text = F.when(J.is_utf8(value), value.cast("string"))
    doc = J.parse_payload(text)
    complete = J.has_key(doc, "can") & J.has_key(doc, "note_type") & J.has_key(doc, "text")
    return F.coalesce(~(F.length(value) > 0) | ~J.is_object_text(text) | ~complete, F.lit(True))


def note_rejects(messages: DataFrame) -> DataFrame:
    """Dead-letter rows: every distinct record that is not a note, with its reason.

    Rejects are filtered before the deduplication, so only their payloads
    are shuffled.
    """
    narrowed = messages.select("topic", "partition", "offset", "value")
    rejected = distinct_records(narrowed.where(is_note_reject(F.col("value"))))
    judged = with_note_document(rejected)
    return judged.select("partition", "offset", J.payload_text(F.col("value")).alias("value"),
                         F.col("reject_reason").alias("reason"))
