"""Typed call records from raw call messages, with a quarantine of rejects.

A record is a call when its value decodes as UTF-8 to a JSON object.  Fields
are read by exact key, unknown keys are ignored, and a malformed record is
routed to the quarantine with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions import json as J
from ringwatch.sources.tables import distinct_records

CALL_TEXT_FIELDS = (
    "from_address", "from_country_code", "from_country", "from_location",
    "to_address", "to_country", "to_country_code", "to_location",
    "call_id", "capture_zone", "direction", "service_provider",
)
CALL_INT_FIELDS = ("from_country_dialing_code", "to_country_dialing_code")

CALL_COLUMNS = [
    "partition", "offset", "timestamp",
    "from_address", "from_country_dialing_code", "from_country_code", "from_country",
    "from_location", "to_address", "to_country_dialing_code", "to_country",
    "to_country_code", "to_location", "call_id", "capture_zone", "direction",
    "service_provider",
]


def call_reject_reason(value: Column, text: Column, doc: Column) -> Column:
    """Why a message is not a call: empty, not_json or not_object (null if it is one).

    ``text`` is the payload as UTF-8 text, null when the bytes are not UTF-8.
    """
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
            .when(doc.isNull(), F.lit("not_json"))
            .when(~J.is_object_text(text), F.lit("not_object")))


def with_call_document(messages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed payload) and ``reject_reason``."""
    text = F.when(J.is_utf8(F.col("value")), F.col("value").cast("string"))
    staged = messages.withColumn("_text", text).withColumn("doc", J.parse_payload(F.col("_text")))
    return staged.withColumn("reject_reason", call_reject_reason(
        F.col("value"), F.col("_text"), F.col("doc"))).drop("_text")


def call_field(doc: Column, name: str) -> Column:
    if name in CALL_INT_FIELDS:
        return J.integer_or_null(J.member(doc, name), "int")
    return J.scalar_text(J.member(doc, name))


def parse_calls(messages: DataFrame, fields: list[str] | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Every message with ``reject_reason`` and the requested call fields.

    Rows are neither filtered nor deduplicated here.  Filter on
    ``reject_reason`` (and other parsed fields) only after
    ``distinct_records``: a filter on parsed fields placed before the
    deduplication is pushed below it by the optimizer and re-parses the
    payload once per reference.  ``fields`` limits the payload keys that are
    extracted; ``keep`` names extra message columns to carry along.
    """
    wanted = list(fields) if fields is not None else [c for c in CALL_COLUMNS[3:]]
    carry = ["topic", "partition", "offset", "timestamp"] + [c for c in (keep or []) if c not in
                                                               ("topic", "partition", "offset", "timestamp")]
    parsed = with_call_document(messages)
    return parsed.select(*carry, "reject_reason",
                         *[call_field(F.col("doc"), f).alias(f) for f in wanted])


def accepted(calls: DataFrame) -> DataFrame:
    """Deduplicated records that are calls (apply after ``parse_calls``)."""
    return distinct_records(calls).where(F.col("reject_reason").isNull()).drop("reject_reason")


def ingest_calls(messages: DataFrame) -> DataFrame:
    """One typed row per distinct call record (see ``CALL_COLUMNS``)."""
    return accepted(parse_calls(messages)).select(*CALL_COLUMNS)


def is_call_reject(value: Column) -> Column:
    """True for a message that is not a call; reads and parses the payload once."""
    text = F.when(J.is_utf8(value), value.cast("string"))
    return F.coalesce(value.isNull() | (F.length(value) == 0) | J.parse_payload(text).isNull()
                      | ~J.is_object_text(text), F.lit(True))


def call_rejects(messages: DataFrame) -> DataFrame:
    """Dead-letter rows: every distinct record that is not a call, with its reason.

    Rejects are filtered before the deduplication, so only their payloads
    are shuffled; the reason is then worked out for the few rejected rows.
    """
    narrowed = messages.select("topic", "partition", "offset", "timestamp", "value")
    rejected = distinct_records(narrowed.where(is_call_reject(F.col("value"))))
    judged = with_call_document(rejected)
    return judged.select("partition", "offset", "timestamp",
                         J.payload_text(F.col("value")).alias("value"),
                         F.col("reject_reason").alias("reason"))
