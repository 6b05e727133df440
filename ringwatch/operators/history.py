"""Legacy note history: conform rows, coerce dates and build keyed JSON envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.formats import utc_timestamp
from ringwatch.functions.json import to_compact_json
from ringwatch.operators.ordering import with_position

UNKNOWN_TYPE = "UNKNOWN"
# Metadata source name stamped on replayed history notes.
ENVELOPE_SOURCE = "csv_generator"
# Accepted date forms of the start and promotion-end columns, tried in order.
DATE_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd", "MM/dd/yyyy")


def conform_notes(records: DataFrame) -> DataFrame:
    """Fill a missing account column with ``CAN_<position>`` and drop rows without account or text.

    ``records`` carries ``has_can``; positions are 0-based over all records of
    a file in line order, counted before any row is dropped.
    """
    ranked = with_position(records, ["path"], "line_number", name="_pos")
    can = F.when(F.col("has_can"), F.col("CAN")) \
        .otherwise(F.format_string("CAN_%06d", F.col("_pos") - 1))
    conformed = ranked.select("path", "line_number", can.alias("can"),
                              F.col("X_NOTE_TYPE").alias("note_type"),
                              F.col("cleaned_text_x").alias("text"), "START_x", "PROMO_END")
    return conformed.where(F.col("can").isNotNull() & F.col("text").isNotNull())


def parse_date(text):
    """A UTC timestamp when the whole value has one of ``DATE_PATTERNS``, else null."""
    return F.coalesce(*[utc_timestamp(text, p) for p in DATE_PATTERNS])


def coerce_note_dates(conformed: DataFrame) -> DataFrame:
    return conformed.select("path", "line_number", "can", "note_type", "text",
                            parse_date(F.col("START_x")).alias("start_at"),
                            parse_date(F.col("PROMO_END")).alias("promo_end"))


def note_envelopes(dated: DataFrame, clock_ms: int) -> DataFrame:
    """The JSON envelope of each note: fields, start time (or the clock) and metadata."""
    ranked = with_position(dated, ["path"], "line_number", name="row_index")
    ts = F.coalesce(F.unix_millis("start_at"), F.lit(clock_ms)).cast("bigint")
    body = F.struct(
        F.col("can"), F.coalesce(F.col("note_type"), F.lit(UNKNOWN_TYPE)).alias("note_type"),
        F.col("text"), ts.alias("timestamp"),
        F.struct(F.lit(ENVELOPE_SOURCE).alias("source"), F.col("row_index"),
                 F.lit(clock_ms).cast("bigint").alias("generation_time")).alias("metadata"))
    return ranked.select("path", "line_number", "can", ts.alias("timestamp"), "row_index",
                         to_compact_json(body).alias("value"))


def keyed_envelopes(envelopes: DataFrame) -> DataFrame:
    """Messages keyed by account; an empty account gives a null key."""
    return envelopes.select("path", "line_number",
                            F.when(F.col("can") != "", F.col("can")).alias("key"), "value")


def note_messages(notes: DataFrame, clock_ms: int) -> DataFrame:
    """Unkeyed message of each clean note: ``{can, note_type, text, timestamp}``."""
    body = F.struct("can", "note_type", "text", F.lit(clock_ms).cast("bigint").alias("timestamp"))
    return notes.withColumn("value", to_compact_json(body))
