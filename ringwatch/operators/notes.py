"""Note operators: request checks, request bodies, keyword tags and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.entities import keyword_entities
from ringwatch.functions.json import to_compact_json
from ringwatch.functions.text import is_blank_unicode
from ringwatch.operators.ordering import with_position

UNKNOWN_TYPE = "UNKNOWN"


def request_status(text) -> "F.Column":
    """422 for empty or missing text, 400 for white space only, else 200."""
    return (F.when(text.isNull() | (text == ""), F.lit(422))
            .when(is_blank_unicode(text), F.lit(400))
            .otherwise(F.lit(200)))


def validate_requests(notes: DataFrame) -> DataFrame:
    """Check notes as the model service does before predicting, filling defaults."""
    return notes.select(
        "partition", "offset", F.coalesce("can", F.lit("")).alias("can"),
        F.coalesce("note_type", F.lit(UNKNOWN_TYPE)).alias("note_type"), "text",
        request_status(F.col("text")).alias("status"))


def request_body(text="text", note_type="note_type", can="can"):
    """The model-service request ``{"text", "note_type", "can"}`` as compact JSON."""
    return to_compact_json(F.struct(F.col(text).alias("text"), F.col(note_type).alias("note_type"),
                                    F.col(can).alias("can")))


def encode_requests(notes: DataFrame) -> DataFrame:
    return notes.select("partition", "offset", request_body().alias("request"))


def keyword_tags(notes: DataFrame) -> DataFrame:
    """Fallback entity tags of each note from keywords in its text."""
    return notes.select("partition", "offset", *keyword_entities(F.col("text")))


def sample_every_nth(notes: DataFrame, n: int = 10) -> DataFrame:
    """Notes whose 1-based position by offset in their broker partition is a multiple of n."""
    ranked = with_position(notes, ["partition"], "offset")
    return ranked.where(F.col("position") % n == 0).select(
        "partition", "offset", "position", "can", "note_type", "text")
