"""Note-file jobs: inbox, export and legacy CSV lines to clean notes and messages.

Jobs that stamp a send time take ``clock_ms``; by default it is the latest
file arrival in the data, so reruns produce the same messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.operators import enrichment as E
from ringwatch.operators import history as H
from ringwatch.plans.models import replies
from ringwatch.sources import note_files as NF
from ringwatch.sources.tables import read_table

LINES = "note_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES, spread=True)


def default_clock_ms(spark: SparkSession, data_dir: str) -> int:
    """Latest file arrival in epoch milliseconds (one aggregate row)."""
    row = _lines(spark, data_dir).agg(F.max(F.unix_millis("arrived")).alias("t")).first()
    return int(row["t"] or 0)


def parse_note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox CSV lines as notes by position."""
    return NF.parse_note_lines(_lines(spark, data_dir))


def read_notes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records found by header name."""
    return NF.read_notes_csv(_lines(spark, data_dir))


def clean_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean export notes ready to publish."""
    return NF.clean_notes(read_notes_csv(spark, data_dir))


def publish_notes(spark: SparkSession, data_dir: str, clock_ms: int | None = None) -> DataFrame:
    """Clean export notes with their JSON message for the notes topic."""
    clock = default_clock_ms(spark, data_dir) if clock_ms is None else clock_ms
    return H.note_messages(clean_notes(spark, data_dir), clock)


def note_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export data lines that yield no note, with the first reason."""
    return NF.note_line_rejects(_lines(spark, data_dir))


def read_legacy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy code-page-437 records by exact header name."""
    return NF.read_legacy_csv(_lines(spark, data_dir))


def conform_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows with placeholder accounts where the file has none."""
    return H.conform_notes(NF.legacy_records(_lines(spark, data_dir)))


def coerce_note_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed legacy rows with parsed start and promotion-end times."""
    return H.coerce_note_dates(conform_notes(spark, data_dir))


def note_envelopes(spark: SparkSession, data_dir: str, clock_ms: int | None = None) -> DataFrame:
    """JSON envelopes of the legacy notes."""
    clock = default_clock_ms(spark, data_dir) if clock_ms is None else clock_ms
    return H.note_envelopes(coerce_note_dates(spark, data_dir), clock)


def publish_note_history(spark: SparkSession, data_dir: str,
                         clock_ms: int | None = None) -> DataFrame:
    """Keyed legacy-note messages, ready for the notes topic."""
    return H.keyed_envelopes(note_envelopes(spark, data_dir, clock_ms))


def enrich_note_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox notes enriched by the model, falling back to keyword rules on failure."""
    return E.enrich_with_fallback(parse_note_lines(spark, data_dir), replies(spark, data_dir))
