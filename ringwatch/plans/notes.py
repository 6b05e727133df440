"""Note-topic jobs: ingestion, quarantine, request checks, sampling and throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringwatch.operators import delivery as D
from ringwatch.operators import notes as N
from ringwatch.sources import notes as S
from ringwatch.sources.tables import distinct_records, read_table

NOTES = "note_messages"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NOTES, spread=True)


def ingest_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed notes with the service's defaults for nulls."""
    return S.ingest_notes(_messages(spark, data_dir))


def note_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note messages that cannot be notes, with the reason."""
    return S.note_rejects(_messages(spark, data_dir))


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-service request body of every note."""
    return N.encode_requests(ingest_notes(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-side checks of every note: 200, 400 (blank) or 422 (empty)."""
    return N.validate_requests(ingest_notes(spark, data_dir))


def keyword_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback keyword tags of every note."""
    return N.keyword_tags(ingest_notes(spark, data_dir))


def every_nth(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Deterministic 1-in-n sample of notes per broker partition."""
    return N.sample_every_nth(ingest_notes(spark, data_dir), n)


def note_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages on the notes topic and their average rate."""
    records = distinct_records(_messages(spark, data_dir).select("topic", "partition", "offset",
                                                                 "timestamp"))
    return D.throughput(records)
