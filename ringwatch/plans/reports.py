"""Report jobs over calls, notes and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.operators import anomaly
from ringwatch.operators import calls as C
from ringwatch.operators import reports as R
from ringwatch.operators import windows as W
from ringwatch.plans import calls, files, models, notes, triage
from ringwatch.sources import calls as S
from ringwatch.sources.notes import received_notes
from ringwatch.sources.tables import distinct_records, read_table


def entity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes per entity value and hour, to see a service or issue surge."""
    return R.entity_trends(models.enrich_notes(spark, data_dir))


def note_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes per customer account and day with their types."""
    return R.note_account_activity(notes.ingest_notes(spark, data_dir))


def account_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money amounts named in each account's notes per day, to compare with the books."""
    return R.account_amounts(models.enrich_notes(spark, data_dir))


def call_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike alerts of one country merged into incidents, with their reach and worst rating."""
    parsed = S.parse_calls(read_table(spark, data_dir, calls.CALLS, spread=True), fields=["from_address", "from_country_code"])
    return R.call_incidents(triage.rate_alerts(spark, data_dir), C.international_calls(S.accepted(parsed)))


def caller_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, called numbers and bursts of every foreign calling number."""
    parsed = S.parse_calls(read_table(spark, data_dir, calls.CALLS, spread=True), fields=["from_address", "to_address"])
    return R.caller_profiles(C.international_calls(S.accepted(parsed)))


def call_anomalies_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike alerts of calls counted in the window in which they reached the topic.

    The topic records no arrival times, so a call arrives at the newest
    timestamp that its partition has seen by then.
    """
    parsed = S.parse_calls(read_table(spark, data_dir, calls.CALLS, spread=True), fields=["from_address"])
    seen = R.with_arrival(distinct_records(parsed)).withColumn("timestamp", F.col("arrived"))
    counts = W.window_counts(C.international_calls(seen.where("reject_reason is null")))
    return anomaly.anomalies(anomaly.rolling_call_stats(counts))


def call_anomalies_event_time(spark: SparkSession, data_dir: str, bound_ms: int = 30_000) -> DataFrame:
    """Spike alerts of a detector that drops the calls which come ``bound_ms`` or more after their window."""
    parsed = S.parse_calls(read_table(spark, data_dir, calls.CALLS, spread=True), fields=["from_address"])
    on_time = R.on_time_records(distinct_records(parsed), bound_ms)
    counts = W.window_counts(C.international_calls(on_time.where("reject_reason is null")))
    return anomaly.anomalies(anomaly.rolling_call_stats(counts))


def late_call_effect(spark: SparkSession, data_dir: str, bound_ms: int = 30_000) -> DataFrame:
    """Alert windows with all calls and without the late ones that an event-time detector drops."""
    parsed = S.parse_calls(read_table(spark, data_dir, calls.CALLS, spread=True), fields=["from_address"])

    def counts(records: DataFrame) -> DataFrame:
        return W.window_counts(C.international_calls(records.where("reject_reason is null")))

    return R.late_call_effect(distinct_records(parsed), counts, bound_ms)


def failed_note_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model requests of notes that still have no answer, to send again."""
    return R.failed_note_requests(notes.ingest_notes(spark, data_dir), read_table(spark, data_dir, models.EXCHANGES))


def unpublished_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned export notes that never reached the notes topic."""
    return R.unpublished_notes(files.clean_notes(spark, data_dir), notes.ingest_notes(spark, data_dir))


def all_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customer notes of the topic and the three kinds of files, each once, with where it was found."""
    arrived = read_table(spark, data_dir, files.LINES).groupBy("path").agg(F.min("arrived").alias("seen"))
    landed = {"inbox": files.parse_note_lines, "export": files.clean_notes, "legacy": files.conform_notes}
    return R.all_notes({"topic": received_notes(read_table(spark, data_dir, notes.NOTES, spread=True)),
                        **{name: read(spark, data_dir).join(arrived, "path") for name, read in landed.items()}})


def detector_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that the spike detector would raise with other histories and factors."""
    return R.detector_backtest(calls.call_window_counts(spark, data_dir))
