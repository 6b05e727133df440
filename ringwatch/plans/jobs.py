"""End-to-end batch jobs that write their outputs.

Each job reads a data folder and writes to ``out_dir``.  The call table grows:
a run adds the records that it doesn't hold yet, from whatever dump.  The
other outputs are replaced by each run of their job.  So rerunning a job, or
resuming it after a failure, never duplicates rows.  Tables are plain parquet
folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.operators import alerts as A
from ringwatch.plans import calls, files, models, notes, reports
from ringwatch.sources.sinks import write_message_folder

ALERT_TOPIC = "sip.alerts"
NOTE_TOPIC = "customer.notes"
SCORED_TOPIC = "customer.notes.scored"


def _add_records(df: DataFrame, path: str) -> None:
    """Append the records (broker partition and offset) that the table lacks, by event date."""
    dated = df.withColumn("event_date", F.to_date("timestamp"))
    key = ["event_date", "partition", "offset"]
    try:
        present = df.sparkSession.read.parquet(path).select(key)
    except AnalysisException as error:  # the first run finds no table
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    else:
        dated = dated.join(present, key, "left_anti")
    dated.write.mode("append").partitionBy("event_date").parquet(path)


def detect_call_spikes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Quarantine bad call messages and publish the spike alerts as JSON messages."""
    calls.call_rejects(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/call_rejects")
    messages = A.alert_messages(calls.call_anomalies(spark, data_dir))
    write_message_folder(messages, f"{out_dir}/alerts", ALERT_TOPIC)


def ingest_call_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Typed call table partitioned by event date, plus the quarantine table."""
    _add_records(calls.ingest_calls(spark, data_dir), f"{out_dir}/calls")
    _add_records(calls.call_rejects(spark, data_dir), f"{out_dir}/call_quarantine")


def ingest_note_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Typed note table and the quarantine of records that are not notes."""
    notes.ingest_notes(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/notes")
    notes.note_rejects(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/note_quarantine")


def merge_notes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """One table of all customer notes, wherever they came in."""
    reports.all_notes(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/all_notes")


def publish_export_notes(spark: SparkSession, data_dir: str, out_dir: str,
                         clock_ms: int | None = None) -> None:
    """Clean every export file (in parallel, each by its own header) and publish unkeyed messages."""
    published = files.publish_notes(spark, data_dir, clock_ms)
    write_message_folder(published, f"{out_dir}/notes_topic/source=exports", NOTE_TOPIC)
    files.note_line_rejects(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/note_line_quarantine")


def publish_history(spark: SparkSession, data_dir: str, out_dir: str,
                    clock_ms: int | None = None) -> None:
    """Replay the legacy history as messages keyed by account."""
    keyed = files.publish_note_history(spark, data_dir, clock_ms)
    write_message_folder(keyed, f"{out_dir}/notes_topic/source=history", NOTE_TOPIC, key="key")


def score_raw_notes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Forward every raw note message's model reply (or error envelope) to the output topic."""
    write_message_folder(models.score_topic(spark, data_dir), f"{out_dir}/scored", SCORED_TOPIC,
                         value="result")


def summarize_strictly(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Strict summaries and, separately, the records that could not be summarised."""
    calls.strict_call_summaries(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/summaries")
    calls.strict_call_summary_rejects(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/rejects")
