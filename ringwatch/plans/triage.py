"""Chat-model jobs: reading recorded completions and triaging spike alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.operators import triage as TR
from ringwatch.plans.calls import call_anomalies
from ringwatch.sources.tables import read_table

COMPLETIONS = "completion_log"
ALERT_REPLIES = "alert_replies"


def _completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMPLETIONS)


def completion_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis text of every recorded chat reply, with fixed markers for failures."""
    return TR.completion_text(_completions(spark, data_dir))


def threat_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat level of every recorded chat analysis by keyword rules."""
    return TR.threat_levels(_completions(spark, data_dir))


def _own_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first recorded reply to the question about each prefix and window."""
    return read_table(spark, data_dir, ALERT_REPLIES).groupBy(
        "country_prefix", F.unix_millis("window_end").alias("timestamp")).agg(
        F.min_by(F.struct("reply_id", "status", "body"), "reply_id").alias("reply")) \
        .select("country_prefix", "timestamp", "reply.*")


def triage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship alerts with a chat model's analysis and threat level.

    An alert is rated by the recorded reply about its own prefix and window
    or, without one, marked as timed out.  A live service plugs in through
    ``operators.triage.triage_with_client``.
    """
    replies = _own_replies(spark, data_dir).withColumn("status", F.col("status").cast("int")).drop("reply_id")
    return TR.triage_replies(call_anomalies(spark, data_dir), replies)


def rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spike alert with the chat model's answer to that very alert and its threat level."""
    return TR.rate_alerts(call_anomalies(spark, data_dir), _own_replies(spark, data_dir))
