"""Alert messages, reports and the chat-model request for each spike alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.functions.formats import WINDOW_MS, local_time, two_decimals
from ringwatch.functions.json import to_compact_json

# Severity rule of the alert topic: far above the bound is critical.
CRITICAL_FACTOR = 2.0

# Chat request settings and wording used to ask for a threat analysis.
ANALYST_ROLE = "You are a telecom security analyst."
MAX_TOKENS = 150
TEMPERATURE = 0.3


def severity(calls, upper_bound):
    return F.when(calls > F.lit(CRITICAL_FACTOR) * upper_bound, F.lit("CRITICAL")) \
        .otherwise(F.lit("WARNING"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """The JSON message of each alert; the four doubles as two-decimal strings."""
    sev = severity(F.col("calls"), F.col("upper_bound"))
    body = F.struct(
        F.col("country_prefix"), F.col("calls"), F.col("prev_calls"),
        two_decimals(F.col("rolling_average")).alias("rolling_average"),
        two_decimals(F.col("rolling_deviation")).alias("rolling_deviation"),
        two_decimals(F.col("threshold")).alias("threshold"),
        two_decimals(F.col("upper_bound")).alias("upper_bound"),
        F.col("is_anomaly"), F.col("timestamp"), sev.alias("severity"))
    return alerts.select("country_prefix", "timestamp", sev.alias("severity"),
                         to_compact_json(body).alias("value"))


def alert_local_times(alerts: DataFrame, zone: str = "America/Regina",
                      pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> DataFrame:
    """Each alert's window end as wall-clock time in the operators' zone."""
    return alerts.select("country_prefix", "timestamp",
                         local_time(F.col("timestamp"), zone, pattern).alias("local_time"))


def alert_prompts(alerts: DataFrame) -> DataFrame:
    """The chat-completion request asking whether an alert is a threat."""
    prompt = F.format_string(
        "Analyze this SIP call anomaly:\nCountry Prefix: %s\nCurrent Calls: %d\n"
        "Average Calls: %s\nStandard Deviation: %s\nIs this a threat? Provide brief analysis.",
        F.col("country_prefix"), F.col("calls"),
        two_decimals(F.col("rolling_average")), two_decimals(F.col("rolling_deviation")))
    request = F.struct(
        F.array(F.struct(F.lit("system").alias("role"), F.lit(ANALYST_ROLE).alias("content")),
                F.struct(F.lit("user").alias("role"), prompt.alias("content"))).alias("messages"),
        F.lit(MAX_TOKENS).alias("max_tokens"),
        F.lit(TEMPERATURE).alias("temperature"))
    return alerts.select("country_prefix", "timestamp", prompt.alias("prompt"),
                         to_compact_json(request).alias("request"))


def alert_top_callers(alerts: DataFrame, caller_counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` calling numbers with most calls in each alert's window.

    ``caller_counts`` holds calls per (country_prefix, window_start,
    from_address).  Only the alert windows are kept (a semi join against the
    small alert table) and the rank filter is applied per task before the
    shuffle (Spark's window group limit), so a busy window ships k rows per
    task, not all of its callers.
    """
    keys = alerts.select("country_prefix", (F.col("timestamp") - WINDOW_MS).alias("window_start"),
                         F.col("calls").alias("alert_calls"))
    in_alert = caller_counts.join(keys, ["country_prefix", "window_start"], "inner")
    order = Window.partitionBy("country_prefix", "window_start") \
        .orderBy(F.col("calls").desc(), F.col("from_address").asc())
    ranked = in_alert.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "country_prefix", (F.col("window_start") + WINDOW_MS).alias("window_end"),
        F.col("rank").cast("int").alias("rank"), "from_address", "calls",
        (F.col("calls") / F.col("alert_calls")).alias("share"))
