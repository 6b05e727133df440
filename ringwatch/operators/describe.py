"""Log-line renderings of calls, window counts and alerts, for operators reading logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.formats import local_time


def call_lines(calls: DataFrame) -> DataFrame:
    """``SipCall{from=.., to=.., from_country_code=.., callId=..}`` per call (null shows as 'null')."""
    line = F.format_string("SipCall{from=%s, to=%s, from_country_code=%s, callId=%s}",
                           "from_address", "to_address", "from_country_code", "call_id")
    return calls.withColumn("line", line)


def stamped_call_lines(calls: DataFrame, ts: str = "timestamp", zone: str = "America/Regina") -> DataFrame:
    """``[local time] SipCall{...}``, stamped with the call's time in ``zone``."""
    described = call_lines(calls)
    return described.withColumn("line", F.format_string(
        "[%s] %s", local_time(F.unix_millis(F.col(ts)), zone), F.col("line")))


def window_lines(counts: DataFrame, zone: str = "America/Regina") -> DataFrame:
    """``Window[start to end] prefix: n calls`` with bounds as local time."""
    line = F.format_string("Window[%s to %s] %s: %d calls",
                           local_time(F.col("window_start"), zone), local_time(F.col("window_end"), zone),
                           F.col("country_prefix"), F.col("calls"))
    return counts.withColumn("line", line)


def alert_lines(alerts: DataFrame) -> DataFrame:
    """``Alert{prefix=.., calls=.., avg=.., stdDev=.., upperBound=.., isAnomaly=..}``."""
    line = F.format_string(
        "Alert{prefix=%s, calls=%d, avg=%.2f, stdDev=%.2f, upperBound=%.2f, isAnomaly=%b}",
        "country_prefix", "calls", "rolling_average", "rolling_deviation", "upper_bound", "is_anomaly")
    return alerts.withColumn("line", line)
