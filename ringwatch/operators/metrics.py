"""Model-call health: latency summaries, hourly percentiles and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.functions.formats import hour_utc

QUANTILES = (0.5, 0.95, 0.99)
# Relative rank error 1/ACCURACY of the percentile sketch.
ACCURACY = 10_000


def latency_summary(exchanges: DataFrame) -> DataFrame:
    """Count, mean, min, max and upper-middle median of latency per reply status.

    The exact median comes from a histogram of (status, latency) counts —
    bounded by the distinct latencies, not the rows — and a running count
    over it: the median is the value at 0-based position floor(n/2).
    """
    answered = exchanges.where(F.col("status").isNotNull()).select("status", "latency_ms")
    hist = answered.groupBy("status", "latency_ms").agg(F.count(F.lit(1)).alias("k"))
    by_value = Window.partitionBy("status").orderBy("latency_ms")
    running = hist.select(
        "status", "latency_ms", "k",
        F.sum("k").over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("k").over(Window.partitionBy("status")).alias("n"))
    median = running.where((F.col("upto") > F.floor(F.col("n") / 2))
                           & (F.col("upto") - F.col("k") <= F.floor(F.col("n") / 2)))
    stats = hist.groupBy("status").agg(
        F.sum("k").alias("requests"),
        (F.sum(F.col("latency_ms") * F.col("k")) / F.sum("k")).alias("avg_ms"),
        F.min("latency_ms").alias("min_ms"), F.max("latency_ms").alias("max_ms"))
    return stats.join(median.select("status", F.col("latency_ms").alias("median_ms")), "status") \
        .select(F.col("status").cast("int").alias("status"), "requests",
                F.col("avg_ms").cast("double").alias("avg_ms"), "min_ms", "max_ms", "median_ms")


def latency_quantiles(exchanges: DataFrame, quantiles=QUANTILES,
                      accuracy: int = ACCURACY) -> DataFrame:
    """Approximate p50/p95/p99 latency per hour and status from a mergeable sketch."""
    grouped = exchanges.groupBy(hour_utc(F.col("sent_at")).alias("hour"),
                                F.col("status").cast("int").alias("status"))
    agg = grouped.agg(F.count(F.lit(1)).alias("requests"),
                      F.percentile_approx("latency_ms", list(quantiles), accuracy).alias("q"))
    return agg.select("hour", "status", "requests",
                      *[F.col("q")[i].cast("bigint").alias(name)
                        for i, name in enumerate(("p50", "p95", "p99"))])


def outcome(status, error):
    return (F.when(status == 200, F.lit("ok"))
            .when(status.between(400, 499), F.lit("client_error"))
            .when(status.between(500, 599), F.lit("server_error"))
            .when(status.isNull() & (error == "timeout"), F.lit("timeout"))
            .when(status.isNull(), F.lit("connection_error"))
            .otherwise(F.lit("other")))


def model_call_outcomes(exchanges: DataFrame) -> DataFrame:
    """Exchanges per hour and outcome, with each outcome's share of the hour."""
    counted = exchanges.groupBy(hour_utc(F.col("sent_at")).alias("hour"),
                                outcome(F.col("status"), F.col("error")).alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("exchanges"))
    return counted.withColumn(
        "share", F.col("exchanges") / F.sum("exchanges").over(Window.partitionBy("hour")))
