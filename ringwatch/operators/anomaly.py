"""Spike scoring of per-prefix window counts against a rolling history.

A window's history is the last ``history`` non-empty windows of its prefix,
itself included; gaps in time do not matter.  With n counts, exact integer
sum S and sum of squares Q, the mean is S/n and the deviation
sqrt(max(0, Q/n - mean^2)) (0 below two values).  The bound is mean + k
deviations and a window is anomalous above the bound and above a floor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY = 12
DEVIATIONS = 3.0
MIN_CALLS = 10

ALERT_COLUMNS = ["country_prefix", "calls", "prev_calls", "rolling_average",
                 "rolling_deviation", "threshold", "upper_bound", "is_anomaly", "timestamp"]


def rolling_call_stats(counts: DataFrame, history: int = HISTORY, k: float = DEVIATIONS,
                       floor: int = MIN_CALLS) -> DataFrame:
    """Score every (prefix, window) row of ``counts``.

    The input is the small table of window counts, one row per non-empty
    window, so the per-prefix window only ever holds a prefix's windows.
    """
    by_prefix = Window.partitionBy("country_prefix").orderBy("window_end")
    frame = by_prefix.rowsBetween(-(history - 1), 0)
    n = F.count("calls").over(frame)
    s = F.sum("calls").over(frame)
    q = F.sum(F.col("calls") * F.col("calls")).over(frame)
    mean = s.cast("double") / n
    variance = q.cast("double") / n - F.col("rolling_average") * F.col("rolling_average")
    scored = (counts
              .withColumn("prev_calls", F.lag("calls", 1, 0).over(by_prefix))
              .withColumn("rolling_average", mean)
              .withColumn("_n", n)
              .withColumn("rolling_deviation",
                          F.when(F.col("_n") >= 2, F.sqrt(F.greatest(F.lit(0.0), variance)))
                          .otherwise(F.lit(0.0)))
              .withColumn("threshold", F.lit(k) * F.col("rolling_deviation"))
              .withColumn("upper_bound", F.col("rolling_average") + F.col("threshold"))
              .withColumn("is_anomaly", (F.col("calls") > F.col("upper_bound"))
                          & (F.col("calls") > floor))
              .withColumn("timestamp", F.col("window_end")))
    return scored.select(*ALERT_COLUMNS)


def anomalies(stats: DataFrame) -> DataFrame:
    """The scored windows that are anomalous."""
    return stats.where(F.col("is_anomaly"))


def residual_anomalies(counts: DataFrame, history: int = HISTORY, k: float = DEVIATIONS,
                       floor: int = MIN_CALLS) -> DataFrame:
    """Variant scoring: the deviation is the sample deviation of the residuals.

    residual = calls - rolling mean; the deviation is ``stddev_samp`` of the
    last ``history`` residuals (null for a prefix's first window, which is
    never anomalous).
    """
    by_prefix = Window.partitionBy("country_prefix").orderBy("window_end")
    frame = by_prefix.rowsBetween(-(history - 1), 0)
    scored = (counts
              .withColumn("rolling_average",
                          F.sum("calls").over(frame).cast("double") / F.count("calls").over(frame))
              .withColumn("residual", F.col("calls") - F.col("rolling_average"))
              .withColumn("rolling_deviation", F.stddev_samp("residual").over(frame))
              .withColumn("threshold", F.lit(k) * F.col("rolling_deviation"))
              .withColumn("upper_bound", F.col("rolling_average") + F.col("threshold")))
    flagged = scored.where(F.col("rolling_deviation").isNotNull()
                           & (F.col("calls") > F.col("upper_bound")) & (F.col("calls") > floor))
    return flagged.select("country_prefix", F.col("window_end").alias("timestamp"), "calls",
                          "rolling_average", "residual", "rolling_deviation", "threshold",
                          "upper_bound")
