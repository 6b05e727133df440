"""Tumbling-window counts per key, with bounds in epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.formats import WINDOW_MS, window_start_ms


def window_counts(rows: DataFrame, key: str | list[str] = "country_prefix",
                  ts: str = "timestamp", width_ms: int = WINDOW_MS) -> DataFrame:
    """Rows per (key, window): ``key..., window_start, window_end, calls``.

    Windows are aligned to the Unix epoch; empty windows have no row.  The
    count is partial-aggregated before the shuffle, so a hot key costs one
    row per task, not one per call.
    """
    keys = [key] if isinstance(key, str) else list(key)
    start = window_start_ms(F.unix_millis(F.col(ts)), width_ms)
    return (rows.groupBy(*keys, start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("calls"))
            .select(*keys, "window_start", (F.col("window_start") + width_ms).alias("window_end"),
                    "calls"))


def count_lines(counts: DataFrame) -> DataFrame:
    """The detector's log line for each window count."""
    line = F.format_string("CallCount{prefix=%s, calls=%d, window=[%d-%d]}",
                           "country_prefix", "calls", "window_start", "window_end")
    return counts.select("country_prefix", "window_start", line.alias("line"))


def prefix_count_lines(counts: DataFrame) -> DataFrame:
    """Counts with the all-calls counter's line ``Country Prefix: p, Call Count: n``."""
    return counts.withColumn(
        "line", F.format_string("Country Prefix: %s, Call Count: %d", "country_prefix", "calls"))
