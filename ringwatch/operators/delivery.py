"""Delivery checks on broker records: late arrivals, producer retries, throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.operators.ordering import with_running

LATENESS_BOUND_MS = 30_000


def out_of_order(records: DataFrame, bound_ms: int = LATENESS_BOUND_MS) -> DataFrame:
    """Records more than ``bound_ms`` behind the newest earlier record of their partition.

    ``records``: distinct (topic, partition, offset, timestamp) rows.
    """
    staged = records.withColumn("_us", F.unix_micros("timestamp"))
    ranked = with_running(staged, ["topic", "partition"], "offset",
                          max_before={"_newest_us": F.col("_us")})
    late = ranked.where(F.col("_newest_us") - F.col("_us") > bound_ms * 1000)
    return late.select("partition", "offset", "timestamp",
                       F.floor((F.col("_newest_us") - F.col("_us")) / 1000).cast("long")
                       .alias("lag_ms"))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Records repeating an earlier record's value bytes and timestamp.

    ``records``: distinct records with ``partition, offset, timestamp, value``.
    A first pass groups a 64-bit fingerprint and the length of the value
    with the timestamp, shuffling a few bytes per record; only records in a
    fingerprint group of two or more are then compared byte for byte.
    Groups are summarised by aggregates (partial before the shuffle, so a
    hot group is not gathered in one task) and joined back.
    """
    keyed = records.where(F.col("value").isNotNull()) \
        .select("partition", "offset", "timestamp", "value",
                F.xxhash64("value").alias("_fp"), F.length("value").alias("_len"))
    fingerprints = ["_fp", "_len", "timestamp"]
    shared = keyed.groupBy(*fingerprints).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    keyed = keyed.join(shared.select(*fingerprints), fingerprints, "left_semi") \
        .select("partition", "offset", "timestamp", "value")
    groups = keyed.groupBy("value", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("first"))
    repeated = groups.where(F.col("copies") >= 2)
    joined = keyed.join(repeated, ["value", "timestamp"])
    later = joined.where((F.col("partition") != F.col("first.partition"))
                         | (F.col("offset") != F.col("first.offset")))
    return later.select("partition", "offset", F.col("first.partition").alias("first_partition"),
                        F.col("first.offset").alias("first_offset"), "copies")


def throughput(records: DataFrame) -> DataFrame:
    """Messages, the seconds their broker timestamps span, and the average rate."""
    stats = records.agg(F.count(F.lit(1)).alias("messages"),
                        ((F.max(F.unix_micros("timestamp")) - F.min(F.unix_micros("timestamp")))
                         / F.lit(1_000_000.0)).alias("elapsed_seconds"))
    return stats.select(
        "messages", F.coalesce("elapsed_seconds", F.lit(0.0)).alias("elapsed_seconds"),
        F.when(F.col("elapsed_seconds") > 0, F.col("messages") / F.col("elapsed_seconds"))
        .otherwise(F.lit(0.0)).alias("rate"))
