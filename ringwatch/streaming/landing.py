"""Landing raw messages once into a persistent table keyed by (topic, partition, offset).

A load inserts only records whose key is not in the table yet, so reloading a
batch, loading overlapping dumps or resuming an interrupted load adds nothing
twice; producer retries (same bytes, new offset) are different records and
stay.  The table is partitioned by topic and broker partition, and a load
reads back only the offset range it touches in each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringwatch.sources.tables import MESSAGE_COLUMNS, RECORD_KEY


def within_offsets(batch: DataFrame) -> Column:
    """True for records within the offsets that the batch spans in each broker partition."""
    # One row per (topic, partition) in the batch: bounded by the broker's partitions.
    ranges = batch.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    touched = F.lit(False)
    for r in ranges:
        touched |= ((F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
                    & F.col("offset").between(r["lo"], r["hi"]))
    return touched


def existing_keys(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame | None:
    """Record keys of a table within the offsets that the batch spans; None if there is no table yet."""
    try:
        table = spark.read.parquet(table_path)
    except Exception as exc:  # the first load finds no table
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return table.where(within_offsets(batch)).select(*RECORD_KEY)


def land_messages(batch: DataFrame, table_path: str) -> int:
    """Insert the batch's new records into the message table; returns rows inserted."""
    spark = batch.sparkSession
    records = batch.select(*MESSAGE_COLUMNS).dropDuplicates(RECORD_KEY)
    present = existing_keys(spark, table_path, records)
    fresh = records if present is None else records.join(present, RECORD_KEY, "left_anti")
    fresh = fresh.persist()
    try:
        count = fresh.count()
        if count:
            fresh.write.mode("append").partitionBy("topic", "partition").parquet(table_path)
    finally:
        fresh.unpersist()
    return count


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*MESSAGE_COLUMNS)


def run_landing(messages: DataFrame, table_path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Land a message stream continuously; every micro-batch is an idempotent load."""
    writer = (messages.writeStream.foreachBatch(lambda df, _id: land_messages(df, table_path))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
