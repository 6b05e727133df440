"""Message sinks: a folder of broker-layout parquet files, or a Kafka topic.

Both take a DataFrame with ``value`` (string or binary) and an optional
``key``; the folder sink writes the same columns Kafka would carry, so a job
can be pointed at either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

KAFKA_ACKS = "all"


def as_messages(df: DataFrame, topic: str, key: str | None = None, value: str = "value") -> DataFrame:
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), F.col(value).cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))


def write_message_folder(df: DataFrame, path: str, topic: str, key: str | None = None,
                         value: str = "value", mode: str = "overwrite") -> None:
    """Write messages as parquet (key, value, topic); overwrite keeps reruns idempotent."""
    as_messages(df, topic, key, value).write.mode(mode).parquet(path)


def kafka_options(servers: str, topic: str, acks: str = KAFKA_ACKS) -> dict[str, str]:
    """Producer options; ``acks=all`` waits for every in-sync replica."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": acks}


def write_kafka(df: DataFrame, servers: str, topic: str, key: str | None = None,
                value: str = "value", acks: str = KAFKA_ACKS) -> None:
    """Publish to Kafka (needs the Kafka connector on the classpath)."""
    writer = as_messages(df, topic, key, value).drop("topic").write.format("kafka")
    for k, v in kafka_options(servers, topic, acks).items():
        writer = writer.option(k, v)
    writer.save()


def write_kafka_stream(df: DataFrame, servers: str, topic: str, checkpoint: str, key: str | None = None,
                       value: str = "value", trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream to Kafka as its rows come (needs the Kafka connector on the classpath)."""
    writer = as_messages(df, topic, key, value).drop("topic").writeStream.format("kafka") \
        .options(**kafka_options(servers, topic)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
