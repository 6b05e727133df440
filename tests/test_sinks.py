"""Message sinks: broker-layout folders and Kafka producer options."""

from __future__ import annotations

import tempfile

from ringwatch.sources.sinks import kafka_options, write_message_folder


def test_kafka_options_wait_for_all_replicas():
    options = kafka_options("broker:9092", "customer.notes")
    assert options == {"kafka.bootstrap.servers": "broker:9092", "topic": "customer.notes", "kafka.acks": "all"}


def test_message_folder_layout(spark):
    out = tempfile.mkdtemp(prefix="messages-") + "/topic"
    df = spark.createDataFrame([("k1", '{"a":1}'), (None, "x")], "key string, value string")
    write_message_folder(df, out, "t", key="key")
    write_message_folder(df, out, "t", key="key")
    rows = {(r.key, r.value, r.topic) for r in spark.read.parquet(out).collect()}
    assert rows == {(b"k1", b'{"a":1}', "t"), (None, b"x", "t")}
