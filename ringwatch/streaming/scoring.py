"""Sending every raw message of a topic to a model service and forwarding its answers.

Answers are kept in a journal, keyed by broker record, before any is
forwarded.  A record in the journal is never sent to the service again: not
as a copy, not after a restart, and not when a micro-batch is replayed because
forwarding failed.  Each micro-batch forwards what the journal holds of it and
replaces what an earlier attempt had forwarded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringwatch.functions import json as J
from ringwatch.operators.enrichment import forwarded_answer
from ringwatch.operators.inference import IN_FLIGHT, TIMEOUT_S, call_service
from ringwatch.sources.sinks import write_message_folder
from ringwatch.sources.tables import RECORD_KEY
from ringwatch.streaming.landing import existing_keys

JOURNAL = "topic string, partition int, offset long, status int, result string"

#: Takes records (key and ``value``) and adds what the service says: ``input, status, body, error``.
Service = Callable[[DataFrame], DataFrame]
#: Takes the messages of a micro-batch (``result``) and its id.
Publish = Callable[[DataFrame, int], None]


def live_service(client_factory: Callable[[], Callable], in_flight: int = IN_FLIGHT, timeout_s: float = TIMEOUT_S) -> Service:
    """A service behind a client, which gets each message as it is (see ``call_service``)."""
    def ask(records: DataFrame) -> DataFrame:
        requests = records.select(*RECORD_KEY, J.payload_text(F.col("value")).alias("input"))
        return call_service(requests, "input", client_factory, in_flight, timeout_s)

    return ask


def message_folders(path: str, topic: str) -> Publish:
    """Publishes unkeyed messages into one folder per micro-batch below ``path``."""
    return lambda messages, batch_id: write_message_folder(messages, f"{path}/batch_id={batch_id}", topic, value="result")


def score_batch(service: Service, journal: str, publish: Publish) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: ask about the records that the journal lacks, then publish the batch's answers."""
    def write(batch: DataFrame, batch_id: int) -> None:
        records = batch.where("value is not null").select(*RECORD_KEY, "value").dropDuplicates(RECORD_KEY)
        known = existing_keys(batch.sparkSession, journal, records)
        new = records if known is None else records.join(known, RECORD_KEY, "left_anti")
        own = f"{journal}/batch_id={batch_id}"
        service(new).select(*RECORD_KEY, "status", forwarded_answer().alias("result")).write.mode("append").parquet(own)
        publish(batch.sparkSession.read.schema(JOURNAL).parquet(own).select("result"), batch_id)

    return write


def run_score_topic(messages: DataFrame, service: Service, journal: str, publish: Publish, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Score a stream of raw messages; with the same journal and checkpoint it goes on where it stopped."""
    writer = messages.writeStream.foreachBatch(score_batch(service, journal, publish)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
