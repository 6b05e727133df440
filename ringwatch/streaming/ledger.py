"""Live call counts and spike alerts that are exact for calls in any order.

Every micro-batch adds its new calls to tables under one folder, and each
window's count is the sum of what the batches added.  A record is new if no
earlier batch holds its broker key, so copies never count twice, however late
they come.  A replayed batch overwrites what its first attempt wrote.

A window is scored once every broker partition has moved past it by the time
that late calls may take.  Partitions that have been silent for long don't
hold up the others.  The last windows of each prefix are carried from batch to
batch, so a batch reads no older ones: calls that come after their window was
scored still correct its count, and the alert is given then if one is due.  An
alert once given stands.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringwatch.operators import alerts as A
from ringwatch.operators import anomaly
from ringwatch.operators import calls as C
from ringwatch.operators.windows import window_counts
from ringwatch.sources import calls as S
from ringwatch.sources.sinks import write_message_folder
from ringwatch.sources.tables import RECORD_KEY
from ringwatch.streaming.landing import within_offsets

#: How far behind the newest message of its partition a call may arrive without delaying its alert.
LATE_MS = 3_600_000
#: How long a partition may be silent, by the clock of the job, before windows close without it.
IDLE_MS = 900_000
#: Scored windows of a prefix that late calls can still correct; as many before them are kept as their history.
CORRECTED = anomaly.HISTORY
#: Boundary that lies after every window.
END = 1 << 62
ALERT_TOPIC = "sip.alerts"

TABLES = {
    "calls": "topic string, partition int, offset long, timestamp timestamp, country_prefix string",
    "counts": "country_prefix string, window_start long, window_end long, calls long",
    # What is carried from batch to batch; each batch writes it anew.
    "windows": "country_prefix string, window_start long, window_end long, calls long, alerted boolean, settled boolean",
    "progress": "topic string, partition int, newest long, seen_at long, started long, boundary long",
    "late_calls": "topic string, partition int, offset long, timestamp timestamp, country_prefix string",
    "alerts": "country_prefix string, calls long, prev_calls long, rolling_average double, rolling_deviation double, "
              "threshold double, upper_bound double, is_anomaly boolean, timestamp long",
}


class CallLedger:
    """The tables of one job below ``path``, written by step: two for each micro-batch, the second to close it."""

    def __init__(self, spark: SparkSession, path: str, partitions: int, international: bool = True,
                 late_ms: int = LATE_MS, idle_ms: int = IDLE_MS, clock: Callable[[], float] = time.time) -> None:
        self.spark, self.path, self.partitions = spark, path.rstrip("/"), partitions
        self.international, self.late_ms, self.idle_ms, self.clock = international, late_ms, idle_ms, clock
        for name, schema in TABLES.items():  # so that the first batch finds tables to read
            self._write(spark.createDataFrame([], schema), name, -2)

    def _write(self, rows: DataFrame, name: str, step: int) -> DataFrame:
        path = f"{self.path}/{name}/step={step}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(TABLES[name]).parquet(path)

    def _steps(self, name: str) -> DataFrame:
        return self.spark.read.schema(f"{TABLES[name]}, step long").parquet(f"{self.path}/{name}")

    def table(self, name: str, before: int = END >> 1) -> DataFrame:
        """Rows of a table from the batches with a smaller id."""
        return self._steps(name).where(F.col("step") < 2 * before).drop("step")

    def _carried(self, name: str, step: int) -> DataFrame:
        """What the step before left: that of the last batch, unless it was closed."""
        before = step - 2 + step % 2
        closed = self._steps("progress").where(F.col("step") == step - 1).limit(1).count() if step % 2 == 0 else 0
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.path}/{name}/step={step - 1 if closed else before}")

    def counts(self, before: int = END >> 1) -> DataFrame:
        """Calls per prefix and window."""
        return self.table("counts", before).groupBy("country_prefix", "window_start", "window_end") \
            .agg(F.sum("calls").alias("calls"))

    def boundary(self, before: int) -> int:
        """End of the last window that can be scored after these batches, in epoch milliseconds."""
        row = self._carried("progress", 2 * before).agg(F.max("boundary")).first()
        return -END if row[0] is None else row[0]

    def _advance(self, batch: DataFrame, step: int) -> tuple[int, int]:
        """Note the newest message of each partition; the boundary before and after this batch."""
        now = int(self.clock() * 1000)
        newest = batch.groupBy("topic", "partition").agg(F.max(F.unix_millis("timestamp"))).collect()
        known = {(r.topic, r.partition): r for r in self._carried("progress", step).collect()}
        before = max([r.boundary for r in known.values()], default=-END)
        started = min([r.started for r in known.values()], default=now)
        seen = {key: (r.newest, r.seen_at) for key, r in known.items()}
        for topic, partition, time_ms in newest:
            seen[topic, partition] = (max(time_ms, seen.get((topic, partition), (time_ms,))[0]), now)
        active = [time_ms for time_ms, at in seen.values() if now - at <= self.idle_ms]
        awaited = len(seen) < self.partitions and now - started <= self.idle_ms
        after = before if awaited or not active else max(before, min(active) - self.late_ms)
        rows = [(*key, *times, started, after) for key, times in seen.items()]
        self._write(self.spark.createDataFrame(rows, TABLES["progress"]), "progress", step)
        return before, after

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch and score the windows that it closes."""
        step = 2 * batch_id
        calls = S.accepted(S.parse_calls(batch, fields=["from_address"]))
        keyed = C.international_calls(calls) if self.international else C.with_default_prefix(calls)
        earlier = self.table("calls", batch_id).where(within_offsets(batch)).select(RECORD_KEY)
        new = keyed.join(earlier, RECORD_KEY, "left_anti")
        added = self._write(new.select(*RECORD_KEY, "timestamp", "country_prefix"), "calls", step)
        counts = self._write(window_counts(added), "counts", step)
        before, after = self._advance(batch, step)
        late = F.unix_millis("timestamp") < before - F.pmod(F.lit(before), F.lit(300_000))
        self._write(added.where(late), "late_calls", step)
        fresh = counts.withColumns({"alerted": F.lit(False), "settled": F.lit(False)})
        windows = self._carried("windows", step).unionByName(fresh).groupBy("country_prefix", "window_start", "window_end").agg(
            F.sum("calls").alias("calls"), F.max("alerted").alias("alerted"), F.max("settled").alias("settled"))
        self._score(windows, after, step)

    def _score(self, windows: DataFrame, until: int, step: int) -> None:
        """Give the alerts that are due, and carry on what later batches need."""
        by_prefix = Window.partitionBy("country_prefix")
        settled_to = F.max(F.when(F.col("settled"), F.col("window_end"))).over(by_prefix)
        open_ones = windows.withColumn("settled_to", settled_to).where(
            ~F.col("alerted") & (F.col("window_end") > F.coalesce("settled_to", F.lit(-END))))
        found = anomaly.anomalies(anomaly.rolling_call_stats(windows.where(F.col("window_end") <= until))).join(
            open_ones.select("country_prefix", F.col("window_end").alias("timestamp")), ["country_prefix", "timestamp"], "left_semi")
        alerts = self._write(found, "alerts", step)
        write_message_folder(A.alert_messages(alerts), f"{self.path}/messages/step={step}", ALERT_TOPIC)

        given = alerts.select("country_prefix", F.col("timestamp").alias("window_end"), F.lit(True).alias("given"))
        scored = F.col("window_end") <= until
        newest_first = F.row_number().over(by_prefix.orderBy(F.desc("scored"), F.desc("window_end")))
        ranked = (windows.join(given, ["country_prefix", "window_end"], "left").withColumn("scored", scored)
                  .withColumn("rank", F.when(F.col("scored"), newest_first))
                  .withColumn("last", F.max("rank").over(by_prefix)))
        kept = CORRECTED + anomaly.HISTORY
        cut = F.coalesce((F.col("last") > kept) & (F.col("rank") > CORRECTED), F.lit(False))
        self._write(ranked.where(f"rank is null or rank <= {kept}").select(
            "country_prefix", "window_start", "window_end", "calls",
            (F.col("alerted") | F.coalesce("given", F.lit(False))).alias("alerted"), (F.col("settled") | cut).alias("settled")),
            "windows", step)

    def close(self) -> None:
        """Score the windows that are still open, once the topic has ended; it may go on later."""
        step = self._steps("progress").agg(F.max("step")).first()[0]
        last = step if step is not None and step % 2 == 0 else None
        if last is None:
            return
        self._write(self._carried("progress", last + 1), "progress", last + 1)
        self._score(self._carried("windows", last + 1), END, last + 1)


def run_ledger(messages: DataFrame, ledger: CallLedger, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the ledger's tables up to date with a stream of call messages."""
    writer = messages.writeStream.foreachBatch(ledger.add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
