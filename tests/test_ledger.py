"""The live ledger equals the batch jobs for calls in any order, with copies and across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ringwatch.operators.anomaly import anomalies, rolling_call_stats
from ringwatch.plans import calls
from ringwatch.sources.tables import read_table
from ringwatch.streaming import ledger as LG


def batch(spark, *rows, number="+4420"):
    """Made-up calls: partition, offset, minutes after the epoch, and how many of them with the next offsets."""
    data = [(b'{"from_address":"%s"}' % number.encode(), "t", p, o + i, m * 60)
            for p, o, m, *times in rows for i in range(*(times or [1]))]
    return spark.createDataFrame(data, "value binary, topic string, partition int, offset long, s long").select(
        F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
        F.timestamp_seconds("s").alias("timestamp"))


def test_call_behind_a_scored_window_counts_and_is_listed(spark):
    ledger = LG.CallLedger(spark, tempfile.mkdtemp(prefix="ledger-"), 2, late_ms=0)
    ledger.add(batch(spark, (0, 1, 1), (0, 2, 30)), 0)
    assert ledger.boundary(1) < 0  # the other partition may still hold anything
    ledger.add(batch(spark, (1, 1, 20)), 1)
    late = batch(spark, (1, 2, 2), (1, 3, 21))
    ledger.add(late, 2)
    ledger.add(late, 2)  # replayed after a failure
    assert [r["offset"] for r in ledger.table("late_calls").collect()] == [2]
    assert {r["window_start"] // 60_000: r["calls"] for r in ledger.counts().collect()} == {0: 2, 20: 2, 30: 1}


def test_silent_partitions_do_not_hold_up_alerts(spark):
    now = [0.0]
    ledger = LG.CallLedger(spark, tempfile.mkdtemp(prefix="ledger-"), 3, late_ms=0, idle_ms=60_000, clock=lambda: now[0])
    calm = [(0, 100 * i, 5 * i, 2) for i in range(12)]
    ledger.add(batch(spark, *calm, (0, 5000, 60, 90), (1, 1, 3)), 0)
    now[0] = 30.0
    ledger.add(batch(spark, (0, 9000, 66)), 1)
    assert ledger.table("alerts").count() == 0  # one partition has stopped, another never came
    now[0] = 100.0
    ledger.add(batch(spark, (0, 9001, 67)), 2)
    assert [(r["timestamp"], r["calls"]) for r in ledger.table("alerts").collect()] == [(65 * 60_000, 90)]
    ledger.add(batch(spark, (1, 2, 4)), 3)  # the silent one goes on where it stopped
    assert ledger.boundary(4) == ledger.boundary(3) and ledger.table("alerts").count() == 1


def test_late_calls_raise_the_alert_that_is_due(spark):
    ledger = LG.CallLedger(spark, tempfile.mkdtemp(prefix="ledger-"), 1, late_ms=0)
    for i in range(4):  # ten windows in each batch
        ledger.add(batch(spark, *[(0, 100 * k, 5 * k, 2) for k in range(10 * i, 10 * i + 10)]), i)
    assert ledger._carried("windows", 8).count() <= 26 and ledger.table("alerts").count() == 0
    ledger.add(batch(spark, (0, 9000, 5 * 32, 70)), 4)
    ledger.close()
    ledger.add(batch(spark, (0, 9900, 5 * 40, 2), (0, 9902, 5 * 41, 2)), 5)
    ledger.close()
    alerts = ledger.table("alerts")
    want = anomalies(rolling_call_stats(ledger.counts())).select(alerts.columns)
    assert alerts.count() == 1 and alerts.collect() == want.collect()
