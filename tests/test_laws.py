"""Invariants of the jobs on real folders, and the detector against a plain-Python scorer."""

from __future__ import annotations

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringwatch.operators import anomaly
from ringwatch.operators import windows as W
from ringwatch.plans import calls, files, notes
from ringwatch.sources import calls as SC
from ringwatch.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _distinct_records(spark, folder, table):
    return read_table(spark, folder, table).select("topic", "partition", "offset").distinct().count()


def test_calls_and_rejects_partition_the_records(spark, folder):
    accepted = calls.ingest_calls(spark, folder)
    rejected = calls.call_rejects(spark, folder)
    assert accepted.count() + rejected.count() == _distinct_records(spark, folder, "call_messages")
    assert accepted.join(rejected, ["partition", "offset"]).count() == 0


def test_notes_and_rejects_partition_the_records(spark, folder):
    accepted = notes.ingest_notes(spark, folder)
    rejected = notes.note_rejects(spark, folder)
    assert accepted.count() + rejected.count() == _distinct_records(spark, folder, "note_messages")


def test_window_counts_sum_to_international_calls(spark, folder):
    total = calls.call_window_counts(spark, folder).agg(F.sum("calls")).first()[0]
    assert total == calls.international_calls(spark, folder).count()


def test_results_ignore_partitioning(spark, sf001):
    messages = read_table(spark, sf001, "call_messages")
    rows = []
    for parts in (1, 7):
        shuffled = messages.repartition(parts, "timestamp")
        keyed = SC.accepted(SC.parse_calls(shuffled, fields=["from_address"]))
        counts = W.window_counts(keyed.where(F.col("from_address").startswith("+")
                                             & ~F.col("from_address").startswith("+1"))
                                 .withColumn("country_prefix", F.substring("from_address", 1, 4)))
        rows.append(sorted(tuple(r) for r in anomaly.rolling_call_stats(counts).collect()))
    assert rows[0] == rows[1]


def _python_scores(counts, history=12):
    out = []
    for i, calls_now in enumerate(counts):
        tail = counts[max(0, i - history + 1):i + 1]
        n, s, q = len(tail), sum(tail), sum(c * c for c in tail)
        mean = s / n
        dev = math.sqrt(max(0.0, q / n - mean * mean)) if n >= 2 else 0.0
        upper = mean + 3.0 * dev
        out.append((mean, dev, upper, calls_now > upper and calls_now > 10))
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(1, 400), min_size=1, max_size=30))
def test_detector_matches_python_scoring(spark, counts):
    rows = [("+44", i * 300000, (i + 1) * 300000, c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "country_prefix string, window_start bigint, window_end bigint, calls bigint")
    got = sorted(anomaly.rolling_call_stats(df).collect(), key=lambda r: r.timestamp)
    for row, (mean, dev, upper, flag) in zip(got, _python_scores(counts)):
        assert (row.rolling_average, row.rolling_deviation, row.upper_bound, row.is_anomaly) == (mean, dev, upper, flag)


def test_published_notes_round_trip(spark, folder):
    rows = files.publish_notes(spark, folder, clock_ms=42).collect()
    assert rows
    for r in rows:
        body = json.loads(r.value)
        assert list(body) == ["can", "note_type", "text", "timestamp"]
        assert (body["can"], body["note_type"], body["text"], body["timestamp"]) == (r.can, r.note_type, r.text, 42)
        assert body["can"] and body["text"]


def test_requests_round_trip(spark, folder):
    requests = {(r.partition, r.offset): json.loads(r.request)
                for r in notes.encode_requests(spark, folder).collect()}
    for n in notes.ingest_notes(spark, folder).collect():
        assert requests[(n.partition, n.offset)] == {"text": n.text, "note_type": n.note_type, "can": n.can}
