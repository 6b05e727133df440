"""Laws of the reports at sf0.01 and on odd rows, and plain recounts of their rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from ringwatch.plans import calls, files, notes, reports, triage
from ringwatch.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_account_activity(spark, folder):
    want = defaultdict(Counter)
    for r in notes.ingest_notes(spark, folder).select("can", "note_type", "timestamp").collect():
        want[r["can"], r["timestamp"] // 86_400_000 * 86_400_000][r["note_type"]] += 1
    got = reports.note_account_activity(spark, folder).collect()
    assert {(r["can"], r["day_start"]): [tuple(t) for t in r["note_types"]] for r in got} == {
        k: sorted(v.items()) for k, v in want.items()}
    assert all(r["notes"] == sum(t["notes"] for t in r["note_types"]) for r in got)


def test_all_notes_are_merged_by_account_and_text(spark, folder):
    controls = "".join(map(chr, range(33)))
    landed = {r["path"]: r["arrived"] for r in read_table(spark, folder, "note_lines").select("path", "arrived").collect()}
    sent = {(r["partition"], r["offset"]): r["timestamp"] for r in read_table(spark, folder, "note_messages").collect()}
    sources = [notes.ingest_notes, files.parse_note_lines, files.clean_notes, files.conform_notes]
    want = defaultdict(lambda: ([0, 0, 0, 0], set(), []))
    for i, source in enumerate(sources):
        for r in source(spark, folder).collect():
            can, kind, text = ((r[c] or "").replace('"', "").strip(controls) for c in ("can", "note_type", "text"))
            if can and text:
                copies, kinds, seen = want[can, text]
                copies[i] += 1
                kinds.add(kind or "UNKNOWN")
                seen.append(landed[r["path"]] if i else sent[r["partition"], r["offset"]])
    got = {(r["can"], r["text"]): tuple(r)[2:] for r in reports.all_notes(spark, folder).collect()}
    assert got == {note: (sorted(kinds - {"UNKNOWN"}) or ["UNKNOWN"], *copies, min(seen))
                   for note, (copies, kinds, seen) in want.items()}


def test_caller_profiles(spark, folder):
    want = defaultdict(list)
    to = {(r["partition"], r["offset"]): r["to_address"] for r in calls.ingest_calls(spark, folder).collect()}
    for r in calls.international_calls(spark, folder).collect():
        want[r["from_address"]].append((r["timestamp"], to[r["partition"], r["offset"]]))
    got = reports.caller_profiles(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        made = want[r["from_address"]]
        windows = Counter(int(t.timestamp()) // 300 for t, _ in made)
        assert tuple(r)[1:] == (len(made), len({n for _, n in made} - {None}), len(windows), max(windows.values()),
                                min(t for t, _ in made), max(t for t, _ in made))


def test_alerts_by_arrival(spark, folder):
    newest, arrived = {}, {}
    records = read_table(spark, folder, "call_messages").select("partition", "offset", "timestamp").distinct()
    for partition, offset, at in sorted(records.collect()):
        newest[partition] = arrived[partition, offset] = max(at, newest.get(partition, at))
    prefixed = calls.international_calls(spark, folder).collect()
    want = Counter((r["country_prefix"], int(arrived[r["partition"], r["offset"]].timestamp()) // 300) for r in prefixed)
    got = reports.call_anomalies_by_arrival(spark, folder).collect()
    assert got and all(r["calls"] == want[r["country_prefix"], r["timestamp"] // 300_000 - 1] for r in got)


def test_late_calls(spark, folder):
    rows = reports.late_call_effect(spark, folder).collect()
    full = {(r["country_prefix"], r["timestamp"], r["calls"]) for r in calls.call_anomalies(spark, folder).collect()}
    assert {(r["country_prefix"], r["timestamp"], r["calls"]) for r in rows if r["is_anomaly"]} == full
    assert all(r["on_time_calls"] <= r["calls"] for r in rows)
    never = reports.late_call_effect(spark, folder, bound_ms=10**12).collect()
    assert all(r["on_time_calls"] == r["calls"] and r["on_time_anomaly"] for r in never) and len(never) == len(full)


def test_unpublished_notes(spark, folder):
    topic = {(r["can"], r["note_type"], r["text"]) for r in notes.ingest_notes(spark, folder).collect()}
    exported = files.clean_notes(spark, folder).select("path", "line_number", "can", "note_type", "text").collect()
    assert sorted(reports.unpublished_notes(spark, folder).collect()) == sorted(r for r in exported if tuple(r)[2:] not in topic)


def test_backtest(spark, folder):
    rows = {(r["history"], r["factor"]): r for r in reports.detector_backtest(spark, folder).collect()}
    live = calls.call_anomalies(spark, folder).collect()
    assert len(rows) == 9 and rows[12, 3.0]["alerts"] == len(live)
    assert rows[12, 3.0]["calls"] == sum(r["calls"] for r in live)
    assert all(rows[h, 2.0]["alerts"] >= rows[h, 2.5]["alerts"] >= rows[h, 3.0]["alerts"] for h in (6, 12, 24))


def test_alerts_are_rated_by_their_own_replies(spark, folder):
    own = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/alert_replies.parquet").withColumn("ms", F.unix_millis("window_end")).collect():
        own[r["country_prefix"], r["ms"]].append((r["reply_id"], r["body"]))
    rated = triage.rate_alerts(spark, folder).collect()
    assert len(rated) == calls.call_anomalies(spark, folder).count()
    for r in rated:
        reply_id, body = min(own.get((r["country_prefix"], r["timestamp"]), [(None, None)]), key=lambda x: x[0] or 0)
        assert r["reply_id"] == reply_id
        assert (r["llm_analysis"] == "TIMEOUT" and r["threat_level"] == "UNKNOWN") == (body is None)
    by_key = {(r["country_prefix"], r["timestamp"]): r["llm_analysis"] for r in rated}
    assert {(r["country_prefix"], r["timestamp"]): r["analysis"] for r in triage.triage_alerts(spark, folder).collect()} == by_key


def test_call_incidents(spark, sf001):
    rated = {(r.country_prefix, r.timestamp): r.threat_level for r in triage.rate_alerts(spark, sf001).collect()}
    calls_of = defaultdict(list)
    for r in calls.international_calls(spark, sf001).select(
            "country_prefix", "from_country_code", "from_address", F.unix_millis("timestamp").alias("ms")).collect():
        calls_of[r.country_prefix, r.ms // 300_000 * 300_000 + 300_000].append(r)
    by_country = defaultdict(list)
    for prefix, end in rated:
        codes = Counter(r.from_country_code for r in calls_of[prefix, end] if r.from_country_code is not None)
        by_country[min(codes, key=lambda c: (-codes[c], c), default=None)].append((end, prefix))
    want = set()
    for code, alerts in by_country.items():
        runs = []
        for end, prefix in sorted(alerts):
            if not runs or end - runs[-1][-1][0] > 300_000:
                runs.append([])
            runs[-1].append((end, prefix))
        for run in runs:
            rows = [r for end, prefix in run for r in calls_of[prefix, end]]
            level = min((rated[prefix, end] for end, prefix in run), key=["CRITICAL", "HIGH", "MEDIUM", "LOW", "UNKNOWN"].index)
            want.add((code, run[0][0] - 300_000, run[-1][0], len(run), tuple(sorted({p for _, p in run})), len(rows),
                      len({r.from_address for r in rows}), level))
    got = [(*r[:4], tuple(r[4]), *r[5:]) for r in reports.call_incidents(spark, sf001).collect()]
    assert len(got) == len(want) > 0 and set(got) == want
