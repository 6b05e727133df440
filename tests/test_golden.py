"""Worked examples of the detector and of row-level parsing and formatting rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ringwatch.functions.formats import local_time, two_decimals
from ringwatch.operators import alerts as A
from ringwatch.operators import anomaly
from ringwatch.operators import calls as C
from ringwatch.operators import metrics as M
from ringwatch.operators import notes as N
from ringwatch.operators import summaries as SUM
from ringwatch.operators import triage as TR
from ringwatch.sources import calls as SC
from ringwatch.sources import notes as SN
from ringwatch.sources import note_files as NF

TS = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


def messages(spark, values, topic="t"):
    rows = [(None, v if v is None or isinstance(v, bytes) else v.encode(), topic, 0, i, TS)
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")


def series_counts(spark, counts, prefix="+861"):
    rows = [(prefix, i * 300000, (i + 1) * 300000, c) for i, c in enumerate(counts)]
    return spark.createDataFrame(
        rows, "country_prefix string, window_start bigint, window_end bigint, calls bigint")


# Series of counts in window order and the expected scores of the last window.
DETECTOR_CASES = [
    ([45, 42, 48, 50, 43, 46, 44, 47, 49, 45, 43, 150], 54.333333, 28.943431, 141.163628, True),
    ([50], 50.0, 0.0, 50.0, False),
    ([5] * 8 + [1000], 115.555556, 312.698332, 1053.650552, False),
    ([5] * 9 + [100], 14.5, 28.5, 100.0, False),
    ([1] * 9 + [20], 2.9, 5.7, 19.999999999999996, True),
    ([5] * 10 + [100], 13.636364, 27.310580, 95.568103, True),
    ([1] * 11 + [10], 1.75, 2.487469, 9.212406, False),
    ([1] * 11 + [11], 1.833333, 2.763854, 10.124895, True),
    ([20] * 12, 20.0, 0.0, 20.0, False),
    ([20] * 11 + [21], 20.083333, 0.276385, 20.912490, True),
    ([5] * 11 + [100, 100], 20.833333, 35.404410, 127.046562, False),
    ([1000] + [5] * 11 + [100], 12.916667, 26.256613, 91.686505, True),
]


@pytest.mark.parametrize("counts,mean,dev,bound,flag", DETECTOR_CASES)
def test_detector_scores_last_window(spark, counts, mean, dev, bound, flag):
    stats = anomaly.rolling_call_stats(series_counts(spark, counts)).orderBy("timestamp").collect()
    last = stats[-1]
    assert last.rolling_average == pytest.approx(mean, abs=1e-6)
    assert last.rolling_deviation == pytest.approx(dev, abs=1e-6)
    assert last.upper_bound == pytest.approx(bound, abs=1e-6)
    assert last.is_anomaly is flag
    assert stats[0].prev_calls == 0
    if len(counts) > 1:
        assert last.prev_calls == counts[-2]


def test_exact_tie_keeps_double_rounding(spark):
    stats = anomaly.rolling_call_stats(series_counts(spark, [1] * 9 + [20])).collect()
    last = max(stats, key=lambda r: r.timestamp)
    assert last.upper_bound == 19.999999999999996


def test_no_alert_before_tenth_window(spark):
    counts = series_counts(spark, [1] * 8 + [500, 1, 1, 1])
    alerts = anomaly.anomalies(anomaly.rolling_call_stats(counts)).collect()
    assert alerts == []


def test_residual_variant_needs_two_windows(spark):
    rows = anomaly.residual_anomalies(series_counts(spark, [100])).collect()
    assert rows == []
    flagged = anomaly.residual_anomalies(series_counts(spark, [1] * 11 + [50])).collect()
    assert [r.calls for r in flagged] == [50]


def test_prefix_rules(spark):
    df = spark.createDataFrame([(a,) for a in ["+861234567890", "+7", "+13065550100", "anonymous",
                                               None, " +44123", "0044123", "+", "+44"]],
                               "from_address string")
    kept = C.international_calls(df).collect()
    assert sorted(r.country_prefix for r in kept) == sorted(["+861", "+7", "+", "+44"])
    defaulted = {r.from_address: r.country_prefix for r in C.with_default_prefix(df).collect()}
    assert defaulted[None] == "+000"
    assert defaulted["anonymous"] == "anon"


def test_severity_rule(spark):
    df = spark.createDataFrame([(150, 79.4), (150, 70.0), (150, 80.0)], "calls long, upper_bound double")
    got = [r[0] for r in df.select(A.severity(F.col("calls"), F.col("upper_bound"))).collect()]
    assert got == ["WARNING", "CRITICAL", "WARNING"]


def test_two_decimals_rounds_half_up_from_shortest_form(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.005,), (19.999999999999996,)], "x double")
    assert [r[0] for r in df.select(two_decimals(F.col("x"))).collect()] == ["0.13", "2.68", "1.01", "20.00"]


def test_alert_message_keys_and_types(spark):
    alert = spark.createDataFrame(
        [("+861", 150, 45, 54.333333, 28.943431, 86.830293, 141.163628, True, 1704567890000)],
        ", ".join(f"{c} {t}" for c, t in zip(anomaly.ALERT_COLUMNS, [
            "string", "bigint", "bigint", "double", "double", "double", "double", "boolean", "bigint"])))
    row = A.alert_messages(alert).collect()[0]
    body = json.loads(row.value)
    assert list(body) == ["country_prefix", "calls", "prev_calls", "rolling_average", "rolling_deviation",
                          "threshold", "upper_bound", "is_anomaly", "timestamp", "severity"]
    assert body["rolling_average"] == "54.33" and body["calls"] == 150 and body["is_anomaly"] is True
    assert row.severity == "WARNING"


def test_local_time_in_regina(spark):
    df = spark.createDataFrame([(1704567890000,)], "ms bigint")
    assert df.select(local_time(F.col("ms"))).first()[0] == "2024-01-06 13:04:50.000"
    assert df.select(local_time(F.col("ms"), with_zone=True)).first()[0] == \
        "2024-01-06 13:04:50.000 America/Regina"
    assert df.select(local_time(F.col("ms"), "UTC", "HH:mm:ss")).first()[0] == "19:04:50"


def test_call_ingestion_and_rejects(spark):
    # Made up for the test, including deliberately broken and non-UTF-8 payloads.
    values = ['{"from_address":"+44","from_country_dialing_code":"44","x":{"a":1},"from_location":{"q":1}}',
              " {} ", "[1]", "null", "", None, "{bad", "INVITE sip:a", b"\xff{}", '{"to_country_dialing_code":1.5}']
    msgs = messages(spark, values)
    calls = {r.offset: r for r in SC.ingest_calls(msgs).collect()}
    rejects = {r.offset: r.reason for r in SC.call_rejects(msgs).collect()}
    assert set(calls) == {0, 1, 9}
    assert calls[0].from_address == "+44" and calls[0].from_country_dialing_code == 44
    assert calls[0].from_location is None
    assert calls[9].to_country_dialing_code is None
    assert rejects == {2: "not_object", 3: "not_object", 4: "empty", 5: "empty", 6: "not_json",
                       7: "not_json", 8: "not_json"}


def test_note_parsing_defaults(spark):
    # Made-up note messages for the test, some deliberately malformed.
    values = ['{"can":7,"note_type":null,"text":"x","timestamp":5}',
              '{"can":"7","text":"x"}', "{bad",
              '{"can":null,"note_type":"A","text":"x"}',
              '{"can":"1","note_type":"B","text":"y","timestamp":"123"}',
              '{"can":"1","note_type":"B","text":"y","timestamp":"12a"}',
              '{"can":"1","note_type":"B","text":"","timestamp":1,"metadata":{"source":"s","row_index":3,"generation_time":9}}',
              "[]"]
    msgs = messages(spark, values)
    notes = {r.offset: r for r in SN.ingest_notes(msgs).collect()}
    rejects = {r.offset: r.reason for r in SN.note_rejects(msgs).collect()}
    assert (notes[0].can, notes[0].note_type, notes[0].text, notes[0].timestamp) == ("7", "UNKNOWN", "x", 5)
    assert (notes[3].can, notes[3].note_type) == ("null", "A")
    assert notes[3].timestamp == int(TS.timestamp() * 1000)
    assert notes[4].timestamp == 123 and notes[5].timestamp == 0
    assert (notes[6].meta_source, notes[6].meta_row_index, notes[6].meta_generation_time) == ("s", 3, 9)
    assert rejects == {1: "missing_field", 2: "not_json", 7: "not_object"}


def test_validate_requests(spark):
    df = spark.createDataFrame([(0, 0, None, None, ""), (0, 1, "c", "T", "   "), (0, 2, "c", "T", "x "),
                                (0, 3, "c", "T", " \t\n")],
                               "partition int, offset bigint, can string, note_type string, text string")
    got = {r.offset: (r.status, r.can, r.note_type) for r in N.validate_requests(df).collect()}
    assert got == {0: (422, "", "UNKNOWN"), 1: (400, "c", "T"), 2: (200, "c", "T"), 3: (400, "c", "T")}


def test_summaries_and_classification(spark):
    # Made-up call-topic traffic for the test, including broken JSON.
    values = ["{}", "INVITE sip:a", "{bad", '  {"x":', '{"b": 1, "a": 2}', "hello", "",
              '{"from_address":"+44","to_address":null,"from_location":"Leeds","to_location":"Regina"}']
    msgs = messages(spark, values).select("partition", "offset", "value")
    summaries = {r.offset: r.summary for r in SUM.summarize_calls(msgs).collect()}
    assert summaries[0] == "CALL: Unknown (Unknown Location) -> Unknown (Unknown Location) [Zone: Unknown Zone]"
    assert summaries[1] == "NON-JSON: INVITE sip:a"
    assert 2 not in summaries and 3 not in summaries
    labels = {r.offset: r.label for r in SUM.classify_messages(msgs).collect()}
    assert labels[4] == 'JSON Message: {"b":1,"a":2}'
    assert labels[5] == "String Message: hello"
    assert labels[6] == "JSON Message: "
    assert labels[2] == "String Message: {bad"
    strict = {r.offset: r.summary for r in SUM.strict_call_summaries(msgs).collect()}
    assert strict == {7: "CALL: +44 (Leeds) -> null (Regina)"}


def test_latency_median_is_upper_middle(spark):
    df = spark.createDataFrame([(200, v) for v in (10, 20, 30, 40)] + [(500, 7)],
                               "status int, latency_ms bigint")
    got = {r.status: r for r in M.latency_summary(df).collect()}
    assert (got[200].avg_ms, got[200].median_ms, got[200].requests) == (25.0, 30, 4)
    assert got[500].median_ms == 7


def test_threat_levels_and_completion_text(spark):
    # Made-up chat-completion replies for the test, some deliberately unreadable.
    bodies = [json.dumps({"choices": [{"message": {"content": c}}]}) for c in
              ("not critical", "Suspicious, moderate", "fine")] + [
        None, "rate limited", json.dumps({"choices": []}), json.dumps({"choices": [{"message": {}}]}),
        json.dumps({"choices": [{"message": {"content": None}}]})]
    df = spark.createDataFrame(list(enumerate(bodies)), "completion_id bigint, body string")
    got = {r.completion_id: (r.analysis, r.threat_level) for r in TR.threat_levels(df).collect()}
    assert got[0] == ("not critical", "CRITICAL")
    assert got[1] == ("Suspicious, moderate", "HIGH")
    assert got[2] == ("fine", "LOW")
    assert got[3] == ("TIMEOUT", "UNKNOWN")
    assert got[4] == ("Error parsing response", "LOW")
    assert got[5] == ("Error parsing response", "LOW")
    assert got[6] == ("", "LOW")
    assert got[7] == ("null", "LOW")


def test_inbox_line_parsing(spark):
    # Made-up CSV lines for the test, some deliberately malformed.
    lines = [b'1,BILLING,"a, b"', b"2", b"CAN,TYPE,TEXT", b"CAN_000001,SALES,hi", b"", b'3,,"x ""y"""\r',
             b'4,T,"unclosed, cell']
    df = spark.createDataFrame(
        [("inbox/f.csv", i + 1, TS, line) for i, line in enumerate(lines)],
        "path string, line_number bigint, arrived timestamp, line binary")
    got = {r.line_number: (r.can, r.note_type, r.text) for r in NF.parse_note_lines(df).collect()}
    assert got == {1: ("1", "BILLING", "a, b"), 2: ("2", "UNKNOWN", ""), 4: ("CAN_000001", "SALES", "hi"),
                   5: ("", "UNKNOWN", ""), 6: ("3", "UNKNOWN", "x y"), 7: ("4", "T", "unclosed, cell")}


def test_clean_notes_rules(spark):
    df = spark.createDataFrame(
        [("e", 2, "1", None, ' say "hi" '), ("e", 3, "", "T", "x"), ("e", 4, "2", '""', "\t y\r"),
         ("e", 5, "3", "T", '""')],
        "path string, line_number bigint, can string, note_type string, text string")
    got = {r.line_number: (r.can, r.note_type, r.text) for r in NF.clean_notes(df).collect()}
    assert got == {2: ("1", "UNKNOWN", "say hi"), 4: ("2", "UNKNOWN", "y")}


def test_log_lines(spark):
    from ringwatch.operators import describe as DESC

    calls_df = spark.createDataFrame([("+861", None, "CN", "c-1", TS)],
                                     "from_address string, to_address string, from_country_code string, "
                                     "call_id string, timestamp timestamp")
    assert DESC.call_lines(calls_df).first().line == \
        "SipCall{from=+861, to=null, from_country_code=CN, callId=c-1}"
    assert DESC.stamped_call_lines(calls_df).first().line.startswith("[2026-03-01 18:00:00.000] SipCall{")
    alert = spark.createDataFrame([("+861", 150, 54.333, 28.9434, 141.1636, True)],
                                  "country_prefix string, calls bigint, rolling_average double, "
                                  "rolling_deviation double, upper_bound double, is_anomaly boolean")
    assert DESC.alert_lines(alert).first().line == \
        "Alert{prefix=+861, calls=150, avg=54.33, stdDev=28.94, upperBound=141.16, isAnomaly=true}"
    counts = series_counts(spark, [12])
    assert DESC.window_lines(counts).first().line == \
        "Window[1969-12-31 18:00:00.000 to 1969-12-31 18:05:00.000] +861: 12 calls"
