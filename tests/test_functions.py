"""Parsing, trimming and time formats in edge cases, in a session without the library's settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from ringwatch.functions import formats, json, text


def test_json_must_be_one_whole_document(spark):
    spark.conf.unset(json.REPEATED_KEYS)
    # Made-up payloads.
    good = ['{"a":1}', ' {"a":1}\n', '{"a":1,"a":2}', "[1,2]", "[]", '"x"', "null", "404", "true"]
    bad = ["", " ", "404 Not Found", '{"a":1}]', '{"a":1} x', '{"a":1}{"b":2}', "1,2", "[1],[2]", "]", '{"a":', "{} []", "x"]
    table = spark.createDataFrame([(p,) for p in good + bad], "payload string")
    got = {r[0]: r[1] for r in table.select("payload", json.parse_payload(F.col("payload")).isNotNull()).collect()}
    assert got == {p: True for p in good} | {p: False for p in bad}
    last = table.where("payload like '%2}'").select(
        F.variant_get(json.parse_payload(F.col("payload")), "$.a", "int")).where("payload not like '%b%'").first()
    assert last[0] == 2


def test_only_low_characters_are_trimmed(spark):
    cases = {"\t a b \r\n": "a b", "x  ": "x  ", "x \x85": "x \x85", "\x00\x1fy\x20": "y", " ": ""}
    table = spark.createDataFrame([(c,) for c in cases], "c string")
    assert {r[0]: r[1] for r in table.select("c", text.strip_controls(F.col("c"))).collect()} == cases


def test_local_time_in_a_session_with_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = 1_762_061_400_000  # 2025-11-02 05:30 UTC; New York repeats the hour that begins then
        table = spark.createDataFrame([(first,), (first + 3_600_000,), (1_704_567_890_000,)], "ms long")
        got = [r[0] for r in table.select(formats.local_time(F.col("ms"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2025-11-01 23:30:00.000", "2025-11-02 00:30:00.000", "2024-01-06 13:04:50.000"]
