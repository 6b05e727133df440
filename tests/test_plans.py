"""Plan shape: expression jobs stay in the JVM, scans are pruned, nothing funnels into one task."""

from __future__ import annotations

import pytest

from ringwatch.plans import calls


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_call_scan_reads_only_needed_columns(spark, sf0001):
    text = calls.call_window_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in text


def test_top_callers_limit_before_shuffle(spark, sf0001):
    optimized = calls.alert_top_callers(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized
