"""Chat-model triage of spike alerts: analysis text and threat level.

The analysis is ``choices[0].message.content`` of a chat-completion reply;
a missing reply is a timeout and an unreadable one a fixed marker, so a slow
or broken chat service marks rows instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions import json as J
from ringwatch.operators.inference import call_service
from ringwatch.operators.alerts import alert_prompts

TIMEOUT_TEXT = "TIMEOUT"
PARSE_ERROR_TEXT = "Error parsing response"

# Threat levels by keyword, first match wins; anything else is LOW.
THREAT_RULES = (
    ("CRITICAL", ("critical", "severe")),
    ("HIGH", ("high risk", "suspicious")),
    ("MEDIUM", ("moderate",)),
)


def analysis_text(body: Column, doc: Column | None = None) -> Column:
    """Content of the first choice of a chat-completion body.

    ``doc`` is the parsed body when the caller has it in a column already.
    """
    doc = J.parse_payload(body) if doc is None else doc
    choices = J.member(doc, "choices")
    has_choice = F.coalesce((J.json_type(choices) == "ARRAY")
                            & (F.size(F.try_variant_get(choices, "$", "array<variant>")) > 0),
                            F.lit(False))
    content = F.variant_get(choices, "$[0].message.content", "variant")
    text = F.when(content.isNull(), F.lit("")) \
        .when(F.is_variant_null(content), F.lit("null")) \
        .otherwise(F.variant_get(content, "$", "string"))
    return F.when(body.isNull(), F.lit(TIMEOUT_TEXT)) \
        .when(F.coalesce(doc.isNotNull() & J.is_object_text(body), F.lit(False)) & has_choice, text) \
        .otherwise(F.lit(PARSE_ERROR_TEXT))


def threat_level(analysis: Column, body: Column) -> Column:
    lowered = F.lower(analysis)
    level = F.lit("LOW")
    for name, words in reversed(THREAT_RULES):
        hit = F.lit(False)
        for word in words:
            hit = hit | lowered.contains(word)
        level = F.when(hit, F.lit(name)).otherwise(level)
    return F.when(body.isNull(), F.lit("UNKNOWN")).otherwise(level)


def _parsed(df: DataFrame) -> DataFrame:
    return df.withColumn("_doc", J.parse_payload(F.col("body")))


def completion_text(completions: DataFrame) -> DataFrame:
    return _parsed(completions).select(
        "completion_id", analysis_text(F.col("body"), F.col("_doc")).alias("analysis"))


def threat_levels(completions: DataFrame) -> DataFrame:
    staged = _parsed(completions).select(
        "completion_id", "body", analysis_text(F.col("body"), F.col("_doc")).alias("analysis"))
    return staged.select("completion_id", "analysis",
                         threat_level(F.col("analysis"), F.col("body")).alias("threat_level"))


TRIAGE_COLUMNS = ["country_prefix", "timestamp", "calls", "rolling_average", "rolling_deviation",
                  "status", "analysis", "threat_level"]


def triage_replies(alerts: DataFrame, replies: DataFrame) -> DataFrame:
    """Alerts joined with their chat replies (``status``, ``body`` per alert key)."""
    joined = _parsed(alerts.join(replies, ["country_prefix", "timestamp"], "left"))
    analysed = joined.withColumn("analysis", analysis_text(F.col("body"), F.col("_doc")))
    return analysed.withColumn("threat_level", threat_level(F.col("analysis"), F.col("body"))) \
        .select(*TRIAGE_COLUMNS)


def rate_alerts(alerts: DataFrame, replies: DataFrame) -> DataFrame:
    """Key, reply id, analysis and threat level of each alert; ``replies`` has ``reply_id`` and ``body`` by alert key."""
    joined = _parsed(alerts.select("country_prefix", "timestamp").join(replies, ["country_prefix", "timestamp"], "left"))
    analysed = joined.withColumn("llm_analysis", analysis_text(F.col("body"), F.col("_doc")))
    return analysed.select("country_prefix", "timestamp", "reply_id", "llm_analysis",
                           threat_level(F.col("llm_analysis"), F.col("body")).alias("threat_level"))


def triage_with_client(alerts: DataFrame, client_factory, in_flight: int = 50,
                       timeout_s: float = 30.0) -> DataFrame:
    """Ask a live chat service about each alert (prompt built by ``alert_prompts``)."""
    requests = alert_prompts(alerts).select("country_prefix", "timestamp", "request")
    answered = call_service(requests, "request", client_factory, in_flight, timeout_s)
    return triage_replies(alerts, answered.select("country_prefix", "timestamp", "status", "body"))
