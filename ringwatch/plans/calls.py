"""Call-topic jobs: ingestion, filters, window counts and the spike detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.operators import alerts as A
from ringwatch.operators import anomaly
from ringwatch.operators import calls as C
from ringwatch.operators import delivery as D
from ringwatch.operators import describe as DESC
from ringwatch.operators import summaries as SUM
from ringwatch.operators import windows as W
from ringwatch.sources import calls as S
from ringwatch.sources.tables import distinct_records, read_table

CALLS = "call_messages"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CALLS, spread=True)


def ingest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed call table: one row per distinct JSON-object call message."""
    return S.ingest_calls(_messages(spark, data_dir))


def call_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined call messages with the reason they are not calls."""
    return S.call_rejects(_messages(spark, data_dir))


def _calls(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """Distinct call records with only the payload fields a job needs."""
    return S.accepted(S.parse_calls(_messages(spark, data_dir),
                                    fields=sorted(set(fields) | {"from_address"})))


def _international(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    return C.international_calls(_calls(spark, data_dir, fields))


def international_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls from numbers starting with '+' but not '+1', with their 4-character prefix."""
    intl = _international(spark, data_dir, ["from_country_code", "call_id"])
    return intl.select("partition", "offset", "timestamp", "from_address",
                       "from_country_code", "call_id", "country_prefix")


def terminating_volte_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """International calls terminating through a VoLTE provider."""
    intl = _international(spark, data_dir, ["direction", "service_provider"])
    return C.terminating_volte_calls(intl).select(
        "partition", "offset", "timestamp", "from_address", "country_prefix", "direction",
        "service_provider")


def exclude_countries(spark: SparkSession, data_dir: str, codes=C.EXCLUDED_COUNTRIES) -> DataFrame:
    """Calls with a known origin country outside the exclusion list."""
    calls = _calls(spark, data_dir, ["from_country_code"])
    return C.exclude_countries(calls, codes).select(
        "partition", "offset", "timestamp", "from_address", "from_country_code")


def _international_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct international call records, narrowed to what counting needs."""
    return _international(spark, data_dir, []).select(
        "topic", "partition", "offset", "timestamp", "country_prefix", "from_address")


def call_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """International calls per prefix and 5-minute window."""
    return W.window_counts(_international_keys(spark, data_dir))


def rolling_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty prefix window scored against its last 12 windows."""
    return anomaly.rolling_call_stats(call_window_counts(spark, data_dir))


def call_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship detector: windows whose count spikes over mean + 3 deviations."""
    return anomaly.anomalies(rolling_call_stats(spark, data_dir))


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector variant scoring the sample deviation of residuals."""
    return anomaly.residual_anomalies(call_window_counts(spark, data_dir))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert-topic JSON messages of the flagship alerts."""
    return A.alert_messages(call_anomalies(spark, data_dir))


def alert_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert window ends as America/Regina wall-clock time."""
    return A.alert_local_times(call_anomalies(spark, data_dir))


def alert_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat-model threat-analysis requests for the flagship alerts."""
    return A.alert_prompts(call_anomalies(spark, data_dir))


def call_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's log line for every international window count."""
    return W.count_lines(call_window_counts(spark, data_dir))


def prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All calls (domestic too) per prefix and window, missing numbers as '+000'."""
    keyed = C.with_default_prefix(_calls(spark, data_dir, []))
    return W.prefix_count_lines(W.window_counts(keyed))


def alert_top_callers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The top calling numbers behind each spike alert.

    Window counts are summed from the per-caller counts, so the scan, parse
    and deduplication run once for both the alerts and the callers.
    """
    keys = _international_keys(spark, data_dir)
    callers = W.window_counts(keys, key=["country_prefix", "from_address"])
    counts = callers.groupBy("country_prefix", "window_start", "window_end") \
        .agg(F.sum("calls").alias("calls"))
    alerts = anomaly.anomalies(anomaly.rolling_call_stats(counts))
    return A.alert_top_callers(alerts, callers, k)


def _records(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return distinct_records(_messages(spark, data_dir).select("topic", *columns))


def summarize_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line operator summaries of every call message, text traffic included.

    Summaries are built before collapsing repeated records, so the
    deduplication shuffles short summaries instead of raw payloads.
    """
    raw = _messages(spark, data_dir).select("topic", "partition", "offset", "value")
    summarized = distinct_records(SUM.summarize_calls(raw, keep_empty=True))
    return summarized.where(F.col("summary").isNotNull()).select("partition", "offset", "summary")


def strict_call_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of well-formed call records only."""
    return SUM.strict_call_summaries(_records(spark, data_dir, ["partition", "offset", "value"]))


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call message labelled as compact JSON or plain string."""
    return SUM.classify_messages(_records(spark, data_dir, ["partition", "offset", "value"]))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call messages repeated by producer retries under new offsets."""
    return D.duplicate_deliveries(
        _records(spark, data_dir, ["partition", "offset", "timestamp", "value"]))


def out_of_order_calls(spark: SparkSession, data_dir: str,
                       bound_ms: int = D.LATENESS_BOUND_MS) -> DataFrame:
    """Call messages that arrived more than the bound behind newer ones of their partition."""
    return D.out_of_order(_records(spark, data_dir, ["partition", "offset", "timestamp"]),
                          bound_ms)


def strict_call_summary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be summarised strictly (not an object, or a needed key missing)."""
    return SUM.strict_summary_rejects(_records(spark, data_dir, ["partition", "offset", "value"]))


def call_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's log line of every international call, stamped with its local time."""
    intl = _international(spark, data_dir, ["to_address", "from_country_code", "call_id"])
    return DESC.stamped_call_lines(intl).select("partition", "offset", "line")


def alert_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's log line of every spike alert and of the windows behind it."""
    alerts = DESC.alert_lines(call_anomalies(spark, data_dir)).select(
        "country_prefix", "timestamp", F.lit("alert").alias("kind"), "line")
    windows = DESC.window_lines(call_window_counts(spark, data_dir)).select(
        "country_prefix", F.col("window_end").alias("timestamp"), F.lit("window").alias("kind"), "line")
    return alerts.unionByName(windows)
