"""Corpus jobs: each applies one operator to the whole tables of a data folder.

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.llm import (decontamination, encoding, language, lines, periodic, personal_data, quality, sharding,
                           similarity, substrings, suffix_tree, toxicity, turns)
from ringwatch.sources.tables import read_table

#: The tokenizer file in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def in_fold(folds: int, fold: int) -> Column:
    """True for the rows of one fold; ``doc_id`` alone decides."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, all spans, and a digest of the standard kinds."""
    kinds = ("email", "ip", "card", "phone")
    listed = "concat(s.kind, ':', s.start, ':', s.end)"
    found = personal_data.find_personal_data(documents(spark, data_dir))
    standard = f"filter(spans, s -> s.kind in {kinds})"
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in kinds],
        F.sha2(F.expr(f"array_join(transform({standard}, s -> {listed}), ',')"), 256).alias("base_sha256"),
        F.expr(f"array_join(transform(spans, s -> {listed}), ',')").alias("spans"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return encoding.encode_texts(documents(spark, data_dir), path, decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    machine = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~in_fold(5, 0)))
    return toxicity.score(docs, machine).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those with a known one."""
    docs = documents(spark, data_dir)
    model = language.train(docs.where(~in_fold(4, 2)))
    return language.identify(docs, model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes, split by language, source and length."""
    dimensions = {"language": F.crc32("lang"), "source": F.crc32("source"),
                  "length": F.log2(F.octet_length("text") + 1), "age": F.col("doc_id")}
    return sharding.shard(documents(spark, data_dir), dimensions, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits."""
    return decontamination.find_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return similarity.link_similar(documents(spark, data_dir), percent=85, length=4)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones of the corpus."""
    return lines.remove_repeated_lines(documents(spark, data_dir)).select("doc_id", "n_lines_removed", "text")


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes or more that occur earlier."""
    return substrings.remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a language model learnt from nine tenths of them."""
    scored = suffix_tree.score_texts(documents(spark, data_dir), ~in_fold(10, 0))
    return scored.select("doc_id", in_fold(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the longest, and digests of all and of the text without repetitions."""
    longest = "array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))"
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return periodic.collapse_runs(docs).withColumn("longest", F.expr(longest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.expr(listed), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def repair_digests(damaged: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of ``conversations``, also of those without a turn in ``damaged``."""
    found = turns.summarize_repairs(damaged, turns.repair_turns(damaged)).withColumnRenamed("conv_id", "of")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return conversations.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("repaired_sha256"))
