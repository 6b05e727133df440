"""Tagger jobs: grouping recorded spans, training and running the in-cluster tagger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.operators import sequence_tagger
from ringwatch.operators import tagging as TG
from ringwatch.plans.notes import ingest_notes
from ringwatch.session import ship_package
from ringwatch.sources.tables import read_table

SPANS = "tagger_spans"


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SPANS)


def group_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded tagger spans grouped into seven distinct lists per sentence."""
    return TG.group_entities(_spans(spark, data_dir), distinct=True)


def group_entities_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded tagger spans grouped into seven lists per sentence, repeats kept."""
    return TG.group_entities(_spans(spark, data_dir), distinct=False)


def tag_as_recorded(df: DataFrame, text_col: str, recorded: DataFrame) -> DataFrame:
    """Add ``spans`` by a tagger that is trained on recorded ones, in their usual spelling."""
    spark = df.sparkSession
    ship_package(spark)
    model = sequence_tagger.train(recorded)
    shared = spark.sparkContext.broadcast((model.weights, model.steps))
    return TG.tag_texts(df, text_col, lambda: sequence_tagger.SequenceTagger(*shared.value), TG.train_gazetteer(recorded))


def tag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every recorded sentence with the in-cluster tagger."""
    recorded = _spans(spark, data_dir)
    return tag_as_recorded(recorded.select("sentence_id", "text"), "text", recorded)


def enrich_notes_in_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes enriched by the in-cluster tagger, spans grouped into the seven lists."""
    notes = ingest_notes(spark, data_dir).select("partition", "offset", "text")
    return TG.grouped_entities(tag_as_recorded(notes, "text", _spans(spark, data_dir)), ["partition", "offset"])


def tagger_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the in-cluster tagger on held-out recorded sentences.

    The tagger is trained on four fifths of the recorded sentences (chosen by
    a hash of the sentence id) and scored on the rest.
    """
    train, test = TG.held_out_split(_spans(spark, data_dir))
    sentences = test.select("sentence_id", "text", F.col("spans").alias("expected"))
    return TG.tagging_accuracy(tag_as_recorded(sentences, "text", train))
