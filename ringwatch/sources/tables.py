"""Reading the input tables and collapsing repeated broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_KEY = ["topic", "partition", "offset"]

PARSE_TASKS = "spark.ringwatch.parseTasks"

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``).

    ``spread`` marks tables whose rows take long to parse.  They are dealt out
    to as many tasks as the setting ``spark.ringwatch.parseTasks`` says, if it
    is set.  That helps where a small table lies in one large row group,
    which a scan can't split; it shuffles the whole table.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    tasks = spark.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if spread and tasks else df


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per broker record.

    Overlapping dumps repeat whole rows under the same (topic, partition,
    offset).  Call this after narrowing the columns: copies are identical, so
    deduplicating late shuffles only the few columns a job needs.

    The deduplication is keyed (the other columns become aggregates), which
    also stops the optimizer from pushing filters on parsed fields below it;
    such a pushed-down filter would parse each payload again.
    """
    return df.dropDuplicates(key or RECORD_KEY)
