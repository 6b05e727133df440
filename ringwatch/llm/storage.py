"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ringwatch.session import fresh_work_dir

#: Spark's setting to delete the shuffle files of a query once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of the tables that ``saved`` wrote in this process, by the DataFrames that read them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def shuffle_files_deleted(spark: SparkSession) -> Iterator[None]:
    """Within, the shuffle files behind a written table go at once instead of piling up."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive a lost executor.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    with shuffle_files_deleted(spark):
        df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


class BucketedTable:
    """A new table dealt into ``buckets`` by ``column``, so that groupings by it shuffle nothing.

    The session's catalog gets an entry for it, under a name of its own.
    """

    def __init__(self, spark: SparkSession, name: str, column: str, buckets: int) -> None:
        self.spark, self.column, self.buckets = spark, column, buckets
        self.path = fresh_work_dir(spark, name)
        self.table = f"{name}_{uuid.uuid4().hex}"

    def append(self, df: DataFrame) -> DataFrame:
        """Add rows, which may come from the table itself, and return all rows."""
        with shuffle_files_deleted(self.spark):
            (df.repartition(self.buckets, self.column).write.bucketBy(self.buckets, self.column).mode("append")
             .option("compression", "zstd").option("path", self.path).format("parquet").saveAsTable(self.table))
        return self.spark.table(self.table)
