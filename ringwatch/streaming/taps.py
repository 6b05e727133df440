"""Labelled debug taps on a stream: its rows printed to the console, or kept as text logs.

``tap`` starts a streaming query of its own, which reads the source again.
``tap_all`` feeds any number of logs from one read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def tap(stream: DataFrame, label: str, checkpoint: str, line_col: str = "line",
        log_path: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Print ``line_col`` of every row under the query name ``label``.

    With ``log_path`` the lines go to text files (one folder per micro-batch,
    replaced on replay) instead of the console.
    """
    lines = stream.select(line_col)
    writer = lines.writeStream.queryName(label).outputMode(output_mode) \
        .option("checkpointLocation", checkpoint)
    if log_path:
        writer = writer.foreachBatch(
            lambda batch, batch_id: batch.write.mode("overwrite").text(f"{log_path}/batch_id={batch_id}"))
    else:
        writer = writer.format("console").option("truncate", "false")
    return writer.start()


def tap_all(stream: DataFrame, lines: dict[str, Column], log_path: str, checkpoint: str,
            trigger: dict | None = None) -> StreamingQuery:
    """Write a text log per label, all from one read of the source.

    ``lines`` gives the log line of a row for every label; a null leaves the
    row out of that log.  The lines of a label lie in ``label=<label>`` below
    a folder per micro-batch, which a replay replaces.
    """
    entries = F.array(*[F.struct(F.lit(label).alias("label"), line.cast("string").alias("line")) for label, line in lines.items()])
    labelled = stream.select(F.inline(entries)).where("line is not null")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("label").text(f"{log_path}/batch_id={batch_id}")

    writer = labelled.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
