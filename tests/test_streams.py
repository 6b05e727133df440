"""Streaming jobs give the batch results, also across a stop and a restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from ringwatch.plans import calls
from ringwatch.sources.tables import read_table
from ringwatch.streaming import landing as L


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def staged_parts(data_dir, parts):
    """The call table split into ``parts`` files in arrival order, plus one closing call."""
    table = pq.read_table(os.path.join(data_dir, "call_messages.parquet")).to_pandas()
    table = table.sort_values(["partition", "offset"])
    table["arrival"] = table.groupby("partition")["timestamp"].cummax()
    table = table.sort_values("arrival").drop(columns="arrival")
    size = -(-len(table) // parts)
    chunks = [table.iloc[i * size:(i + 1) * size] for i in range(parts)]
    # A made-up call far in the future: it moves the watermark past every real window.
    closing = table.iloc[:1].copy()
    closing["value"] = [json.dumps({"from_address": "+99999999999"}).encode()]
    closing["offset"] = 2 ** 62
    closing["timestamp"] = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    return chunks + [closing]


def write_part(frame, folder, i):
    path = os.path.join(folder, f"part-{i:03d}.parquet")
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), path)
    os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_landing_is_idempotent(spark, sf001):
    work = tempfile.mkdtemp(prefix="landing-")
    messages = read_table(spark, sf001, "call_messages")
    first = messages.where("offset % 3 != 0")
    second = messages.where("offset % 3 = 0 OR offset % 2 = 0")
    L.land_messages(first, f"{work}/table")
    L.land_messages(second, f"{work}/table")
    L.land_messages(second, f"{work}/table")
    landed = L.read_landed(spark, f"{work}/table")
    keys = messages.select("topic", "partition", "offset").distinct().count()
    assert landed.count() == keys
    assert landed.select("topic", "partition", "offset").distinct().count() == keys
    assert _rows(landed) == _rows(messages.distinct())
