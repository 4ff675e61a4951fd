"""Sinks, stores and streams: round trips, reruns and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from adlens.sources.store import read_latest, upsert_lookup, write_day_snapshot, write_version


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lookup_upsert_is_idempotent(spark, out_dir):
    path = os.path.join(out_dir, "lookup")
    seed = spark.createDataFrame([("a", "old"), ("b", "keep")], "appid string, appname string")
    updates = spark.createDataFrame([("a", "new"), ("c", "added")], "appid string, appname string")
    once = _rows(upsert_lookup(spark, path, updates, ["appid"], seed=seed))
    twice = _rows(upsert_lookup(spark, path, updates, ["appid"], seed=seed))
    assert once == twice == [("a", "new"), ("b", "keep"), ("c", "added")]


def test_interrupted_update_leaves_the_table_as_it_was(spark, out_dir):
    path = os.path.join(out_dir, "table")
    write_version(spark.createDataFrame([("a", 1)], "k string, v int"), path)
    stopped = write_version(spark.createDataFrame([("a", 2)], "k string, v int"), path)
    # A run that stopped before its commit has left no success marker.
    os.remove(os.path.join(stopped.removeprefix("file:"), "_SUCCESS"))
    assert _rows(read_latest(spark, path)) == [("a", 1)]
    write_version(spark.createDataFrame([("b", 3)], "k string, v int"), path)
    assert _rows(read_latest(spark, path)) == [("b", 3)]


def test_day_snapshot_touches_only_its_own_cells(spark, out_dir):
    path = os.path.join(out_dir, "snapshots")
    seed = spark.createDataFrame(
        [("u", "old", "2026-11-01"), ("u", "old", "2026-11-02"), ("v", "old", "2026-11-02")],
        "user_key string, tags string, day string",
    ).withColumn("day", F.col("day").cast("date"))
    for value in ("first", "second"):
        cells = spark.createDataFrame([("u", value), ("w", value)], "user_key string, tags string")
        store = write_day_snapshot(spark, path, cells, "2026-11-02", seed=seed)
        assert _rows(store.select(F.col("day").cast("string"), "user_key", "tags")) == [
            ("2026-11-01", "u", "old"), ("2026-11-02", "u", value), ("2026-11-02", "v", "old"), ("2026-11-02", "w", value),
        ]
