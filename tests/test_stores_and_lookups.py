"""Stores that grow by deliveries and buckets, database reads in ranges, and hot lookup keys.

All rows here are made up for the tests.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from adlens.operators.apps import fill_app_name
from adlens.sources.store import write_day_snapshot


def _files(path: str) -> dict[str, int]:
    return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_small_updates_leave_other_buckets_as_they_are(spark, tmp_path):
    path = str(tmp_path / "profiles")
    users = spark.range(200).select(F.concat(F.lit("u"), "id").alias("user_key"), F.lit("old").alias("tags"))
    write_day_snapshot(spark, path, users, "2026-11-01", buckets=16)
    before = _files(path)
    store = write_day_snapshot(spark, path, users.limit(1).withColumn("tags", F.lit("new")), "2026-11-01", buckets=16)
    assert {row.tags: row["count"] for row in store.groupBy("tags").count().collect()} == {"old": 199, "new": 1}
    after = _files(path)
    assert before.items() <= after.items()
    assert len({os.path.dirname(name) for name in after.keys() - before.keys()}) == 1


def test_a_popular_app_is_split(spark):
    log = spark.range(300_000).select(
        F.when(F.col("id") % 4 > 0, "A0").otherwise(F.concat(F.lit("A"), "id")).alias("appid"), F.lit("").alias("appname"), "id"
    )
    dictionary = log.groupBy("appid").agg(F.max(F.concat(F.lit("name of "), "appid")).alias("appname"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        filled = fill_app_name(log, dictionary)
        assert filled.where("appname = concat('name of ', appid)").count() == 300_000
        filled.collect()
        assert "skew=true" in filled._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
