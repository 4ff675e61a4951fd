"""Shared fixtures: one local Spark session and output folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("adlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def out_dir(spark) -> str:
    """A fresh output folder per test (sinks, stores, streams)."""
    folder = tempfile.mkdtemp(prefix="adlens-test-out-")
    spark.conf.set("adlens.output.dir", folder)
    yield folder
    spark.conf.unset("adlens.output.dir")
