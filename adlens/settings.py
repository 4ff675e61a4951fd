"""Session-level settings: the shared folder and output locations.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``.  Report sinks without an explicit
path go under ``adlens.output.dir`` (default: ``<checkpoint dir>/adlens-<version>``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from adlens import __version__

OUTPUT_DIR_KEY = "adlens.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder for a job's sink output, one per job and input location."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None) or f"{shared_dir(spark)}/adlens-{__version__}"
    path = f"{base.rstrip('/')}/{job}"
    if source is not None:
        path += "/" + hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return path


def fresh_dir(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for what one run of a job stores when it is given no path."""
    return f"{output_dir(spark, job, source)}/{uuid.uuid4()}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
