"""Streaming reports: running funnel and region counts over arriving files.

The aggregation state lives in the query's checkpoint folder, so a stopped
and restarted query resumes from its last committed batch and neither loses
nor double-counts a file.  After each batch the complete current report
(one row per key, small whatever the log size) becomes the next version of
the report table, which :func:`adlens.sources.store.read_latest` reads; a
batch that is replayed after a failure stores the same rows again.  A running
query keeps its last ``KEPT_VERSIONS`` versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adlens.operators.funnel import funnel_by_city
from adlens.operators.regions import region_counts_raw
from adlens.schema import LOG_SCHEMA
from adlens.sources.store import remove_version, write_version


KEPT_VERSIONS = 10


def _store_report(table_path: str) -> Callable[[DataFrame, int], None]:
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        written.append(write_version(batch, table_path))
        if len(written) > KEPT_VERSIONS:
            remove_version(batch.sparkSession, written.pop(0))

    return write


def _start(
    report: DataFrame, table_path: str, checkpoint_path: str, available_now: bool, name: str
) -> StreamingQuery:
    writer = (
        report.writeStream.outputMode("complete")
        .foreachBatch(_store_report(table_path))
        .option("checkpointLocation", checkpoint_path)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_city_funnel_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the city funnel report at ``table_path`` current as typed log files arrive in ``source``."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    log = reader.parquet(source)
    return _start(funnel_by_city(log), table_path, checkpoint_path, available_now, "city_funnel_stream")


def start_region_counts_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    fmt: str = "text",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep raw-line counts per province and city current as line files arrive in ``source``.

    ``fmt`` is ``text`` for plain line files or ``parquet`` for tables with a ``line`` column.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        lines = reader.text(source).withColumnRenamed("value", "line")
    else:
        lines = reader.schema("line string").format(fmt).load(source).select("line")
    return _start(region_counts_raw(lines), table_path, checkpoint_path, available_now, "region_counts_stream")


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
