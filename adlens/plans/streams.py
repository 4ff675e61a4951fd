"""Streaming jobs over a data folder: the folder's tables are the arriving files.

Each job runs its stream until every available file is processed, then
returns the report table.  Progress and aggregation state are kept under
the job's output folder, so running the job again resumes the same query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.plans.reports import CITY_FUNNEL_SQL, RAW_REGION_COUNTS_SQL
from adlens.settings import output_dir
from adlens.sources.store import read_latest
from adlens.streaming.reports import run_to_completion, start_city_funnel_stream, start_region_counts_stream
from adlens.tables import table_path


def _source(data_dir: str, name: str) -> str:
    # Streams read folders or patterns; this pattern matches the one table, be it a file or a folder.
    return table_path(data_dir, name)[:-1] + "[t]"


def city_funnel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the city funnel stream over the folder's log files and return the report table."""
    base = output_dir(spark, "city_funnel_stream", data_dir)
    query = start_city_funnel_stream(spark, _source(data_dir, "adlog"), f"{base}/report", f"{base}/checkpoint")
    run_to_completion(query)
    return read_latest(spark, f"{base}/report")


def region_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw-line region count stream over the folder's line files and return the report table."""
    base = output_dir(spark, "region_counts_stream", data_dir)
    query = start_region_counts_stream(
        spark, _source(data_dir, "adlog_text"), f"{base}/report", f"{base}/checkpoint", fmt="parquet"
    )
    run_to_completion(query)
    return read_latest(spark, f"{base}/report")


# DuckDB statements of the results (input tables registered as views): once every file is processed the
# streamed reports equal their batch counterparts.
CITY_FUNNEL_STREAM_SQL = CITY_FUNNEL_SQL
REGION_COUNTS_STREAM_SQL = RAW_REGION_COUNTS_SQL
