"""Loading the named input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Operators read a null log field as ``''`` or 0, the values that ingest itself
writes for missing text and bad numbers; they do so inside their own
expressions rather than through a projection that renames all 85 columns,
which keeps filters on the raw columns and query planning cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ad log of a data folder."""
    return read_table(spark, data_dir, "adlog")


def scan_log_parquet(spark: SparkSession, path: str, view: str = "logs") -> DataFrame:
    """Read a typed log stored as Parquet and expose it to SQL as the temporary view ``view``."""
    log = spark.read.parquet(path)
    log.createOrReplaceTempView(view)
    return log
