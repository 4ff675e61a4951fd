"""Lasting tables on shared storage, kept as versions.

A table is a folder of versions.  Every update writes a new version once, and
readers take the latest complete one, so an update may read the very table it
updates.  Nothing is overwritten: a reader keeps the version it began with,
and an update that stops halfway leaves no trace in later results.  Whoever
runs the store decides how long old versions stay.  One writer per table is
assumed.

A partitioned table is read as the latest version of each partition, or, where
deliveries only add rows, as all versions together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in order of name."""
    fs, hpath = _fs(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    return [marker.rpartition("/")[0] for marker in _found(spark, f"{path.rstrip('/')}/version=*/_SUCCESS")]


def write_version(df: DataFrame, path: str, *partition_cols: str) -> str:
    """Store ``df`` as the next version of the table at ``path`` and return that version's folder."""
    path = path.rstrip("/")
    started = _found(df.sparkSession, f"{path}/version=*")
    version = 1 + (int(started[-1].rpartition("=")[2]) if started else 0)
    folder = f"{path}/version={version:010d}"
    df.write.partitionBy(*partition_cols).parquet(folder)
    return folder


def remove_version(spark: SparkSession, folder: str) -> None:
    """Remove a version that the calling run has written itself."""
    fs, hpath = _fs(spark, folder)
    fs.delete(hpath, True)


def read_latest(spark: SparkSession, path: str, *partition_cols: str) -> DataFrame | None:
    """The table at ``path``, or None if it has no complete version yet."""
    latest = {}
    parts = "".join(f"/{name}=*" for name in partition_cols)
    for version in _complete_versions(spark, path):
        folders = _found(spark, version + parts) if parts else [version]
        latest |= {folder[len(version) :] if parts else "": folder for folder in folders}
    if not latest:
        return None
    return spark.read.option("basePath", path).parquet(*latest.values()).drop("version")


def read_all(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all complete versions of the table at ``path``."""
    versions = _complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*versions)


def add_new_rows(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Add each different row that the table at ``path`` doesn't hold yet, as one further version.

    Rows are the same if all columns are equal, nulls and NaN included.  Only
    the partitions that occur in ``rows`` are compared; their values go to the
    driver.  Returns how many rows were added to each partition, as
    ``(partition_col, n)``.
    """
    spark = rows.sparkSession
    stored = read_all(spark, path, rows.schema)
    value = F.col(partition_col)
    touched = [row[0] for row in rows.select(value).distinct().collect()]
    same = value.isin([x for x in touched if x is not None])
    stored = stored.where(same | value.isNull() if None in touched else same)
    folder = write_version(rows.subtract(stored.select(*rows.columns)), path, partition_col)
    written = spark.read.schema(rows.schema).parquet(folder).groupBy(partition_col).agg(F.count("*").alias("n"))
    added = spark.createDataFrame(written.collect(), written.schema)
    if added.isEmpty():
        remove_version(spark, folder)
    return added


def merge_by_key(current: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``updates``, plus all ``updates``."""
    return current.join(updates.select(*key), on=key, how="left_anti").unionByName(updates)


def upsert_lookup(
    spark: SparkSession, path: str, updates: DataFrame, key: list[str], seed: DataFrame | None = None
) -> DataFrame:
    """Upsert ``updates`` (unique on ``key``) into the keyed table at ``path``.

    An absent table starts from ``seed`` (or empty).  A new value replaces
    the old one; rerunning with the same updates changes nothing.
    Returns the stored table.
    """
    current = read_latest(spark, path)
    if current is None:
        current = seed if seed is not None else updates.limit(0)
    write_version(merge_by_key(current.select(*updates.columns), updates, key), path)
    return read_latest(spark, path)


def write_day_snapshot(
    spark: SparkSession,
    path: str,
    cells: DataFrame,
    day: str,
    key: str = "user_key",
    day_col: str = "day",
    seed: DataFrame | None = None,
    buckets: int = 8,
) -> DataFrame:
    """Store one day's cells in a store partitioned by day and by buckets of keys.

    ``cells`` has ``key`` and value columns for day ``day``.  Only the
    ``(key, day)`` cells written are replaced: other users of that day and
    all other days stay.  Buckets without new cells aren't written again, so
    choose many for large days that get small updates, and keep to one number
    per store.  An absent store is created, from ``seed`` when given.  Returns
    the whole store after the write.
    """

    def bucketed(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))

    def write(df: DataFrame) -> None:
        # Ranges keep the files few, and no task gets a whole bucket of a large day.
        write_version(df.repartitionByRange(day_col, "bucket", key), path, day_col, "bucket")

    new = bucketed(cells.withColumn(day_col, F.lit(day).cast("date")))
    stored = read_latest(spark, path, day_col, "bucket")
    if stored is None and seed is not None:
        write(bucketed(seed))
        stored = read_latest(spark, path, day_col, "bucket")
    merged = new
    if stored is not None:
        touched = [row.bucket for row in new.select("bucket").distinct().collect()]
        same = stored.where((F.col(day_col) == F.lit(day).cast("date")) & F.col("bucket").isin(touched))
        merged = merge_by_key(same.select(*new.columns), new, [key])
    write(merged)
    written = read_latest(spark, path, day_col, "bucket")
    return (written if written is not None else new).drop("bucket")
