"""Ordered lists of entries per key, built in chunks that no hot key can outgrow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_chunks(rows: DataFrame, key: str, order: str) -> DataFrame:
    """``key``, ``chunk`` and ``entries``: each key's rows as structs in the order of ``order``.

    Ranges of ``(key, order)`` taken from the data are the chunks, so the rows
    of a key with very many of them are spread over tasks, whatever their
    values have in common.  A key's chunks are in order too.
    """
    entry = F.struct(order, *(name for name in rows.columns if name not in (key, order)))
    return (
        rows.repartitionByRange(key, order)
        .withColumn("chunk", F.spark_partition_id())
        .groupBy(key, "chunk")
        .agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    )
