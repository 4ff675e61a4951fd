"""Point-of-interest statistics over stored geocoder replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import split_drop_trailing

EMPTY_AREA = "[]"


def poi_area_counts(pois: DataFrame) -> DataFrame:
    """``(businessarea, cnt)``: POIs per area text, leaving out null and ``[]``."""
    return (
        pois.where(F.col("businessarea").isNotNull() & (F.col("businessarea") != F.lit(EMPTY_AREA)))
        .groupBy("businessarea")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def poi_type_counts(pois: DataFrame) -> DataFrame:
    """``(type, cnt)``: type labels split on ``;`` (trailing empty pieces dropped)."""
    return (
        pois.where(F.col("type").isNotNull())
        .select(F.explode(split_drop_trailing(F.col("type"), ";")).alias("type"))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def poi_counts(pois: DataFrame) -> DataFrame:
    """``(kind, label, cnt)``: both counts from one scan, each kind's largest first."""
    area = F.struct(F.lit("businessarea").alias("kind"), F.col("businessarea").alias("label"))
    known = F.col("businessarea").isNotNull() & (F.col("businessarea") != F.lit(EMPTY_AREA))
    types = F.coalesce(split_drop_trailing(F.col("type"), ";"), F.array().cast("array<string>"))
    labels = F.concat(
        F.when(known, F.array(area)).otherwise(F.array().cast("array<struct<kind: string, label: string>>")),
        F.transform(types, lambda t: F.struct(F.lit("type").alias("kind"), t.alias("label"))),
    )
    counts = pois.select(F.inline(labels)).groupBy("kind", "label").agg(F.count("*").alias("cnt"))
    return counts.orderBy("kind", F.desc("cnt"), "label")


def poi_ranking(counts: DataFrame, key: str) -> DataFrame:
    """Total order: ``cnt`` descending, ties by key ascending."""
    return counts.orderBy(F.desc("cnt"), F.asc(key))
