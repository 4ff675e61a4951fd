"""App-name lookups against the app dictionary.

A log row's name is *blank* when it is exactly ``''`` or exactly one space;
only those names are looked up by ``appid``.  Other names, including two
spaces or a trailing space, are kept exactly.  An id missing from the
dictionary gives the name ``'0'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MISSING_NAME = "0"


def blank_app_name(appname: Column) -> Column:
    """A name the dictionary fills: exactly ``''`` (or null) or exactly one space."""
    name = F.coalesce(appname, F.lit(""))
    return (name == F.lit("")) | (name == F.lit(" "))


def _lookup(dictionary: DataFrame) -> DataFrame:
    # The dictionary must be unique on appid so that the join never multiplies log rows.
    return dictionary.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_appname"))


def fill_app_name(log: DataFrame, dictionary: DataFrame, raw_col: str | None = None) -> DataFrame:
    """Replace blank ``appname`` values with the dictionary name of ``appid`` (``'0'`` if absent).

    ``dictionary`` is unique on ``appid``.  With ``raw_col`` the original name is kept in it.
    """
    # Only blank names meet the dictionary; the others get keys that match nothing and
    # spread by name.  No earlier shuffle has arranged these keys, so adaptive execution
    # can split those of a popular app.
    blank, name = blank_app_name(log["appname"]), F.coalesce(log["appname"], F.lit(""))
    wanted = F.when(blank, F.concat(F.lit("="), F.coalesce(log["appid"], F.lit("")))).otherwise(F.concat(F.lit("#"), name))
    joined = log.join(_lookup(dictionary), wanted == F.concat(F.lit("="), F.col("_dict_appid")), "left")
    original = F.coalesce(F.col("appname"), F.lit(""))
    if raw_col:
        joined = joined.withColumn(raw_col, original)
    filled = F.when(
        blank_app_name(F.col("appname")), F.coalesce(F.col("_dict_appname"), F.lit(MISSING_NAME))
    ).otherwise(original)
    return joined.withColumn("appname", filled).drop("_dict_appid", "_dict_appname")


def unresolved_app_ids(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """App ids whose blank names have no dictionary entry, with their row counts."""
    blank = log.where(blank_app_name(F.col("appname"))).select(
        F.coalesce(F.col("appid"), F.lit("")).alias("appid")
    )
    # Count first, then anti-join: the dictionary side meets one row per id.
    counts = blank.groupBy("appid").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(
        _lookup(dictionary), F.col("appid") == F.col("_dict_appid"), "left_anti"
    )
