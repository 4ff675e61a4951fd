"""Input tables of a data folder, prepared the way every job reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.geo import cell_areas
from adlens.sources.dictionary import scan_dictionary_text
from adlens.tables import read_log, read_table


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log."""
    return read_log(spark, data_dir)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log lines."""
    return read_table(spark, data_dir, "adlog_text").select("line")


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app dictionary from the text export: one name per app id."""
    return scan_dictionary_text(read_table(spark, data_dir, "app_dict_text"))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword stop list."""
    return read_table(spark, data_dir, "stop_words").select("word")


def geo_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cached business areas per geohash cell."""
    return read_table(spark, data_dir, "geo_cache").select("geohash", "areas")


def geo_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored geocoder replies."""
    return read_table(spark, data_dir, "geo_replies").select("geohash", "fetched_at", "body")


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resolvable geohash cell with its business areas."""
    return cell_areas(geo_cache(spark, data_dir), geo_replies(spark, data_dir))


def tag_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The log and the three lookups of tagging: dictionary, stop words and cells."""
    return log(spark, data_dir), dictionary(spark, data_dir), stop_words(spark, data_dir), cells(spark, data_dir)
