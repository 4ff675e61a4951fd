"""The app dictionary: app id to app name.

Two inputs exist: the tab-separated app catalogue (name in field 1, id in
field 4) and an older text export of ``(appid,appname)`` lines.  The text
form has no escaping, so names holding a comma cannot be read back; such
lines, and any other line that does not split into exactly two parts, map to
the sentinel pair ``('-1', '0')``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import split_drop_trailing

INVALID_ID, INVALID_NAME = "-1", "0"


def build_app_dictionary(catalog_lines: DataFrame) -> DataFrame:
    """Catalogue lines to ``(appid, appname)`` pairs, duplicates kept.

    Fields are split on tabs with trailing empty fields dropped; a line needs
    at least five fields.  Values are exact (no trimming).
    """
    fields = split_drop_trailing(F.coalesce(F.col("line"), F.lit("")), "\t")
    return (
        catalog_lines.select(fields.alias("f"))
        .where(F.size("f") >= 5)
        .select(F.col("f")[4].alias("appid"), F.col("f")[1].alias("appname"))
    )


def dictionary_lines(pairs: DataFrame) -> DataFrame:
    """Render pairs as ``(appid,appname)`` text lines."""
    return pairs.select(F.concat(F.lit("("), "appid", F.lit(","), "appname", F.lit(")")).alias("value"))


def write_dictionary_text(pairs: DataFrame, path: str) -> None:
    """Write the dictionary as one text file of ``(appid,appname)`` lines; fails when the path exists."""
    dictionary_lines(pairs).coalesce(1).write.text(path)


def parse_dictionary_lines(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Dictionary text lines to ``(seq, appid, appname)``, one row per usable line.

    Lines shorter than two characters are skipped.  The brackets (first and
    last character) are removed and the rest split on commas, dropping
    trailing empty parts; exactly two parts make a pair, anything else the
    sentinel ``('-1', '0')``.
    """
    line = F.coalesce(F.col("line"), F.lit(""))
    inner = line.substr(F.lit(2), F.char_length(line) - 2)
    parts = split_drop_trailing(inner, ",")
    return (
        lines.where(F.char_length(line) >= 2)
        .select(F.col(order_col).alias("seq"), parts.alias("p"))
        .select(
            "seq",
            F.when(F.size("p") == 2, F.col("p")[0]).otherwise(F.lit(INVALID_ID)).alias("appid"),
            F.when(F.size("p") == 2, F.col("p")[1]).otherwise(F.lit(INVALID_NAME)).alias("appname"),
        )
    )


def scan_dictionary_text(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Dictionary text to a lookup unique on ``appid``; the last line for an id wins.

    ``lines`` has the text in ``line`` and the file order in ``order_col``.
    """
    return (
        parse_dictionary_lines(lines, order_col)
        .groupBy("appid")
        .agg(F.max_by("appname", "seq").alias("appname"))
    )


def unique_pairs(pairs: DataFrame) -> DataFrame:
    """One name per id for pairs that may repeat an id (the greatest name is kept)."""
    return pairs.groupBy("appid").agg(F.max("appname").alias("appname"))



def read_dictionary_text(spark, path: str) -> DataFrame:
    """Dictionary text files as ``(line_no, line)``; ``line_no`` orders lines as exported.

    The order key is the file path, the block offset within the file and the
    row's position, so "last line wins" follows file order even when the
    export spans several files and blocks.
    """
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("line_no"),
        F.col("value").alias("line"),
    )
