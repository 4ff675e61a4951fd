"""Properties that hold across operators, and parsing rules checked against Python models."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions.parse import lenient_int
from adlens.functions.text import split_drop_trailing


def java_parse_int(text: str) -> int:
    """Integer.parseInt with failures read as 0 (ASCII digits only)."""
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return 0
    value = int(text)
    return value if -(2**31) <= value < 2**31 else 0


def java_split(text: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty pieces dropped."""
    parts = text.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if text != "" and parts == [""]:
        return []
    return parts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="+-0123456789 .x", max_size=12), min_size=1, max_size=20))
def test_lenient_int_matches_java(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.i for r in df.select(lenient_int(F.col("s")).alias("i")).collect()]
    assert got == [java_parse_int(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab;", max_size=8), min_size=1, max_size=20))
def test_split_matches_java(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.p for r in df.select(split_drop_trailing(F.col("s"), ";").alias("p")).collect()]
    assert got == [java_split(t, ";") for t in texts]


def _totals(df, measures=("raw_requests", "valid_requests", "ad_requests", "bids", "wins")):
    row = df.agg(*[F.sum(m).alias(m) for m in measures]).first()
    return tuple(row)
