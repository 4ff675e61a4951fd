"""Odd geocoder replies, dayparts, moved profile keys and hot graph keys, with results written by hand.

All replies, events and ids here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.functions.text import split_drop_trailing
from adlens.operators.graph import large_star, small_star
from adlens.plans.identity import component_key_changes
from adlens.sources.geocoder import extract_business_areas, extract_pois


def _reply(areas: str = "[]", pois: str = "[]") -> str:
    return f'{{"status":"1","regeocode":{{"addressComponent":{{"businessAreas":{areas}}},"pois":{pois}}}}}'


@pytest.mark.parametrize(
    "body,areas",
    [
        (_reply('[{"name":"A, b"},{"name":""},{"id":1},[]]'), [["A, b"]]),
        (_reply('[{"name":["x"],"sub":{"name":"y"}}]'), [[]]),
        (_reply("[[]]"), [[]]),
        (_reply() + " xyz", []),
        (_reply() + _reply(), []),
        (_reply() + "," + _reply(), []),
        ('{"status":"1","regeocode":"{\\"a\\":1}"}', []),
        ('{"status":"1","regeocode":{}}', []),
        ('{"status":"0","regeocode":{"a":1}}', []),
        ('{"status":1.0,"regeocode":{"a":1}}', []),
        ('{"status":"1.0","regeocode":{"a":1}}', []),
        ('{"status":1,"status":0,"regeocode":{"a":1,"a":2}}', [[]]),
        (_reply('[{"name":"A","name":"B"}]'), [["A"]]),
        (_reply('[{"name":"A"},"{\\"name\\":\\"C\\"}"]'), [["A"]]),
        ('{"status":"1","rege', []),
        (None, []),
    ],
)
def test_business_areas_of_odd_replies(spark, body, areas):
    replies = spark.createDataFrame([("c", body)], "geohash string, body string")
    assert [row.areas for row in extract_business_areas(replies, keep=["geohash"]).collect()] == areas


def test_pois_are_objects_only(spark):
    pois = '["{odd",{"name":"N","businessarea":[],"type":"a;b"},7,{"name":"M"}]'
    replies = spark.createDataFrame([("c", _reply(pois=pois))], "geohash string, body string")
    rows = extract_pois(replies, keep=["geohash"]).collect()
    assert [tuple(row) for row in rows] == [("c", "N", "[]", "a;b"), ("c", "M", None, None)]


def test_arrays_in_pois_keep_their_text(spark):
    pois = '[{"name":[{"b":1,"a":2.5}],"type":"x"},"{\\"name\\":1}"]'
    replies = spark.createDataFrame([("c", _reply(pois=pois))], "geohash string, body string")
    assert [row.name for row in extract_pois(replies, keep=[]).collect()] == ['[{"b":1,"a":2.5}]']


def test_a_line_break_after_the_last_separator_is_a_piece(spark):
    row = spark.createDataFrame([("a;\n",)], "t string").select(split_drop_trailing(F.col("t"), ";")).first()
    assert row[0] == ["a", "\n"]


@pytest.mark.parametrize("step", [large_star, small_star])
def test_hub_keys_are_split(spark, step):
    """One vertex with most edges gives a skewed join, which adaptive execution splits."""
    own, other = F.col("id") + 1, F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    hi, lo = (own, other) if step is large_star else (other + (1 << 40), own)
    edges = spark.range(400_000).select(hi.cast("long").alias("hi"), lo.cast("long").alias("lo"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = step(edges)
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
