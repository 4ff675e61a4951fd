"""Profiles and advertising results of resolved users, with results written by hand.

All events, ids and profiles here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd
import pytest

from adlens.operators import audience
from adlens.operators.identity import resolve_identities
from adlens.operators.tags import row_tags

SHOWN, CLICKED = {"requestmode": 2, "iseffective": 1}, {"requestmode": 3, "iseffective": 1}
DAY = "2026-11-0{} 10:00:{:02d}"


def _rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def _lookups(spark):
    return (
        spark.createDataFrame([("A1", "Maps")], "appid string, appname string"),
        spark.createDataFrame([("stop",)], "word string"),
        spark.createDataFrame([], "geohash string, areas array<string>"),
    )


def test_affinity_and_likeness_of_small_profiles(spark):
    profiles = [("a", "all", 1), ("a", "rare", 2), ("b", "all", 3), ("c", "all", 1), ("d", "all", 1), ("d", "rare", 1)]
    profiles = spark.createDataFrame(profiles, "user string, tag string, cnt long")
    clicked = spark.createDataFrame([("a", 5), ("b", 5)], "user string, advertisersid int")
    found = _rows(audience.audience_tag_affinity(profiles.select("user", "tag"), clicked))
    assert found == [(5, "all", 2, 4, 100.0), (5, "rare", 1, 2, 100.0)]
    scores = dict(_rows(audience.lookalike_users(profiles, clicked.select("user"))))
    assert scores == {
        "c": pytest.approx((1 / math.sqrt(5) + 1) / 2),
        "d": pytest.approx((3 / math.sqrt(10) + 1 / math.sqrt(2)) / 2),
    }
    assert audience.lookalike_users(profiles, clicked.select("user").limit(0)).count() == 0
