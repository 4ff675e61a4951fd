"""Row rules on small hand-made inputs: parsing, funnel measures, lookups, tags and ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from adlens.functions.geohash import geohash
from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.functions.parse import lenient_double, lenient_int
from adlens.functions.text import is_blank, split_drop_trailing, utf16_length
from adlens.operators.poi import poi_area_counts, poi_type_counts
from adlens.operators.tags import (
    ad_slot_tags,
    device_tags,
    expand_tags,
    keyword_tags,
    row_tags,
    single_family,
)
from adlens.sources.dictionary import build_app_dictionary, scan_dictionary_text
from adlens.sources.geocoder import extract_business_areas, extract_pois


def test_lenient_numbers(spark):
    texts = ["+1", "007", " 1", "1.0", "2147483648", "", " 1.5 ", "1e3", "1d", "inf", "NaN", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(lenient_int(F.col("s")).alias("i"), lenient_double(F.col("s")).alias("d")).collect()
    assert [r.i for r in got] == [1, 7, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]
    doubles = [r.d for r in got]
    assert doubles[6:10] == [1.5, 1000.0, 1.0, 0.0]
    assert doubles[10] != doubles[10]  # Java spells NaN this way and parses it
    assert doubles[11] == 0.0


def test_java_split_and_blank(spark):
    df = spark.createDataFrame([("a;;b;",), ("",), (";;",)], "s string")
    got = [r.p for r in df.select(split_drop_trailing(F.col("s"), ";").alias("p")).collect()]
    assert got == [["a", "", "b"], [""], []]
    # Made-up whitespace samples: tab, ideographic space, no-break space.
    blanks = spark.createDataFrame([("\t",), ("　",), (" ",), (" x",)], "s string")
    assert [r.b for r in blanks.select(is_blank(F.col("s")).alias("b")).collect()] == [True, True, False, False]
    emoji = spark.createDataFrame([("a\U0001F600",)], "s string")
    assert emoji.select(utf16_length(F.col("s")).alias("n")).first().n == 3


@pytest.mark.parametrize(
    "lat,lon,cell",
    [
        (57.64911, 10.40744, "u4pruydq"),
        (39.991957, 116.310003, "wx4ew8q6"),
        (3.0, 73.0, "t8ecj4hu"),
        (54.0, 135.0, "z1850n2h"),
        (45.0, 90.0, "y0000000"),
    ],
)
def test_geohash_vectors(spark, lat, lon, cell):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(geohash(F.col("lat"), F.col("lon")).alias("g")).first().g == cell


FUNNEL_CASES = [
    # requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid -> nine measures
    ((1, 1, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0.0, 0.0)),
    ((1, 2, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0)),
    ((1, 3, 1, 1, 1, 1, 7), (1, 1, 1, 0, 0, 1, 0, 0.0, 0.0)),  # the bid hides the win
    ((1, 4, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)),  # processnode 4 is no request
    ((2, 3, 1, 1, 0, 1, 7), (0, 0, 0, 1, 0, 0, 1, 2.0, 0.5)),
    ((3, 3, 1, 1, 0, 1, 0), (0, 0, 0, 0, 1, 0, 0, 2.0, 0.5)),  # money without a win
    ((2, 3, 0, 1, 1, 1, 7), (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)),  # not effective
    ((3, 3, 1, 0, 0, 1, 7), (0, 0, 0, 0, 1, 0, 0, 0.0, 0.0)),  # not billable
]


def test_dictionary_text_rules(spark):
    lines = ["(a,X)", "(a,Y)", "(,X)", "(b,)", "(c,X,Y)", "(", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no long, line string")
    got = {r.appid: r.appname for r in scan_dictionary_text(df).collect()}
    assert got == {"a": "Y", "": "X", "-1": "0"}


def test_catalog_pairs(spark):
    # Made-up catalogue lines: tab-separated, name in field 1 and id in field 4.
    lines = ["1\tMaps\tnav\t1.0\tapp1\tdesc", "2\tShort\tx\t1.0", "3\tTrail\tx\t1\tapp3\t\t", "4\t\tx\t1\tapp4\t"]
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = sorted(tuple(r) for r in build_app_dictionary(df).collect())
    assert got == [("app1", "Maps"), ("app3", "Trail"), ("app4", "")]


def _tags(df):
    return sorted((r.tag, r.weight) for r in df.collect())


def test_geocoder_documents(spark):
    # A made-up reply in the geocoder's shape, plus failed and malformed ones.
    body = (
        '{"status": "1", "regeocode": {"addressComponent": {"businessAreas": '
        '[{"name": "Harbour"}, {"name": "Old Town"}, {"id": 3}, {"name": 5}, {"name": ""}, []]}, "pois": '
        '[{"name": "Cafe A", "businessarea": "Harbour", "type": "food;cafe"}, '
        '{"name": "Stall B", "businessarea": [], "type": "food;food"}, "odd"]}}'
    )
    bodies = [body, '{"status": "0", "regeocode": {"a": 1}}', '{"status": "1", "regeocode": {}}', '{"status": "1"']
    replies = spark.createDataFrame([("g", b) for b in bodies], "geohash string, body string")
    areas = extract_business_areas(replies, keep=["geohash"]).collect()
    assert [r.areas for r in areas] == [["Harbour", "Old Town"]]
    pois = extract_pois(replies, keep=[])
    assert sorted((r.name, r.businessarea) for r in pois.collect()) == [("Cafe A", "Harbour"), ("Stall B", "[]")]
    assert {r.businessarea: r.cnt for r in poi_area_counts(pois).collect()} == {"Harbour": 1}
    assert {r.type: r.cnt for r in poi_type_counts(pois).collect()} == {"food": 3, "cafe": 1}
