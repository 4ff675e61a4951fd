"""Per-event tags: seven families built as arrays and expanded once.

Every family is a ``Column`` holding ``array<struct<tag, weight, word>>``;
``word`` is the bare keyword for keyword tags (so stop words can be removed
by a join) and null otherwise.  ``row_tags`` concatenates the families of
one row and expands them with a single ``inline``, so the whole tagging is
one scan of the log, the dictionary and cell lookups as joins, and one
anti-join with the stop list.

The families:

* ad slot: ``LC`` + slot type padded to two digits (types of 1 or more),
  ``LN`` + slot type name when the name is not blank;
* app: ``APP `` + the app name after filling blank names;
* channel: ``CN`` + ad platform provider id;
* device: operating system, network and carrier codes, three per row;
* keywords: ``K`` + each ``|``-separated keyword of 3 to 8 UTF-16 units
  that is not a stop word, repeats kept;
* region: ``ZP`` + province and ``ZC`` + city, even when empty;
* business area: the names of the row's cell areas, or a weight-0 placeholder.

A *literal* mode reproduces the original tagger's observable output for
parity with historical profiles: slot codes only for types 1 to 9, the slot
name only when it is blank, no stop-word removal, and ``APP null`` for blank
app names.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import is_blank, split_keep_empty, utf16_length
from adlens.operators.apps import blank_app_name, fill_app_name
from adlens.operators.geo import area_tags, lookup_business_areas, with_geo_cell

KEYWORD_MIN, KEYWORD_MAX = 3, 8

# Device codes by exact value: operating system by client code, network by
# network name, carrier by carrier name; anything else takes the last code.
OS_CODES = [(1, "D00010001"), (2, "D00010002"), (3, "D00010003")]
OS_OTHER = "D00010004"
NETWORK_CODES = [("Wifi", "D00020001"), ("4G", "D00020002"), ("3G", "D00020003"), ("2G", "D00020004")]
NETWORK_OTHER = "D00020005"
CARRIER_CODES = [("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003")]
CARRIER_OTHER = "D00030004"

Tagger = Callable[[], Column]


def tag(text: Column, weight: int | Column = 1, word: Column | None = None) -> Column:
    """One tag struct: text, weight and (for keyword tags) the bare keyword."""
    weight_col = weight if isinstance(weight, Column) else F.lit(weight)
    return F.struct(
        text.alias("tag"),
        weight_col.cast("int").alias("weight"),
        (word if word is not None else F.lit(None).cast("string")).alias("word"),
    )


def _optional(cond: Column, value: Column) -> Column:
    """A one-tag array when ``cond`` holds, else an empty array."""
    return F.when(cond, F.array(value)).otherwise(F.array().cast(_TAG_ARRAY))


_TAG_ARRAY = "array<struct<tag: string, weight: int, word: string>>"


def _s(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _i(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def ad_slot_tags(literal: bool = False) -> Column:
    """``LC`` + slot type (two digits at least) and ``LN`` + slot name; see the module notes for literal mode."""
    t, name = _i("adspacetype"), _s("adspacetypename")
    if literal:
        code = _optional(t.between(1, 9), tag(F.concat(F.lit("LC0"), t.cast("string"))))
        named = _optional(is_blank(name), tag(F.concat(F.lit("LN"), name)))
    else:
        code = _optional(t >= 1, tag(F.format_string("LC%02d", t)))
        named = _optional(~is_blank(name), tag(F.concat(F.lit("LN"), name)))
    return F.concat(code, named)


def app_tags(appname: Column) -> Column:
    """``APP `` + the (filled) app name."""
    return F.array(tag(F.concat(F.lit("APP "), appname)))


def literal_app_tags(dictionary_has_invalid_id: bool) -> Column:
    """``APP null`` for blank names (``APP 0`` for id ``-1`` when the dictionary has it)."""
    name = _s("appname")
    blank_name = F.lit("null")
    if dictionary_has_invalid_id:
        blank_name = F.when(_s("appid") == F.lit("-1"), F.lit("0")).otherwise(blank_name)
    return F.array(
        tag(F.concat(F.lit("APP "), F.when(blank_app_name(F.col("appname")), blank_name).otherwise(name)))
    )


def channel_tags() -> Column:
    """``CN`` + the ad platform provider id in plain decimal."""
    return F.array(tag(F.concat(F.lit("CN"), _i("adplatformproviderid").cast("string"))))


def _code(value: Column, codes: list, other: str) -> Column:
    expr = None
    for key, code in codes:
        expr = (F.when(value == F.lit(key), code) if expr is None else expr.when(value == F.lit(key), code))
    return expr.otherwise(other)


def device_tags() -> Column:
    """Operating system, network and carrier codes: always three tags."""
    return F.array(
        tag(_code(_i("client"), OS_CODES, OS_OTHER)),
        tag(_code(_s("networkmannername"), NETWORK_CODES, NETWORK_OTHER)),
        tag(_code(_s("ispname"), CARRIER_CODES, CARRIER_OTHER)),
    )


def keyword_tags() -> Column:
    """``K`` + each keyword of 3 to 8 UTF-16 units; the bare keyword rides along for stop-word removal."""
    pieces = split_keep_empty(_s("keywords"), r"\|")
    kept = F.filter(pieces, lambda p: utf16_length(p).between(KEYWORD_MIN, KEYWORD_MAX))
    return F.transform(kept, lambda p: tag(F.concat(F.lit("K"), p), 1, p))


def region_tags() -> Column:
    """``ZP`` + province and ``ZC`` + city, even when empty."""
    return F.array(
        tag(F.concat(F.lit("ZP"), _s("provincename"))),
        tag(F.concat(F.lit("ZC"), _s("cityname"))),
    )


def business_area_tags() -> Column:
    """Needs the ``geohash`` and ``areas`` columns of the cell lookup."""
    return F.transform(area_tags(F.col("geohash"), F.col("areas")), lambda t: tag(t["tag"], t["weight"]))


def id_tags(ids: Column) -> Column:
    """One weight-0 tag per device id, the id string itself."""
    return F.transform(ids, lambda i: tag(i, 0))


def custom_family(tagger: Tagger) -> Column:
    """Adapt a user tagger returning ``array<struct<tag, weight>>`` to the tag struct."""
    return F.transform(tagger(), lambda t: tag(t["tag"], t["weight"]))


def pandas_tagger(function: Callable[..., pd.Series], *columns: str) -> Tagger:
    """A tagger for ``custom`` from a function over pandas series of log columns.

    The function returns a series with a list of tag texts for each row, which
    get weight 1.  It runs on Arrow batches, next to the built-in families.
    """
    tags = F.pandas_udf(function, "array<string>")
    return lambda: F.transform(tags(*columns), lambda text: F.struct(text.alias("tag"), F.lit(1).alias("weight")))


def enrich(log: DataFrame, dictionary: DataFrame, cells: DataFrame, fill_names: bool = True) -> DataFrame:
    """Join the lookups that tagging needs: app names and the cell areas of each row."""
    if fill_names:
        log = fill_app_name(log, dictionary)
    return lookup_business_areas(with_geo_cell(log), cells)


def expand_tags(
    rows: DataFrame, families: list[Column], keep: list[str | Column], stop_words: DataFrame | None
) -> DataFrame:
    """``keep`` columns plus one ``(tag, weight)`` row per tag, stop words removed."""
    exploded = rows.select(*keep, F.inline(F.concat(*families)))
    if stop_words is None:
        return exploded.drop("word")
    stop = stop_words.select(F.col("word").alias("_stop")).distinct()
    # Rows that are not keyword tags get keys that match no stop word and
    # spread evenly, instead of sharing one null key in a shuffle.
    key = F.coalesce(
        F.concat(F.lit("K"), F.col("word")),
        F.concat(F.lit("#"), F.xxhash64(*[F.col(c) for c in exploded.columns]).cast("string")),
    )
    stop_keyed = stop.select(F.concat(F.lit("K"), F.col("_stop")).alias("_stop"))
    kept = exploded.withColumn("_key", key).join(stop_keyed, F.col("_key") == F.col("_stop"), "left_anti").drop("_key")
    return kept.drop("word")


def row_tags(
    log: DataFrame,
    dictionary: DataFrame,
    stop_words: DataFrame,
    cells: DataFrame,
    keep: list[str | Column] | None = None,
    custom: list[Tagger] | None = None,
    extra: list[Column] | None = None,
) -> DataFrame:
    """All tags of each log row: ``keep`` columns, ``tag``, ``weight``; nothing deduplicated.

    ``custom`` taggers add user-defined families; ``extra`` adds further
    tag arrays built with :func:`tag` (such as :func:`id_tags`).
    """
    keep = keep if keep is not None else ["sessionid"]
    rows = enrich(log, dictionary, cells)
    families = [
        ad_slot_tags(),
        app_tags(F.col("appname")),
        channel_tags(),
        device_tags(),
        keyword_tags(),
        region_tags(),
        business_area_tags(),
    ]
    families += [custom_family(t) for t in custom or []]
    families += extra or []
    return expand_tags(rows, families, keep, stop_words)


def row_tags_literal(
    log: DataFrame,
    dictionary: DataFrame,
    cells: DataFrame,
    keep: list[str | Column] | None = None,
) -> DataFrame:
    """Tags as the original tagger emitted them (see the module notes)."""
    keep = keep if keep is not None else ["sessionid"]
    has_invalid = dictionary.where(F.col("appid") == F.lit("-1")).limit(1).count() > 0
    rows = enrich(log, dictionary, cells, fill_names=False)
    families = [
        ad_slot_tags(literal=True),
        literal_app_tags(has_invalid),
        channel_tags(),
        device_tags(),
        keyword_tags(),
        region_tags(),
        business_area_tags(),
    ]
    return expand_tags(rows, families, keep, None)


def single_family(log: DataFrame, family: Column, keep: list[str] | None = None) -> DataFrame:
    """Expand one family on its own: ``keep`` columns, ``tag``, ``weight``."""
    keep = keep if keep is not None else ["sessionid"]
    return log.select(*keep, F.inline(family)).drop("word")
