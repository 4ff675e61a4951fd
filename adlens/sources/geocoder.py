"""Stored reverse-geocoder replies: usability, business areas and points of interest.

A reply body is one JSON document.  It is *usable* when ``status``, read as
text, is a nonzero integer and ``regeocode`` is a non-empty object.  Lists in
the reply are irregular (``[]``, ``[[]]``, non-object elements, nameless
objects), so each value is judged by its own type: a single odd element never
voids its neighbours.  Values are taken from the text of the body itself, which
keeps the order of keys; of a repeated key the first value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _json(document: Column, path: str) -> Column:
    """The value at ``path`` as JSON text: a string keeps its quotes, which tell it from an object's text."""
    return F.get_json_object(F.concat(F.lit("["), document, F.lit("]")), "$[*]" + path)


def _is_one_document(text: Column) -> Column:
    """Whether the text is exactly one JSON value: it must fit both into an object and into an array."""
    keys = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))
    return (F.size(keys) == 1) & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)


def _objects(values: Column) -> Column:
    """The JSON texts of those elements of a JSON array that are objects."""
    texts = F.from_json(values, "array<string>")
    # Variants know the type of each element, but refuse arrays in which an object repeats a key.
    # There, a string that holds the text of an object passes for one.
    variants = F.try_variant_get(F.try_parse_json(values), "$", "array<variant>")

    def is_object(text: Column, i: Column) -> Column:
        by_type = F.schema_of_variant(F.get(variants, i)).startswith("OBJECT<")
        return F.coalesce(by_type, F.json_object_keys(text).isNotNull())

    return F.coalesce(F.filter(texts, is_object), F.array().cast("array<string>"))


def parse_replies(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``usable`` and the JSON text ``regeocode`` to each reply row.

    Malformed JSON, more than one document, a zero or non-integer status, and a
    missing, empty or non-object ``regeocode`` make a reply unusable.
    """
    body = F.col(body_col)
    regeocode = _json(body, ".regeocode")
    usable = (
        _is_one_document(body)
        & F.get_json_object(body, "$.status").rlike(r"\A[+-]?0*[1-9][0-9]*\z")
        & regeocode.startswith("{")
        & (regeocode != "{}")
    )
    return replies.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "regeocode", F.when(F.col("usable"), regeocode)
    )


def usable_replies(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Only the usable replies, with their parsed ``regeocode``."""
    return parse_replies(replies, body_col).where("usable").drop("usable")


def business_area_names(regeocode: Column) -> Column:
    """Names of ``addressComponent.businessAreas`` elements that are objects with a non-empty name.

    Names are kept whole (commas and spaces included), in document order.
    """
    elements = _objects(_json(regeocode, ".addressComponent.businessAreas"))
    names = F.transform(elements, lambda e: F.when(_json(e, ".name").startswith('"'), F.get_json_object(e, "$.name")))
    return F.filter(names, lambda n: n.isNotNull() & (n != F.lit("")))


def extract_business_areas(replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per usable reply: ``keep`` columns and its business-area list ``areas``."""
    keep = keep if keep is not None else ["geohash", "fetched_at"]
    return usable_replies(replies).select(*keep, business_area_names(F.col("regeocode")).alias("areas"))


def extract_pois(replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per object element of ``regeocode.pois`` in every usable reply.

    ``name``, ``businessarea`` and ``type`` are the element's fields as text:
    strings as they are, arrays as compact JSON (``[]`` stays ``'[]'``),
    missing fields null.  Non-object elements are skipped.
    """
    keep = keep if keep is not None else ["geohash", "fetched_at"]
    fields = [F.get_json_object("element", f"$.{name}").alias(name) for name in ("name", "businessarea", "type")]
    return (
        usable_replies(replies)
        .select(*keep, F.explode(_objects(_json(F.col("regeocode"), ".pois"))).alias("element"))
        .select(*keep, *fields)
    )


def read_reply_lines(spark, path: str) -> DataFrame:
    """Geocoder replies stored one JSON document per line, as ``DataFrame[body]``."""
    return spark.read.text(path).select(F.col("value").alias("body"))
