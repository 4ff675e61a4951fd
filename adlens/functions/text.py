"""String rules shared by the parsers and taggers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Character.isWhitespace: Unicode space separators other than the
# no-break spaces, plus tab, line breaks and the separators U+001C..U+001F.
_BLANK = r"\A\p{javaWhitespace}*\z"


def is_blank(col: Column) -> Column:
    """True when the text is empty or holds only Java whitespace (tab, U+3000, ...)."""
    return col.rlike(_BLANK)


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length`` counts it."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def split_keep_empty(col: Column, sep_regex: str) -> Column:
    """Split on every separator, keeping empty fields (including trailing ones)."""
    return F.split(col, sep_regex, -1)


def split_drop_trailing(col: Column, sep: str) -> Column:
    """Split like Java's ``String.split``: trailing empty pieces are dropped.

    ``''`` gives ``['']``; a text of separators only gives ``[]``.
    ``sep`` is a single literal character.
    """
    sep_re = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    trimmed = F.regexp_replace(col, f"(?:{sep_re})+\\z", "")
    return (
        F.when((trimmed == F.lit("")) & (col != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, sep_re, -1))
    )
