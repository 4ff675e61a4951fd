"""Lenient number parsing with the results of Java's parsers.

A raw field that Java's ``Integer.parseInt`` or ``Double.parseDouble`` would
reject becomes 0, so the typed log never holds a null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_int(col: Column) -> Column:
    """Optional sign and ASCII digits that fit an int; anything else is 0.

    Padding, fractions and overflow give 0 (``' 1'``, ``'1.0'``, ``'2147483648'``).
    """
    return F.coalesce(F.when(col.rlike(r"\A[+-]?[0-9]+\z"), col.try_cast("int")), F.lit(0))


def lenient_double(col: Column) -> Column:
    """Java double parsing: padding, exponents and ``d``/``f`` suffixes are allowed.

    Only the spellings ``NaN`` and ``Infinity`` (with an optional sign) name
    special values; ``inf`` or ``nan`` in other cases are unparsable and give 0.0.
    """
    pad = r"[\x00-\x20]*"
    foreign_special = col.rlike(rf"(?i)^{pad}[+-]?(inf|infinity|nan){pad}$") & ~col.rlike(
        rf"^{pad}[+-]?(NaN|Infinity){pad}$"
    )
    stripped = F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    return F.when(foreign_special, F.lit(0.0)).otherwise(
        F.coalesce(stripped.try_cast("double"), F.lit(0.0))
    )
