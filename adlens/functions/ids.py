"""Device identifiers of a log row.

The log carries five id kinds (imei, mac, idfa, openudid, androidid), each
raw, as MD5 and as SHA-1: fifteen columns in all, ``''`` when absent.  Two
prefixing schemes exist: the *primary* key of a row (profiles per device) and
the *all ids* list (identity linking).  They differ in the order of the last
two kinds and in their prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import is_blank

RAW_KINDS = ["imei", "mac", "idfa", "openudid", "androidid"]
ID_COLUMNS = RAW_KINDS + [k + "md5" for k in RAW_KINDS] + [k + "sha1" for k in RAW_KINDS]

# Primary key scheme: kind order and prefixes; md5 columns add "M", sha1 "S",
# and the prefix is followed by ": ".
PRIMARY_ORDER = [
    ("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AOD"),
]
# All-ids scheme: kind order and prefixes; md5 adds "M", sha1 "S", no separator.
ALL_IDS_ORDER = [
    ("imei", "TM"), ("mac", "MC"), ("idfa", "ID"), ("androidid", "AD"), ("openudid", "OU"),
]


def _scheme(order: list[tuple[str, str]]) -> list[tuple[str, str]]:
    return (
        [(c, p) for c, p in order]
        + [(c + "md5", p + "M") for c, p in order]
        + [(c + "sha1", p + "S") for c, p in order]
    )


def _id(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def has_device_id() -> Column:
    """True when any of the fifteen id columns is non-empty (whitespace counts)."""
    cond = F.lit(False)
    for name in ID_COLUMNS:
        cond = cond | (_id(name) != F.lit(""))
    return cond


def primary_user_id() -> Column:
    """First non-blank id in priority order as ``PREFIX: value``; null when all are blank."""
    return F.coalesce(
        *[
            F.when(~is_blank(_id(c)), F.concat(F.lit(prefix + ": "), _id(c)))
            for c, prefix in _scheme(PRIMARY_ORDER)
        ]
    )


def all_user_ids() -> Column:
    """Every non-empty id, prefixed by kind, in the linking order (whitespace ids kept)."""
    return F.array_compact(
        F.array(
            *[
                F.when(_id(c) != F.lit(""), F.concat(F.lit(prefix), _id(c)))
                for c, prefix in _scheme(ALL_IDS_ORDER)
            ]
        )
    )
