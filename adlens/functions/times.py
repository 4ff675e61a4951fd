"""Times as the log writes them, ``yyyy-MM-dd HH:mm:ss``; no time zone applies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WELL_FORMED = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def written_day(text: Column) -> Column:
    """The date of a well-formed real time, else null."""
    return F.when(text.rlike(_WELL_FORMED), text.substr(1, 10).try_cast("date"))


def written_second(text: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 on the same clock to a well-formed real time, else null."""
    hour, minute, second = (text.substr(at, 2).try_cast("long") for at in (12, 15, 18))
    return F.unix_date(written_day(text)).cast("long") * 86400 + hour * 3600 + minute * 60 + second
