"""Credentials in texts, found with Spark's own regular expressions and windows.

Some parts of a credential give themselves away: a value assigned to a name
such as ``password``, a cloud access key id, a long hexadecimal string.  Others
mean little alone: a user name, a random-looking word, an address.  Such weak
parts are reported only where complementary parts lie within the same scope,
with at most ``SCOPE`` characters between them: an interval join of identifiers,
secrets and endpoints, written as a window over the ends of all parts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 200


class Kind(NamedTuple):
    name: str
    role: str
    pattern: str
    least: int = 0
    group: int = 0


#: Listed in the order in which spans with the same start are reported.
KINDS = (
    Kind(
        "assign",
        "secret",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
    ),
    Kind("access", "identifier", r"AKIA[A-Z0-9]+", least=16),
    Kind("hex", "secret", r"[0-9a-f]{32,}+"),
    Kind(
        "login",
        "identifier",
        r"(?i)\b(?:user(?:name)?|login|account|client_?id)\x20*[:=]\x20*[A-Z0-9._@-]{3,}+"
        r"|(?<![A-Z0-9._-])[A-Z0-9._-]++@[A-Z0-9-]++(?:\.[A-Z0-9-]++)+",
    ),
    Kind(
        "random",
        "secret",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}+",
    ),
    Kind(
        "endpoint",
        "endpoint",
        r"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]{4,}+"
        r"|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?(?![0-9.])",
    ),
)
STRONG = ("assign", "access", "hex")


def _matches(text: Column, order: int) -> Column:
    """The leftmost matches of a kind: their place, length, distance from the match before, and whether they count."""
    kind = KINDS[order]
    pairs = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)).alias("value"),
    )
    found = F.transform(
        F.filter(pairs, lambda x: x["found"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(order).alias("kind"),
            i.alias("nth"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["found"]).alias("length"),
            (F.length(x["value"]) >= kind.least).alias("counts"),
        ),
    )
    return F.when(text.rlike(kind.pattern), found)


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ","
    )


def find_credentials(docs: DataFrame) -> DataFrame:
    """The credentials of every text, one row per document.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``found`` (an array of ``start``, ``end`` and ``kind`` number), ``base`` and
    ``spans``.  The last two list ``kind:start:end`` by start and kind; ``base``
    holds the kinds that stand on their own, ``spans`` all.  Positions count
    characters, and the end is exclusive.

    A null text is empty and has no credentials.  Each row is judged by itself,
    so repeated or null ids do no harm.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = F.flatten(F.array_compact(F.array(*(_matches(text, i) for i in range(len(KINDS))))))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), parts.alias("parts"))
    matches = rows.select("doc_id", "row", F.explode_outer("parts").alias("part")).repartition("row")
    before = Window.partitionBy("row", "part.kind").orderBy("part.nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = matches.select(
        "doc_id",
        "row",
        "part.kind",
        F.sum(F.col("part.gap") + F.col("part.length")).over(before).alias("end"),
        "part.length",
        "part.counts",
    ).withColumn("start", F.col("end") - F.col("length"))
    # Each part stands where it starts, and again where its scope ends, to look back at all that started by then.
    ends = placed.withColumn("looks", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "at", F.when(F.col("looks"), F.col("end") + SCOPE).otherwise(F.col("start"))
    )

    def within_scope(role: str) -> Column:
        kinds = [i for i, kind in enumerate(KINDS) if kind.role == role]
        started = Window.partitionBy("row").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        last = F.max(F.when(F.col("kind").isin(kinds) & F.col("counts") & ~F.col("looks"), F.col("end"))).over(started)
        return F.coalesce(last >= F.col("start") - SCOPE, F.lit(False))

    reported = (
        ends.withColumns({role: within_scope(role) for role in ("identifier", "secret", "endpoint")})
        .where("looks")
        .withColumn(
            "counts",
            F.col("counts")
            & F.when(F.col("kind") < len(STRONG), True)
            .when(F.col("kind") == 3, F.col("secret"))
            .when(F.col("kind") == 4, F.col("identifier"))
            .otherwise(F.col("secret") & F.col("identifier")),
        )
        .withColumn("span", F.when(F.col("counts"), F.struct("start", "kind", "end")))
    )
    count = {f"n_{KINDS[i].name}": F.count_if(F.col("counts") & (F.col("kind") == i)) for i in range(len(STRONG))}
    found = reported.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        *(value.alias(name) for name, value in count.items()),
        F.array_sort(F.collect_list("span")).alias("found"),
    )
    return found.select(
        "doc_id",
        *count,
        "found",
        _listed(F.filter("found", lambda x: x["kind"] < len(STRONG))).alias("base"),
        _listed(F.col("found")).alias("spans"),
    )


def mask_credentials(docs: DataFrame, mask: str = "[credential]") -> DataFrame:
    """The same rows and columns, with every reported span of ``text`` replaced by ``mask``.

    Texts without credentials, null and empty ones included, stay as they are.
    """
    key = F.xxhash64("doc_id", "text")
    found = (
        find_credentials(docs.select(key.alias("doc_id"), "text"))
        .where(F.size("found") > 0)
        .select(F.col("doc_id").alias("_key"), F.col("found").alias("_found"))
        .dropDuplicates(["_key"])
    )

    def pieces(done: Column, span: Column) -> Column:
        # A span that overlaps the one before only moves the end of what is masked.
        start, at = span["start"], done["at"]
        gap = F.col("text").substr(at + 1, (start - at).cast("int"))
        return F.struct(
            F.when((start >= at) & (span["end"] > at), F.concat(done["out"], gap, F.lit(mask)))
            .otherwise(done["out"])
            .alias("out"),
            F.greatest(at, span["end"].cast("int")).alias("at"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate(
        "_found", start, pieces, lambda done: F.concat(done["out"], F.col("text").substr(done["at"] + 1, F.length("text")))
    )
    text = F.when(F.col("_found").isNull(), F.col("text")).otherwise(masked)
    return docs.withColumn("_key", key).join(found, "_key", "left").withColumn("text", text).select(*docs.columns)
