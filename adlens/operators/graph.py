"""Connected components of large undirected graphs, as DataFrame rounds.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which
converge in O(log^2 n) rounds.  Edges are kept as ``(hi, lo)`` pairs with
``hi > lo``; each step is a grouped minimum, a join back to the edges and a
de-duplication, so no task ever holds a vertex's neighbour list.

A hub vertex makes one join key hot.  Adaptive execution splits such a key
only when both sides of the join were shuffled for the join itself, so the
joins compare the inverted keys: the output of the grouped minimum can't
serve them as it is.

Each round ends with a reliable checkpoint in the shared folder, so lineage
stays short and a lost executor only costs the current round.  The rounds
stop when one returns the edges it was given: stars around the smallest
vertex of each component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.settings import checkpointed


def _same(left: Column, right: Column) -> Column:
    """Equality of two keys that no earlier shuffle has already arranged."""
    return F.bitwise_not(left) == F.bitwise_not(right)


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex of its neighbourhood.

    Emits exactly one edge per input edge; repeats are removed by the
    small-star step that always follows, which saves a shuffle per round.
    """
    both = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return edges.join(smallest, _same(edges["lo"], smallest["u"])).select(F.col("hi"), F.col("m").alias("lo"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    joined = edges.join(smallest, _same(edges["hi"], smallest["u"]))
    # One row gives the links of its smaller neighbour and of the vertex itself.
    links = F.array(F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")), F.struct("hi", F.col("m").alias("lo")))
    return joined.select(F.inline(links)).where("hi != lo").distinct()


def _signature(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    src: str = "src",
    dst: str = "dst",
    vertex_col: str = "id",
) -> DataFrame:
    """``(id, component)`` for every vertex: the smallest vertex id of its component.

    ``edges`` has integer ``src`` and ``dst`` columns; edges are undirected
    and may repeat or loop, and their source is read once.  An edge with a
    null end joins nothing.  ``vertices`` (optional, column ``vertex_col``)
    adds isolated vertices.
    """
    a, b = F.col(src), F.col(dst)
    given = checkpointed(
        edges.where(a.isNotNull() | b.isNotNull())
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), (a.isNotNull() & b.isNotNull()).alias("whole"))
        .distinct()
    )
    current = given.where("whole and hi != lo").select("hi", "lo")
    before, after = None, _signature(current)
    while after != before:
        current = checkpointed(small_star(large_star(current)))
        before, after = after, _signature(current)

    ids = given.select(F.explode(F.array("hi", "lo")).alias("id"))
    if vertices is not None:
        ids = ids.unionByName(vertices.select(F.col(vertex_col).alias("id")))
    ids = ids.where(F.col("id").isNotNull()).distinct()
    return ids.join(current, ids["id"] == current["hi"], "left").select(
        "id", F.coalesce(F.col("lo"), F.col("id")).alias("component")
    )


def encode_strings(values: DataFrame, col: str = "id") -> DataFrame:
    """Dense ``long`` codes for distinct strings that keep their order.

    Values are range-sorted and numbered with ``monotonically_increasing_id``,
    which grows with the sort order across partitions, so the smallest code
    of a set is the code of its smallest string.  The mapping is checkpointed
    so that retried tasks see the same codes.
    """
    ordered = values.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct().orderBy("value")
    return checkpointed(ordered.withColumn("code", F.monotonically_increasing_id()))


def string_components(edges: DataFrame, src: str = "src", dst: str = "dst", numbered: bool = False) -> DataFrame:
    """Components of a graph whose vertices are strings: ``(id, component)``.

    The component key is the smallest id string (code-point order), or with
    ``numbered`` a number that stands for it and takes less room.  Every
    vertex must occur in some edge; a vertex alone gives a self-edge.  The
    edges are materialised once, so their source is read a single time.
    """
    edges = checkpointed(edges.select(F.col(src).alias(src), F.col(dst).alias(dst)))
    codes = encode_strings(
        edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id")))
    )
    src_codes = codes.select(F.col("value").alias("_s"), F.col("code").alias("s"))
    dst_codes = codes.select(F.col("value").alias("_d"), F.col("code").alias("d"))
    coded = (
        edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d"))
        .join(src_codes, "_s")
        .join(dst_codes, "_d")
        .select("s", "d")
    )
    labels = connected_components(coded, codes, src="s", dst="d", vertex_col="code")
    names = codes.select(F.col("code").alias("id"), F.col("value").alias("id_text"))
    keys = codes.select(F.col("code").alias("component"), F.col("value").alias("component_text"))
    named = labels.join(names, "id")
    if numbered:
        return named.select(F.col("id_text").alias("id"), "component")
    return (
        named.join(keys, "component")
        .select(F.col("id_text").alias("id"), F.col("component_text").alias("component"))
    )
