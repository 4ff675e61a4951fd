"""A training mix of sources by temperature, drawn as permutations of blocks.

A source's weight is its share of all tokens raised to an exponent: 1 keeps
the natural shares, 0 makes all sources equal, and more than 1 favours the
largest.  The exponent is found by
narrowing an interval until the mix meets a target entropy or a limit on how
often a source repeats.

A source is read in passes.  Each pass takes its blocks in another order, and
the last one ends where the source's budget does.  Where it ends is one
position and one hash per source, so a document's uses follow from its own id
and its source's row, and texts are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.settings import checkpointed

BLOCKS = 4096
GRID = 32
ROUNDS = 5
HIGHEST_EXPONENT = 64.0


def _exponent(sources: DataFrame, budget: int, repeats: float | None, entropy: float | None) -> float:
    """The smallest exponent whose mix repeats no source more than allowed, or isn't above the entropy."""
    # No exponent repeats sources less than 1 does.
    low, high = 0.0, 1.0 if repeats is not None else HIGHEST_EXPONENT
    for _ in range(ROUNDS):
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        sums = []
        for i, a in enumerate(grid):
            power = F.pow("share", F.lit(a))
            sums += [F.sum(power).alias(f"sum{i}"), F.sum(power * F.log("share")).alias(f"log{i}")]
            sums.append(F.max(power / F.col("tokens")).alias(f"most{i}"))
        row = sources.agg(*sums).first()
        fits = []
        for i, a in enumerate(grid):
            total = row[f"sum{i}"]
            if repeats is not None:
                fits.append(budget * row[f"most{i}"] / total <= repeats + 1e-9)
            else:
                fits.append(math.log(total) - a * row[f"log{i}"] / total <= entropy + 1e-9)
        if True not in fits:
            raise ValueError("no weights meet the target: it is below what the budget or equally large sources allow")
        i = fits.index(True)
        if i == 0:
            return grid[0]
        low, high = grid[i - 1], grid[i]
    return high


def _place(block: Column, nth_pass: Column) -> Column:
    """A block's position in a pass: an odd factor and a shift permute all positions."""
    factor = F.pmod(F.xxhash64(nth_pass, F.lit("factor")), F.lit(BLOCKS)) * 2 + 1
    return F.pmod(block * factor + F.pmod(F.xxhash64(nth_pass, F.lit("shift")), F.lit(BLOCKS)), F.lit(BLOCKS))


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    repeats: float | None = None,
    entropy: float | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The uses of documents in a training mix of ``budget`` words, one row for each use.

    Give either ``repeats``, how often a source may be read on average, or
    ``entropy``, the most that the sources' weights may have, in nats.  The
    exponent is the smallest one that keeps to it; a target that no exponent
    meets is an error.  ``budget`` defaults to the number of words there are.

    Returns ``doc_id``, ``source``, ``n_words``, ``weight`` (the source's),
    ``pass`` (from 0), ``place`` and the columns named in ``keep``.  ``place``
    runs from 0 to 1 within each source, so reading in its order keeps to the
    weights throughout.

    A null source is a source of its own.  Texts without words add nothing to
    a budget and are used once in each whole pass.  A source without words is
    left out, so an empty corpus gives an empty mix.  Rows that repeat an id
    are used alike.
    """
    if (repeats is None) == (entropy is None):
        raise ValueError("give either repeats or entropy")
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    key = F.xxhash64("doc_id", F.lit("order"))
    docs = docs.select("doc_id", "source", *keep, words.cast("long").alias("n_words"), key.alias("key")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS))
    )
    sizes = checkpointed(docs.groupBy("source", "block").agg(F.sum("n_words").alias("tokens")))
    sources = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    total, largest = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    budget = (total or 0) if budget is None else budget
    # Only the proportions of shares matter; the largest is 1.
    sources = checkpointed(sources.withColumn("share", F.col("tokens") / (largest or 1)))
    exponent = _exponent(sources, budget, repeats, entropy) if total else 1.0
    scale = sources.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    plan = (
        sources.withColumn("weight", F.pow("share", F.lit(exponent)) / scale)
        .withColumn("passes", F.col("weight") * budget / F.col("tokens"))
        .withColumn("whole", F.floor("passes"))
        .withColumn("rest", F.round((F.col("passes") - F.col("whole")) * F.col("tokens")))
        .select(F.col("source").alias("of"), "weight", "passes", "whole", "rest")
    )

    # The last pass ends in the block where the running sum reaches the rest of the budget.
    running = Window.partitionBy("of").orderBy("place")
    ends = (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("place", _place(F.col("block"), F.col("whole")))
        .withColumn("before", F.sum("tokens").over(running) - F.col("tokens"))
        .where("before < rest")
        .groupBy("of")
        .agg(F.max_by(F.struct("block", "place", (F.col("rest") - F.col("before")).alias("left")), "place").alias("end"))
        .select(F.col("of").alias("ends_of"), "end.*")
    )
    last = docs.select("source", "block", "key", "n_words").join(
        ends, F.col("source").eqNullSafe(F.col("ends_of")) & (docs["block"] == ends["block"])
    )
    cuts = (
        last.withColumn("upto", F.sum("n_words").over(Window.partitionBy("ends_of").orderBy("key")))
        .where("upto <= left")
        .groupBy(F.col("ends_of").alias("cuts_of"))
        .agg(F.max("key").alias("last_key"))
    )
    plan = checkpointed(
        plan.join(ends, F.col("of").eqNullSafe(F.col("ends_of")), "left")
        .join(cuts, F.col("of").eqNullSafe(F.col("cuts_of")), "left")
        .select("of", "weight", "passes", "whole", F.col("place").alias("last_place"), "last_key")
    )

    place = _place(F.col("block"), F.col("pass"))
    within = F.col("key") / 2.0**64 + 0.5
    inside = (place < F.col("last_place")) | ((place == F.col("last_place")) & (F.col("key") <= F.col("last_key")))
    return (
        docs.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("whole"))))
        .where((F.col("pass") < F.col("whole")) | F.coalesce(inside, F.lit(False)))
        .withColumn("place", (F.col("pass") + (place + within) / BLOCKS) / F.greatest("passes", F.lit(1e-9)))
        .select("doc_id", "source", *keep, "n_words", "weight", F.col("pass").cast("int").alias("pass"), "place")
    )
