"""Near-duplicate documents: an exact Jaccard join on word shingles, found through parity sketches.

A document's set holds its distinct shingles.  Every shingle flips one bit of
a sketch, so two sketches differ in at most as many bits as the sets differ in
shingles.  Sets that reach the threshold differ in at most ``D`` shingles,
where ``D`` follows from the size band.  A band's sketch therefore has more
than ``D`` parts, some of which must be equal in both documents, and equal
parts are found by grouping on their hash.

1. One pass over the texts writes the hashed parts.  Copies that a task has
   already seen add nothing.
2. Documents that share a part form families (connected components).
3. Each family's sets are compared once.  Whole sketches rule most pairs out,
   the sets themselves decide the rest, and pairs that are already connected
   are skipped.  A family too large for one task is dealt out as pairs of
   blocks, so memory stays bounded and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.grouping import groups
from adlens.llm.words import Words, mix, shingles, slices, text_bytes
from adlens.operators.graph import connected_components
from adlens.settings import checkpointed

BLOCK_BYTES = 16 << 20
SPARE_PARTS = 1.2


def size_bands(percent: int, largest: int) -> list[int]:
    """Lower ends of the size bands; sets that link lie in the same band or in neighbouring ones."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 100 // percent + 1)
    return ends


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Where a new value starts in an ordered array."""
    new = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


def _sketch(found: np.ndarray, words: int) -> np.ndarray:
    """Parity sketch of a sorted set of hashes, as ``words`` 64-bit words."""
    cell = ((found >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
    at = _changes(cell)
    sketch = np.zeros(words, dtype=np.uint64)
    sketch[cell[at].astype(np.int64)] = np.bitwise_xor.reduceat(np.uint64(1) << (found & np.uint64(63)), at)
    return sketch


def _parts_of(found: np.ndarray, band: int, most: int) -> tuple[np.ndarray, int]:
    """The parts of one set's sketch in a band whose linked sets differ in ``most`` shingles at most.

    A part is the XOR of its shingles' hashes, which stands for their bits in a
    very wide sketch.  Linked sets agree in all but ``most`` parts.  That leaves
    some parts to spare, whose number is returned: first the empty ones, which
    are left out, then as many of those that most other documents have too.
    """
    parts = int(SPARE_PARTS * most) + 2
    place = (((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
    at = _changes(place)
    hashes = np.zeros(parts, dtype=np.uint64)
    hashes[place[at]] = np.bitwise_xor.reduceat(mix(found + np.uint64(1)), at)
    spare = parts - most - 1 - (parts - len(at))
    kept = place[at] if spare >= 0 else np.arange(parts)
    return mix(hashes[kept] + kept.astype(np.uint64) + np.uint64((band + 1) << 40)), max(0, spare)


def _distinct_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, tuple[int, int]]]:
    """Each text's sorted set of shingle hashes, with a 128-bit fingerprint of the set."""
    words = Words(batch.column("text"))
    for at, end in zip(words.first, words.first[1:], strict=False):
        found = np.sort(shingles(words.hashes[at:end], size))
        found = found[_changes(found)]
        yield found, (int(found.sum()), int(mix(found ^ np.uint64(len(found))).sum()))


def _summaries(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [(len(found), *mark) for found, mark in _distinct_sets(batch, size)]
        n, high, low = np.array(sets, dtype=np.uint64).astype(np.int64).T
        n_bytes = np.diff(text_bytes(batch.column("text"))[1])
        yield pa.record_batch(
            [batch.column("doc_id"), n_bytes, n, high, low], names=["doc_id", "n_bytes", "n_shingles", "high", "low"]
        )


def _parts(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The hashed sketch parts of each set, for its own size band and the one below."""
    bands = [1]
    seen: set[tuple[int, int]] = set()
    for batch in slices(batches):
        ids, owners, parts = batch.column("doc_id").to_numpy(zero_copy_only=False), [], []
        for i, (found, mark) in enumerate(_distinct_sets(batch, size)):
            if len(found) == 0 or mark in seen:
                continue
            seen.add(mark)
            if len(found) >= bands[-1]:
                bands = size_bands(percent, 2 * len(found))
            own = int(np.searchsorted(bands, len(found), side="right")) - 1
            for band in range(max(0, own - 1), own + 1):
                most = (100 - percent) * (bands[band + 1] - 1) // percent
                if most:
                    hashes, spare = _parts_of(found, band, most)
                    parts.append(hashes)
                    owners.append((ids[i], spare, len(hashes)))
        if parts:
            owner, spare, times = np.array(owners, dtype=np.int64).T
            yield pa.record_batch(
                [np.concatenate(parts).view(np.int64), np.repeat(owner, times), np.repeat(spare.astype(np.int32), times)],
                names=["part", "doc_id", "spare"],
            )


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that it is connected with by links."""
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, sets = sizes[order], [sets[i] for i in order]
    width = int(np.clip(2 ** np.ceil(np.log2(max(1, sizes[-1]) / 16)), 4, 256))
    sketches = np.stack([_sketch(x, width) for x in sets])
    label = np.arange(len(sets))
    for i, found in enumerate(sets):
        end = int(np.searchsorted(sizes, len(found) * 100 // percent, side="right"))
        apart = np.bitwise_count(sketches[i + 1 : end] ^ sketches[i]).sum(axis=1)
        near = i + 1 + np.flatnonzero(apart * (100 + percent) <= (100 - percent) * (sizes[i + 1 : end] + len(found)))
        near = near[label[near] != label[i]]
        while len(near):
            other, near = near[0], near[1:]
            at = np.minimum(np.searchsorted(sets[other], found), len(sets[other]) - 1)
            shared = int((sets[other][at] == found).sum())
            if 100 * shared >= percent * (len(found) + len(sets[other]) - shared):
                label[label == label[other]] = label[i]
                near = near[label[near] != label[i]]
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, label, order)
    out = np.empty(len(sets), dtype=np.int64)
    out[order] = first[label]
    return out


def _family_links(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for family in groups(batches, "task"):
        ids = family.column("doc_id").to_numpy()
        sets = [found for batch in slices(family.to_batches()) for found, _ in _distinct_sets(batch, size)]
        first = _linked(sets, percent)
        linked = first != np.arange(len(first))
        yield pa.record_batch([ids[linked], ids[first[linked]]], names=["src", "dst"])


def _candidates(parts: DataFrame) -> DataFrame:
    """Pairs ``(doc_id, first)`` that connect all documents which can link.

    Passages that many documents share give them equal parts too.  So each
    document passes over the parts that most documents have, as many as it has
    to spare; linked documents still meet in one of the others.
    """
    part, own = Window.partitionBy("part"), Window.partitionBy("doc_id", "spare")
    most_kept = F.max(F.when(F.col("nth") > F.col("spare"), F.col("copies"))).over(own)
    return (
        parts.withColumn("copies", F.count("*").over(part))
        .where("copies > 1")
        .withColumn("nth", F.row_number().over(own.orderBy(F.desc("copies"))))
        .withColumn("most_kept", most_kept)
        .where("copies <= most_kept")
        .withColumn("first", F.min("doc_id").over(part))
        .where("doc_id != first")
        .select("doc_id", "first")
        .distinct()
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Two documents link when their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more.  ``component_id`` is the
    smallest ``doc_id`` that can be reached by links, the document's own
    included.

    A text with fewer words than ``size`` is one shingle.  A null text, or one
    without words, has no shingles and no links.  Rows that repeat a
    ``doc_id`` are connected with each other.  A null ``doc_id`` links with
    nothing and keeps a null component.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where(F.col("doc_id").isNotNull())
    summaries = checkpointed(
        docs.mapInArrow(partial(_summaries, size=size), "doc_id long, n_bytes long, n_shingles long, high long, low long")
    )

    same = summaries.where("n_shingles > 0 and doc_id is not null")
    smallest = same.groupBy("high", "low").agg(F.min("doc_id").alias("dst"), F.count("*").alias("copies"))
    copies = same.join(smallest.where("copies > 1"), ["high", "low"]).select(F.col("doc_id").alias("src"), "dst")

    parts = known.mapInArrow(partial(_parts, size=size, percent=percent), "part long, doc_id long, spare int")
    families = connected_components(_candidates(parts), src="doc_id", dst="first")

    members = summaries.join(families.withColumnRenamed("id", "doc_id"), "doc_id").select(
        "doc_id", "component", "n_bytes"
    )
    blocks = members.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n_bytes") / BLOCK_BYTES), F.lit(1)).cast("int").alias("blocks")
    )
    tasks = (
        members.join(blocks, "component")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
        .distinct()
    )
    links = (
        known.join(tasks, "doc_id")
        .select("task", "doc_id", "text")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(partial(_family_links, size=size, percent=percent), "src long, dst long")
    )

    components = connected_components(links.unionByName(copies)).withColumnRenamed("id", "doc_id")
    return summaries.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
