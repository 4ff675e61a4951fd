"""Removes long passages that a corpus repeats, found by sorting suffixes.

Sorting every suffix of a corpus would move each byte hundreds of times, so
only suffixes at *anchors* are sorted.  The anchor of a passage is the place
where a short run of bytes has the smallest hash within it; equal passages
have the same anchor, wherever they stand.

1. Every text's anchors are grouped by the hash of their run.  An anchor alone
   in its group ends no repeated passage.
2. Anchors whose whole surroundings are equal are one entry with its number of
   copies.  Where a group has several entries, their suffixes are sorted by
   the deep-shallow method of Manzini and Ferragina (2004): multikey sorting
   to a shallow depth, then a blind trie for each group that shares a longer
   prefix.  The reversed text before the anchors is sorted alike.
3. Two entries share a passage when what they have in common before and after
   the anchor is long enough.  Neighbours in both orders tell how far that is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.grouping import groups
from adlens.llm.words import mix, slices, text_bytes
from adlens.settings import checkpointed

GRAM = 64
SHALLOW_WORDS = 4
BATCH_ENTRIES = 100_000
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place, by doubling the length."""
    hashes, length = _CODES[data], 1
    while length < GRAM:
        hashes = hashes[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + hashes[length:]
        length *= 2
    return mix(hashes)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    length = 1
    while 2 * length <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[: len(values) - (width - length)], values[width - length :]) if width > length else values


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Place, gram hash and hash of the surroundings of each anchor."""
    reach = length - GRAM
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        if len(data) < length:
            continue
        grams = _gram_hashes(data)
        bits = max(24, len(grams).bit_length())
        mask = np.uint64((1 << bits) - 1)
        # The place in the low bits makes the first of equal grams the smallest.
        lowest = _lowest((grams & ~mask) | np.arange(len(grams), dtype=np.uint64), reach + 1)
        inside = np.zeros(len(lowest) + 1, dtype=np.int64)
        for start, end in zip(offsets, offsets[1:], strict=False):
            if end - start >= length:
                inside[start] += 1
                inside[end - length + 1] -= 1
        chosen = np.zeros(len(grams), dtype=bool)
        chosen[(lowest[np.cumsum(inside[:-1]) > 0] & mask).astype(np.int64)] = True
        at = np.flatnonzero(chosen)
        text = np.searchsorted(offsets, at, side="right") - 1
        start, end = offsets[text], offsets[text + 1]
        around = np.minimum(at - start, reach).astype(np.uint64) * np.uint64(length + 1)
        around += np.minimum(end - at, length).astype(np.uint64)
        # Grams at most their own length apart cover all of the surroundings.
        for place in [*range(-reach, length - GRAM, GRAM), length - GRAM]:
            around = mix(around + grams[np.clip(at + place, start, end - GRAM)])
        yield pa.record_batch(
            [
                batch.column("key").take(pa.array(text)),
                (at - start).astype(np.int32),
                grams[at].view(np.int64),
                around.view(np.int64),
            ],
            names=["key", "at", "gram", "around"],
        )


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text before (reversed) and after each entry's anchor."""
    reach = length - GRAM
    for batch in slices(batches):
        rows = []
        for text, entries in zip(batch.column("text"), batch.column("entries").to_pylist(), strict=True):
            data = text.as_buffer().to_pybytes()
            for entry in entries:
                at = entry["at"]
                before, after = data[max(0, at - reach) : at][::-1], data[at : at + length]
                rows.append((entry["gram"], entry["around"], before, after))
        if rows:
            yield pa.record_batch(
                [pa.array(x) for x in zip(*rows, strict=True)], names=["gram", "around", "before", "after"]
            )


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differs = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differs.bit_length() + 7) // 8


class BlindTrie:
    """Orders strings that share a long prefix.

    A node tells only at which depth its branches part, and by which byte.  An
    insertion follows the branches without comparing what lies between, then
    compares the string once, with the leaf it came to.
    """

    def __init__(self, texts: list[bytes], numbers: list[int]) -> None:
        self.texts = texts
        self.root: list[int] | tuple[int, dict] = [numbers[0]]  # a leaf lists equal strings
        for number in numbers[1:]:
            self._insert(number)

    @staticmethod
    def _byte(text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else -1

    def _insert(self, number: int) -> None:
        text, leaf = self.texts[number], self.root
        while isinstance(leaf, tuple):
            depth, branches = leaf
            leaf = branches.get(self._byte(text, depth)) or next(iter(branches.values()))
        known = self.texts[leaf[0]]
        shared = _common(text, known)
        if shared == len(text) == len(known):
            leaf.append(number)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = node, node[1][self._byte(text, node[0])]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][self._byte(text, shared)] = [number]
            return
        parted = (shared, {self._byte(known, shared): node, self._byte(text, shared): [number]})
        if above is None:
            self.root = parted
        else:
            above[1][self._byte(text, above[0])] = parted

    def ordered(self) -> Iterator[tuple[int, int]]:
        """Each string's number, with the length it shares with the one before."""
        waiting = [(self.root, 0)]
        while waiting:
            node, shared = waiting.pop()
            if isinstance(node, list):
                yield node[0], shared
                yield from ((number, len(self.texts[number])) for number in node[1:])
                continue
            depth, branches = node
            first, *others = (branches[byte] for byte in sorted(branches))
            waiting += [(child, depth) for child in reversed(others)]
            waiting.append((first, shared))


def deep_shallow_sort(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of the texts, and how many bytes each shares with the one before it."""
    width = 8 * SHALLOW_WORDS
    head = np.frombuffer(b"".join(x[:width].ljust(width, b"\0") for x in texts), dtype=">u8").reshape(len(texts), -1)
    # Multikey sorting with eight bytes as one character: each key orders what the keys before left equal.
    order = np.lexsort(head.T[::-1])
    new = np.ones(len(texts) + 1, dtype=bool)
    new[1:-1] = (head[order[1:]] != head[order[:-1]]).any(axis=1)
    cuts = np.flatnonzero(new)
    shared = np.zeros(len(texts), dtype=np.int64)
    numbers = order.tolist()
    last = None
    for a, b in zip(cuts.tolist(), cuts[1:].tolist(), strict=False):
        if b - a > 1:
            for i, (number, common) in enumerate(BlindTrie(texts, numbers[a:b]).ordered(), a):
                order[i], shared[i] = number, common
        if last is not None:
            shared[a] = _common(texts[last], texts[order[a]])
        last = order[b - 1]
    return order, shared


def _shared_reach(before: list[bytes], after: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For each entry the least and greatest number of bytes before its anchor where a repeated passage starts.

    A passage that starts ``r`` bytes before the anchor is repeated when
    another entry has the same ``r`` bytes before and the rest after.
    """
    n = len(before)
    least, most = np.full(n, length), np.full(n, -1)
    (by_before, same_before), (by_after, same_after) = deep_shallow_sort(before), deep_shallow_sort(after)
    left, right = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    n_before, n_after = np.array([len(x) for x in before]), np.array([len(x) for x in after])
    for r in range(length - GRAM + 1):
        left[by_before] = np.cumsum(same_before < r)
        right[by_after] = np.cumsum(same_after < length - r)
        fits = np.flatnonzero((n_before >= r) & (n_after >= length - r))
        both = left[fits] * (n + 1) + right[fits]
        order = np.argsort(both)
        same = both[order[1:]] == both[order[:-1]]
        hit = np.zeros(len(fits), dtype=bool)
        hit[order[1:][same]] = hit[order[:-1][same]] = True
        hit = fits[hit]
        least[hit], most[hit] = np.minimum(least[hit], r), r
    return least, most


def _sorted_entries(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """How far the repeated passages around each entry's anchor reach."""

    def reaches(held: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(held)
        before, after = table.column("before").to_pylist(), table.column("after").to_pylist()
        least, most = _shared_reach(before, after, length)
        found = most >= 0
        keys = [table.column(name).to_numpy()[found] for name in ("gram", "around")]
        return pa.record_batch([*keys, least[found], most[found]], names=["gram", "around", "least", "most"])

    held, rows = [], 0
    for group in groups(batches, "gram"):
        held.append(group)
        rows += group.num_rows
        if rows >= BATCH_ENTRIES:
            yield reaches(held)
            held, rows = [], 0
    if held:
        yield reaches(held)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            data = text.as_buffer().to_pybytes()
            kept, at, removed, n_spans = [], 0, 0, 0
            for start, end in sorted((x["start"], min(x["end"], len(data))) for x in spans or ()):
                if start > at or not n_spans:
                    kept.append(data[at:start])
                    n_spans += 1
                    at = start
                removed += max(0, end - at)
                at = max(at, end)
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), removed, n_spans, hashlib.sha256(kept).hexdigest(), kept))
        n_bytes, removed, n_spans, digest, kept = zip(*rows, strict=True)
        yield pa.record_batch(
            [batch.column("doc_id"), n_bytes, removed, n_spans, digest, pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every text without the bytes of passages that the corpus repeats.

    A byte goes when some string of ``length`` bytes around it also starts at
    another place, in the same text or another.  All copies go, the first
    included.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept_sha256`` and ``kept``, the remaining bytes; they can
    break within a character.

    A null text is empty and keeps nothing.  Repeated rows are copies of each
    other.  Other columns are ignored.  ``length`` must be above ``GRAM``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))

    group, entry = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    anchors = checkpointed(
        docs.select("key", "text")
        .mapInArrow(partial(_anchors, length=length), "key long, at int, gram long, around long")
        .repartition("gram")
        .withColumn("first", F.row_number().over(entry.orderBy("key", "at")) == 1)
        .withColumn("copies", F.count("*").over(entry))
        .withColumn("members", F.count("*").over(group))
        .where("members > 1")
        .withColumn("varied", F.col("copies") < F.col("members"))
        .drop("members")
    )

    entries = (
        anchors.where("varied and first")
        .groupBy("key")
        .agg(F.collect_list(F.struct("at", "gram", "around")).alias("entries"))
    )
    reaches = (
        docs.join(entries, "key")
        .select("doc_id", "text", "entries")
        .mapInArrow(
            partial(_surroundings, length=length), "gram long, around long, before binary, after binary"
        )
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(partial(_sorted_entries, length=length), "gram long, around long, least long, most long")
    )
    alone = anchors.where("copies = 1").join(reaches, ["gram", "around"])
    # All that surrounds an entry with copies is repeated; it may end with the text.
    spans = (
        alone.select("key", (F.col("at") - F.col("most")).alias("start"), (F.col("at") - F.col("least")).alias("last"))
        .unionByName(
            anchors.where("copies > 1").select(
                "key", F.greatest(F.col("at") - (length - GRAM), F.lit(0)).alias("start"), F.col("at").alias("last")
            )
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", (F.col("last") + length).alias("end"))).alias("spans"))
    )
    return (
        docs.join(spans, "key", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
        )
    )
