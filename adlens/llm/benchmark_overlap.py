"""Benchmark passages in training texts, replaced words included.

Fixed masks pick every fifth word, say, and ignore the words between.  A
stretch with four replaced words has five such series, of which at least one
has no replaced word, so some mask finds it wherever the words are replaced.
The words that the masks pick in the benchmark are hashed together and looked
up at every place of every text.  Each hit fixes how item and text line up; the
whole item is then compared word by word along that line.

The benchmark is taken in blocks of bounded size, and each block meets all
texts, so the texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import Words, mix, slices

BLOCK_BYTES = 4 << 20
TABLE_BITS = 22
COMPARED_WORDS = 1 << 20
LISTED_HITS = 1 << 20


def masks(words: int, least: int, similarity: float) -> dict[int, int]:
    """Step and number of words of the masks that find every reported place of an item with so many words.

    Of a stretch with ``n`` replaced words, one of the ``n + 1`` series that take
    every word at a distance of ``n + 1`` has none of them.
    """
    found: dict[int, int] = {}
    # A longer stretch has a half with the same share, so twice the least length is enough to look at.
    least = min(least, words)
    for length in range(least, min(words, 2 * least) + 1):
        step = 1 + int((1 - similarity) * length + 1e-9)
        found[step] = min(length // step, found.get(step, length))
    return found


def _seeds(hashes: np.ndarray, step: int, size: int) -> np.ndarray:
    """The hash, at each place, of ``size`` words at a distance of ``step``."""
    n = max(len(hashes) - (size - 1) * step, 0)
    total = np.full(n, step << 32 | size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i * step : i * step + n]
    return mix(total)


def _best_stretches(equal: np.ndarray, inside: np.ndarray, least: int, similarity: float) -> tuple[np.ndarray, ...]:
    """For each line its best stretch of at least ``least`` words, and whether that has the required share.

    The best stretch has the most equal words above the share.  Words that
    aren't ``inside`` the text are never part of one that has it.
    """
    worth = np.where(equal, 1 - similarity, -similarity) + 1e-9
    sums = np.zeros((len(equal), equal.shape[1] + 1))
    np.cumsum(np.where(inside, worth, -2.0 * equal.shape[1]), axis=1, out=sums[:, 1:])
    gain = sums[:, least:] - np.minimum.accumulate(sums[:, : sums.shape[1] - least], axis=1)
    end = np.argmax(gain, axis=1)
    before = np.arange(gain.shape[1]) <= end[:, None]
    start = np.argmin(np.where(before, sums[:, : gain.shape[1]], np.inf), axis=1)
    return start, end + least, gain[np.arange(len(gain)), end] >= 0


class Passages:
    """The words and seeds of a block of benchmark items."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, least: int, similarity: float) -> None:
        words = Words(texts)
        self.ids = ids
        self.words = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:], strict=False)]
        by_item = [masks(len(x), least, similarity) if len(x) else {} for x in self.words]
        self.masks = sorted({mask for found in by_item for mask in found.items()})
        found = [
            (i, _seeds(self.words[i], step, size)) for i, own in enumerate(by_item) for step, size in own.items()
        ]
        seeds = np.concatenate([np.zeros(0, np.uint64), *(x for _, x in found)])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.items = np.repeat(np.array([i for i, _ in found], np.int64), [len(x) for _, x in found])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(x)) for _, x in found)])[order]
        self.table = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.table[(self.seeds >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True

    def lines(self, words: Words) -> Iterator[np.ndarray]:
        """The distinct lines of some hits after the others, by item.

        A line is the item's number, the text's, and the word where the item
        would start.  Texts and items that repeat few words have far more hits
        than words, so hits are taken in parts of bounded size.
        """
        for step, size in self.masks:
            seeds = _seeds(words.hashes, step, size)
            at = np.flatnonzero(self.table[(seeds >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
            text = np.searchsorted(words.first, at, side="right") - 1
            whole = at + (size - 1) * step < words.first[text + 1]
            at, text = at[whole], text[whole]
            low, high = (np.searchsorted(self.seeds, seeds[at], side=side) for side in ("left", "right"))
            hits = np.cumsum(high - low)
            part = hits // LISTED_HITS
            for places in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
                times = (high - low)[places]
                first = np.repeat(low[places] - np.cumsum(times) + times, times)
                hit = first + np.arange(len(first))
                start = np.repeat(at[places], times) - self.places[hit]
                lines = np.stack([self.items[hit], np.repeat(text[places], times), start])
                lines = lines[:, np.lexsort(lines[::-1])]
                new = np.ones(lines.shape[1], dtype=bool)
                new[1:] = (lines[:, 1:] != lines[:, :-1]).any(axis=0)
                if len(new):
                    yield lines[:, new]


def _compare(lines: np.ndarray, words: Words, passages: Passages, least: int, similarity: float) -> Iterator[np.ndarray]:
    """Text, item id, first and last word, equal words and item length of each line that has the required share."""
    items, texts, starts = lines
    edges = np.flatnonzero(np.diff(items, prepend=-1, append=-1))
    for low, high in zip(edges, edges[1:], strict=False):
        passage = passages.words[items[low]]
        step = max(1, COMPARED_WORDS // len(passage))
        for at in range(low, high, step):
            text, start = texts[at : min(high, at + step)], starts[at : min(high, at + step)]
            place = start[:, None] + np.arange(len(passage))
            inside = (place >= words.first[text][:, None]) & (place < words.first[text + 1][:, None])
            equal = inside & (words.hashes[np.clip(place, 0, len(words.hashes) - 1)] == passage)
            a, b, good = _best_stretches(equal, inside, min(least, len(passage)), similarity)
            sums = np.cumsum(np.pad(equal, ((0, 0), (1, 0))), axis=1)
            line = np.arange(len(text))
            first = start - words.first[text]
            item, length = np.full((2, len(text)), [[passages.ids[items[low]]], [len(passage)]])
            yield np.stack([text, item, first + a, first + b, sums[line, b] - sums[line, a], length])[:, good]


def _overlaps(
    batches: Iterator[pa.RecordBatch], passages: Passages, least: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        rows = [np.zeros((6, 0), np.int64)]
        for lines in passages.lines(words):
            rows += _compare(lines, words, passages, least, similarity)
        found = np.unique(np.concatenate(rows, axis=1), axis=1)
        if found.shape[1]:
            text, item, start, end, equal, length = found
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(text)), item, start, end, equal, length],
                names=["doc_id", "item_id", "start_word", "end_word", "equal_words", "item_words"],
            )


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, least: int = 20, similarity: float = 0.8
) -> DataFrame:
    """Places where a text repeats a benchmark item, one row per place.

    A place counts when at least ``least`` words in a row (all words of a
    shorter item) agree with the item in a share of ``similarity`` or more.
    Returns ``doc_id``, ``item_id``, ``start_word`` and ``end_word`` in the
    text, ``equal_words`` and ``item_words``.

    Null and empty texts and items have no overlaps.  Items without an id are
    ignored.  Repeated rows are reported as often as they occur.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, start_word long, end_word long, equal_words long, item_words long"
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
    )
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = [spark.createDataFrame([], schema)]
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow()
        passages = Passages(block.column("item_id").to_numpy(), block.column("text").combine_chunks(), least, similarity)
        search = partial(_overlaps, passages=passages, least=least, similarity=similarity)
        found.append(docs.mapInArrow(search, schema))
    return reduce(DataFrame.unionByName, found)
