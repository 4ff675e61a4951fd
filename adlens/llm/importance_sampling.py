"""Documents drawn in proportion to how much they resemble a target corpus.

Runs of one to three words are hashed into buckets.  A bucket's gain is the
logarithm of its share in the target over its share in the documents; a
document's weight is the sum of its gains, read from one array.  Noise that
depends on the id alone turns "the highest scores" into a weighted draw
without replacement.

The ranking is a least-significant-digit radix sort over the cluster.  Rows have
places, and equal blocks of places are the units of work.  Each pass counts the
rows of every digit in every block, adds the counts up to where each block's
rows of each digit begin, and moves every row there, in order of its old place.
Passes start with the last digit of the id and end with the first of the score,
so the last places are the ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.words import Words, slices
from adlens.settings import checkpointed

LONGEST_RUN = 3
DIGIT_BITS = 11
BLOCK_ROWS = 1 << 15
_SIGN = -(1 << 63)

_SEPARATORS = np.ones(256, dtype=bool)
for _low, _high in ("09", "AZ", "az", "\x80\xff"):
    _SEPARATORS[ord(_low) : ord(_high) + 1] = False
_LONG_WORD = 64


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """The CRC-32 of each byte, and what 0 to 255 times 1, 256, 65536 or 16777216 further bytes make of a CRC."""
    single = np.array([zlib.crc32(bytes([i])) for i in range(256)], dtype=np.uint32)
    step = single ^ single[0]
    one = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    one = step[one & 0xFF] ^ (one >> 8)
    powers = []
    for _ in range(4):
        table = np.empty((256, 4, 256), dtype=np.uint32)
        table[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
        for i in range(1, 256):
            table[i] = _apply(one, table[i - 1])
        powers.append(table)
        one = _apply(one, table[255])
    return step, powers


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][crc >> 8 & 0xFF] ^ table[2][crc >> 16 & 0xFF] ^ table[3][crc >> 24]


def _followed(crc: np.ndarray, length: np.ndarray, next_crc: np.ndarray) -> np.ndarray:
    """The CRC-32 of two texts one after the other, from theirs and the length of the second."""
    for i, table in enumerate(_crc_tables()[1]):
        steps = length >> 8 * i & 0xFF
        if not i or steps.any():
            crc = table[steps, 0, crc & 0xFF] ^ table[steps, 1, crc >> 8 & 0xFF] ^ (
                table[steps, 2, crc >> 16 & 0xFF] ^ table[steps, 3, crc >> 24]
            )
    return crc ^ next_crc


def _word_crcs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 and the length in bytes of every word, with A-Z as a-z."""
    data = words.data.copy()
    data[(data >= ord("A")) & (data <= ord("Z"))] += 32
    step, lengths = _crc_tables()[0], words.end - words.start
    crc = np.full(len(lengths), 0xFFFFFFFF, dtype=np.uint32)
    active = np.flatnonzero(lengths <= _LONG_WORD)
    for place in range(_LONG_WORD):
        active = active[lengths[active] > place]
        if not len(active):
            break
        before = crc[active]
        crc[active] = step[(before ^ data[words.start[active] + place]) & 0xFF] ^ (before >> 8)
    crc ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths > _LONG_WORD):
        crc[i] = zlib.crc32(data[words.start[i] : words.end[i]])
    return crc, lengths


def _features(words: Words, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: the run's bucket at each word, and whether it ends in the same text."""
    crc, lengths = _word_crcs(words)
    text = np.repeat(np.arange(len(words)), np.diff(words.first))
    spaced = _followed(np.full(len(crc), zlib.crc32(b" "), dtype=np.uint32), lengths, crc)
    run = crc
    for size in range(1, LONGEST_RUN + 1):
        yield run % buckets, text[: len(run)] == text[size - 1 :]
        run = _followed(run[:-1], lengths[size:] + 1, spaced[size:]) if len(run) > 1 else run[:0]


def _bucket_counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, dtype=np.int64)
    for batch in slices(batches):
        for bucket, whole in _features(Words(batch.column("text"), _SEPARATORS), buckets):
            total += np.bincount(bucket[whole], minlength=buckets)
    yield pa.record_batch([np.arange(buckets), total], names=["bucket", "n"])


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    counts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_bucket_counts, buckets=buckets), "bucket long, n long"
    )
    found = np.zeros(buckets, dtype=np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the source, rounded down."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = [(t + 1) * all_source / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], dtype=np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"), _SEPARATORS)
        n_features, weight = np.zeros((2, len(words)), dtype=np.int64)
        for bucket, whole in _features(words, len(gains)):
            ends = np.concatenate([[0], np.cumsum(np.where(whole, gains[bucket], 0))])
            numbers = np.concatenate([[0], np.cumsum(whole)])
            first = np.minimum(words.first, len(bucket))
            weight += np.diff(ends[first])
            n_features += np.diff(numbers[first])
        yield pa.record_batch(
            [batch.column("doc_id"), np.diff(words.first), n_features, weight],
            names=["doc_id", "n_words", "n_features", "weight"],
        )


def radix_ranks(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, from 1 in ascending order of the integer ``keys``, the first of which counts most.

    Null keys aren't allowed.  Rows with equal keys get different ranks.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    # With the sign bit turned, longs are in the order of their bits.
    rows = rows.withColumns({name: key.cast("long").bitwiseXOR(F.lit(_SIGN)) for name, key in zip(names, keys, strict=True)})
    rows = checkpointed(rows.withColumn("_place", F.monotonically_increasing_id()))
    signed = [F.col(name).bitwiseXOR(F.lit(_SIGN)) for name in names]
    ends = rows.agg(*(end(x) for x in signed for end in (F.min, F.max))).first()
    if ends[0] is None:
        return rows.withColumn("rank", F.lit(None).cast("long")).drop("_place", *names)
    for name, low, high in reversed(list(zip(names, ends[::2], ends[1::2], strict=True))):
        # Bits above the first in which the least and the greatest key differ are the same in all rows.
        bits = ((low ^ high) & ((1 << 64) - 1)).bit_length()
        for shift in range(0, max(bits, 1), DIGIT_BITS):
            digit = F.shiftrightunsigned(F.col(name), shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            rows = checkpointed(_counting_pass(rows.withColumn("_digit", digit.cast("int"))))
    return rows.withColumn("rank", F.col("_place") + 1).drop("_place", *names)


def _counting_pass(rows: DataFrame) -> DataFrame:
    """Move every row to its place in the order of ``_digit``; rows of one digit keep their order."""
    kept = [name for name in rows.columns if name not in ("_place", "_digit")]
    rows = rows.withColumn("_block", F.expr(f"_place div {BLOCK_ROWS}"))
    counts = checkpointed(rows.groupBy("_digit", "_block").agg(F.count("*").alias("n")))
    digits = counts.groupBy("_digit").agg(F.sum("n").alias("n"))
    # At most 2**DIGIT_BITS rows.
    before = F.sum("n").over(Window.orderBy("_digit")) - F.col("n")
    digits = digits.select("_digit", before.alias("first"))
    blocks = F.sum("n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("n")
    starts = counts.withColumn("before", blocks).join(F.broadcast(digits), "_digit")
    starts = starts.select("_digit", "_block", (F.col("first") + F.col("before")).alias("start"))
    order = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place"))
    placed = rows.withColumn("_order", order).join(starts, ["_digit", "_block"])
    return placed.select(*kept, (F.col("start") + F.col("_order") - 1).alias("_place"))


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Weigh all documents by their resemblance to ``target`` and draw ``percent`` of those with ``least_words``.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as
    a-z.  Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``:
    from 1 for the highest score, ties by the smaller id, null for documents
    that aren't drawn.

    Null and empty texts have no features and weigh 0.  Documents without an id
    can't be drawn and have no score.  Repeated rows are drawn each by itself.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    weighed = docs.mapInArrow(partial(_weigh, gains=gains), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + noise))
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    n, highest = scored.where(eligible).agg(F.count("*"), F.max("score")).first()
    drawn = n * percent // 100
    ranked = radix_ranks(scored.where(eligible).drop("n_words"), [F.lit(highest or 0) - F.col("score"), F.col("doc_id")])
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    rest = scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank).unionByName(rest)
