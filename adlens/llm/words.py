"""Words of whole texts as 64-bit hashes, computed over Arrow batches with numpy.

A word is a maximal run of bytes other than separators, which are the six ASCII
whitespace characters unless others are given; A-Z count as a-z.  Texts are taken in slices of about a megabyte,
so memory does not depend on how many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS = np.ones(64, dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd multiplier, modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n or _POWERS[1] == 1:
        size = max(n, 4096)
        _POWERS = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _MULTIPLIER, dtype=np.uint64)], dtype=np.uint64)
    return _POWERS[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets between them; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of text; a longer text comes alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


class Words:
    """The words of a batch of texts, in order.

    ``hashes`` has one value per word, ``start`` and ``end`` its byte range, and
    the words of text ``i`` are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, separators: np.ndarray = SPACE, prefixes: tuple[int, ...] = ()) -> None:
        self.data, self.offsets = data, offsets = text_bytes(column)
        inside = ~separators[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[offsets < len(data)]
        begins[edges] = inside[edges]
        edges = offsets[offsets > 0] - 1
        ends[edges] = inside[edges]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.first[-1] = len(self.start)
        lengths = self.end - self.start
        self.prefixes: dict[int, np.ndarray] = {}
        if not len(lengths):
            self.hashes = np.zeros(0, dtype=np.uint64)
            self.prefixes = {n: self.hashes for n in prefixes}
            return
        at = np.cumsum(lengths) - lengths
        position = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
        codes = _BYTE_CODES[data[inside]]
        codes *= _powers(int(lengths.max()))[position]
        self.hashes = mix(np.add.reduceat(codes, at))
        for n in sorted(prefixes, reverse=True):
            codes[position >= n] = 0
            self.prefixes[n] = mix(np.add.reduceat(codes, at) + np.uint64(n))

    def __len__(self) -> int:
        return len(self.offsets) - 1


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words of one text; a shorter text is one run, an empty one none."""
    n = len(hashes)
    if n == 0:
        return hashes
    size = min(size, n)
    total = np.zeros(n - size + 1, dtype=np.uint64)
    for i, power in enumerate(_powers(size + 1)[1:]):
        total += hashes[i : n - size + 1 + i] * power
    return mix(total + np.uint64(size))
