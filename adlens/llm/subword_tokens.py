"""Byte-pair encoding of whole texts, and decoding back to the vocabulary's strings.

A word starts as one symbol a byte.  A segment tree holds the merge rank of
every pair of neighbours, and its root is the leftmost pair of the lowest rank.
Merging that pair changes at most three leaves, so a word of ``n`` symbols
takes ``O(n log n)`` steps, however long it is.  The trees of all words of a
slice of text grow side by side: every step merges one pair in each of them.

The vocabulary file has the format of the ``tokenizers`` library.  Each Python
worker remembers the words that it has merged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm.words import slices

REMEMBERED_PIECES = 1 << 18
_PLACE_BITS = 36
_PLACE = (1 << _PLACE_BITS) - 1
_NO_PAIR = np.int64(1 << 62)
# Normalised texts have no capital letters, so this can't be a piece of one.
_ADDED = "ID{}"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else the next one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in visible]
    codes = dict(zip(visible, visible, strict=True)) | {x: 256 + i for i, x in enumerate(others)}
    return [chr(codes[x]) for x in range(256)]


class Vocabulary:
    """Merge ranks of a byte-level vocabulary whose words have a mark at their end."""

    def __init__(self, definition: str) -> None:
        rules = json.loads(definition)
        model, split = rules["model"], rules["pre_tokenizer"]["pretokenizers"]
        self.end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.end or split[1:] != [_BYTE_LEVEL] or rules["decoder"]:
            raise ValueError("only byte-level pair vocabularies that mark the ends of words are supported")
        self.word = regex.compile(split[0]["pattern"]["Regex"])
        self.rules = Tokenizer.from_str(definition)
        added = self.rules.get_added_tokens_decoder()
        if any(x.lstrip or x.rstrip or x.single_word or x.normalized for x in added.values()):
            raise ValueError("added tokens must stand for their exact text")
        self.added = {x.content: i for i, x in added.items()}
        self.cut = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '$^'})")
        ids = model["vocab"]
        strings = {i: x for x, i in ids.items()} | {i: x for x, i in self.added.items()}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.string())
        self.inner = np.array([ids[x] for x in _byte_symbols()])
        self.last = np.array([ids[x + self.end] for x in _byte_symbols()])
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs])
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.ranks = np.argsort(keys)
        self.pairs = keys[self.ranks]
        self.names = {_ADDED.format(i): (i,) for i in self.added.values()}
        self.known: dict[str, tuple[int, ...]] = dict(self.names)

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair in one number; pairs that can't be merged come last."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((left >= 0) & (self.pairs[at] == keys), self.ranks[at] << _PLACE_BITS | place, _NO_PAIR)

    def merge(self, symbols: np.ndarray) -> None:
        """Merge pairs in each row, the leftmost of the lowest rank first, until none is left.

        Rows are words of symbols, filled up with -1; their number of columns
        is a power of two.  A symbol that was merged into the one before it
        becomes -1.
        """
        words, size = symbols.shape
        flat = symbols.ravel()
        place = np.arange(size)
        following = np.concatenate([symbols[:, 1:], np.full((words, 1), -1)], axis=1)
        tree = np.full((words, 2 * size), _NO_PAIR)
        tree[:, size:] = self._leaves(symbols, following, place)
        low = size
        while low > 1:
            tree[:, low // 2 : low] = np.minimum(tree[:, low : 2 * low : 2], tree[:, low + 1 : 2 * low : 2])
            low //= 2
        nodes = tree.ravel()
        # Neighbours as places in the row; those beyond its ends are the row's own ends.
        before, after = np.tile(place - 1, words), np.tile(place + 1, words)
        row = np.flatnonzero(tree[:, 1] != _NO_PAIR)
        while len(row):
            least, start = tree[row, 1], row * size
            at = least & _PLACE
            gone = after[start + at]
            flat[start + at] = self.merged[least >> _PLACE_BITS]
            flat[start + gone] = -1
            end, left = after[start + gone], before[start + at]
            after[start + at] = end
            inside = end < size
            before[(start + end)[inside]] = at[inside]
            next_symbol = np.where(inside, flat[start + np.minimum(end, size - 1)], -1)
            root = 2 * start
            nodes[root + size + gone] = _NO_PAIR
            nodes[root + size + at] = self._leaves(flat[start + at], next_symbol, at)
            first = left < 0
            left = np.where(first, at, left)
            pair = self._leaves(flat[start + left], flat[start + at], left)
            nodes[root + size + left] = np.where(first, nodes[root + size + at], pair)
            changed = np.stack([gone, at, left]) + size
            while changed[0, 0] > 1:
                changed >>= 1
                child = root + 2 * changed
                nodes[root + changed] = np.minimum(nodes[child], nodes[child + 1])
            row = row[tree[row, 1] != _NO_PAIR]

    def learn(self, words: Iterable[str]) -> None:
        """Merge words and remember their ids."""
        by_size: dict[int, list[str]] = {}
        for word in words:
            by_size.setdefault((len(word.encode()) - 1).bit_length(), []).append(word)
        for bits, group in by_size.items():
            texts = [x.encode() for x in group]
            lengths = np.array([len(x) for x in texts])
            symbols = np.full((len(group), 1 << bits), -1)
            symbols[np.arange(1 << bits) < lengths[:, None]] = self.inner[np.frombuffer(b"".join(texts), np.uint8)]
            symbols[np.arange(len(group)), lengths - 1] = self.last[[x[-1] for x in texts]]
            self.merge(symbols)
            kept = symbols >= 0
            ids, ends = symbols[kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
            merged = (tuple(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False))
            self.known.update(zip(group, merged, strict=True))

    def normalised(self, text: str) -> str:
        """The text as its words see it, with each added token as the name of its id."""
        parts = self.cut.split(text)
        for i, part in enumerate(parts):
            if i % 2:
                parts[i] = _ADDED.format(self.added[part])
            else:
                # White space is in no word, so only the case matters to ASCII texts.
                parts[i] = part.lower() if part.isascii() else self.rules.normalizer.normalize_str(part)
        return " ".join(parts)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        pieces = pc.split_pattern(pa.array(map(self.normalised, texts), pa.large_string()), " ")
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > REMEMBERED_PIECES:
            self.known = dict(self.names)
        known = self.known
        words = {piece: self.word.findall(piece) for piece in distinct if piece not in known}
        self.learn(set(chain.from_iterable(words.values())).difference(known))
        for piece, found in words.items():
            known[piece] = tuple(chain.from_iterable(map(known.__getitem__, found)))
        ids = [known[piece] for piece in distinct]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        ids = np.fromiter(chain.from_iterable(ids), np.int32)
        piece = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[piece])])
        # Where each piece's ids begin among the distinct ones, less where they begin in the texts.
        shift = (np.cumsum(lengths) - lengths)[piece] - ends[:-1]
        ids = ids[np.arange(ends[-1]) + np.repeat(shift, lengths[piece])]
        return pa.ListArray.from_arrays(ends[pieces.offsets.to_numpy()].astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The strings of all ids of each text, with spaces between them."""
        strings = pa.ListArray.from_arrays(ids.offsets, self.strings.take(ids.values))
        return pc.binary_join(strings, " ")


_vocabulary = lru_cache(maxsize=1)(Vocabulary)


def _tokens(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(definition)
    for batch in slices(batches):
        ids = vocabulary.encode([text or "" for text in batch.column("text").to_pylist()])
        yield pa.record_batch([batch.column("doc_id"), ids, vocabulary.decode(ids)], names=["doc_id", "ids", "decoded"])


def subword_tokens(docs: DataFrame, vocabulary_file: str | Path) -> DataFrame:
    """``doc_id``, the token ``ids`` of each text, and the text ``decoded`` from them.

    The file is read where this function is called and sent to the tasks; it
    doesn't grow with the texts.  Tokens that the file adds to its vocabulary
    are recognised in texts.  A null text is empty and has no tokens.  Repeated
    rows are encoded as often as they occur.  Other columns are ignored.
    """
    definition = Path(vocabulary_file).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_tokens, definition=definition), "doc_id long, ids array<int>, decoded string")
