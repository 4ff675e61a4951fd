"""A class-based bigram language model (Brown et al., 1992) over word counts of any size.

The probability of a word is that of its class after the class before it,
times that of the word within its class.  Exchange clustering finds the
classes: it moves one item after another to the class that makes the training
text likeliest.  The items are the most frequent words and groups of other
words with the same first and last byte, so the table of item pairs has a
fixed size.  Rounds over the whole vocabulary then give every word the class
that fits best with the classes before and after it.

Words, their counts and classes stay a distributed table.  Tasks look the
frequent words up in a bounded list; only the others are joined with the table.
As context, those others have the class of their group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import LOWER, Words, mix, slices
from adlens.settings import checkpointed

END = np.uint64(1)
WORD_ITEMS = 383
GROUP_ITEMS = 128
ITEMS = 1 + WORD_ITEMS + GROUP_ITEMS
CLASSES = 24
ROUNDS = 2
LISTED_WORDS = 1 << 18
HELD_WORDS = 1 << 22


class Tokens:
    """The words of a batch of texts, each text followed by an end token."""

    def __init__(self, column: pa.Array) -> None:
        words = Words(column)
        at = words.first[1:]
        self.hashes = np.insert(words.hashes, at, END)
        self.first = words.first + np.arange(len(words.first))
        edges = LOWER[words.data[words.start]].astype(np.uint64) * np.uint64(256) + LOWER[words.data[words.end - 1]]
        self.groups = np.insert((mix(edges) % np.uint64(GROUP_ITEMS)).astype(np.int16), at, 0)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs in up to ``HELD_WORDS`` tokens at a time."""

    def counts(held: list[Tokens]) -> pa.RecordBatch:
        hashes, groups = (np.concatenate([getattr(x, name) for x in held]) for name in ("hashes", "groups"))
        found, at, n = np.unique(hashes, return_index=True, return_counts=True)
        return pa.record_batch([found.view(np.int64), groups[at].astype(np.int32), n], names=["word", "of", "n"])

    held, size = [], 0
    for batch in slices(batches):
        held.append(Tokens(batch.column("text")))
        size += len(held[-1].hashes)
        if size >= HELD_WORDS:
            yield counts(held)
            held, size = [], 0
    if size:
        yield counts(held)


class Listed(NamedTuple):
    """The frequent words, sorted by hash, with their counts, and the classes that words have as context."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    group_classes: np.ndarray

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class as context, and its place in the list or -1."""
        at = np.minimum(np.searchsorted(self.hashes, tokens.hashes), len(self.hashes) - 1)
        listed = self.hashes[at] == tokens.hashes
        return np.where(listed, self.classes[at], self.group_classes[tokens.groups]), np.where(listed, at, -1)


def _pairs(batches: Iterator[pa.RecordBatch], items: Listed) -> Iterator[pa.RecordBatch]:
    """How often an item follows another; a text's first word follows an end."""
    table = np.zeros(ITEMS * ITEMS, dtype=np.int64)
    for batch in slices(batches):
        found, _ = items.look_up(Tokens(batch.column("text")))
        table += np.bincount(np.concatenate([[0], found[:-1]]) * ITEMS + found, minlength=len(table))
    used = np.flatnonzero(table)
    yield pa.record_batch([used, table[used]], names=["pair", "n"])


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 8) -> np.ndarray:
    """The class of each item, for a table of how often one item follows another."""

    def gain(table: np.ndarray) -> np.ndarray:
        sides = table.sum(axis=-1), table.sum(axis=-2)
        total = (table * np.log(np.maximum(table, 1))).sum(axis=(-2, -1))
        return total - sum((side * np.log(np.maximum(side, 1))).sum(axis=-1) for side in sides)

    pairs = pairs.astype(np.float64)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    label = np.empty(len(pairs), dtype=np.int64)
    label[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[label]
    each = np.arange(classes)
    for _ in range(rounds):
        before = label.copy()
        for item in order:
            member[item] = 0
            rest = member.T @ pairs @ member if item == order[0] else table
            after, ahead, own = pairs[item] @ member, pairs[:, item] @ member, pairs[item, item]
            if item != order[0]:
                old = label[item]
                rest[old] -= after
                rest[:, old] -= ahead
                rest[old, old] -= own
            tried = np.repeat(rest[None], classes, axis=0)
            tried[each, each] += after
            tried[each, :, each] += ahead
            tried[each, each, each] += own
            label[item] = int(np.argmax(gain(tried)))
            member[item, label[item]] = 1
            table = tried[label[item]]
        if (label == before).all():
            break
    return label


def _contexts(batches: Iterator[pa.RecordBatch], listed: Listed) -> Iterator[pa.RecordBatch]:
    """How often each word follows a class, and how often it precedes one (numbered from ``CLASSES``)."""

    def counts(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, classes = (np.concatenate(x) for x in zip(*held, strict=True))
        words, at = np.unique(hashes, return_inverse=True)
        at *= 2 * CLASSES
        # The end of a text comes before nothing.
        inner = np.flatnonzero(hashes[:-1] != END)
        pairs = np.concatenate([at, at[inner]])
        pairs[1 : len(at)] += classes[:-1]
        pairs[0] += end
        pairs[len(at) :] += CLASSES + classes[inner + 1].astype(np.int64)
        del hashes, classes, at, inner
        found, n = np.unique(pairs, return_counts=True)
        word, context = words[found // (2 * CLASSES)].view(np.int64), found % (2 * CLASSES)
        return pa.record_batch([word, context.astype(np.int32), n], names=["word", "context", "n"])

    end = listed.classes[np.searchsorted(listed.hashes, END)]
    held, size = [], 0
    for batch in slices(batches):
        tokens = Tokens(batch.column("text"))
        held.append((tokens.hashes, listed.look_up(tokens)[0].astype(np.uint8)))
        size += len(tokens.hashes)
        if size >= HELD_WORDS:
            yield counts(held)
            held, size = [], 0
    if size:
        yield counts(held)


def _assigned(batches: Iterator[pa.RecordBatch], fit: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The class that fits each word's contexts best, from rows sorted by word.

    Rows without a word follow: how often words of a class come after a class.
    """
    steps = np.zeros((CLASSES, CLASSES), dtype=np.int64)
    names = ["word", "class", "before", "n"]

    def contexts(at: np.ndarray, rows: np.ndarray, words: int) -> np.ndarray:
        seen = np.bincount(at * (2 * CLASSES) + rows[1], rows[2], minlength=words * 2 * CLASSES)
        return seen.astype(np.int64).reshape(words, 2 * CLASSES)

    def assign(rows: np.ndarray) -> pa.RecordBatch:
        words, at = np.unique(rows[0], return_inverse=True)
        seen = contexts(at, rows, len(words))
        label = (seen @ fit).argmax(axis=1)
        np.add.at(steps, label, seen[:, :CLASSES])
        n = seen[:, :CLASSES].sum(axis=1)
        return pa.record_batch([pa.array(words), pa.array(label, pa.int32()), pa.nulls(len(words), pa.int32()), pa.array(n)], names=names)

    held = np.zeros((3, 0), dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            rows = np.concatenate([held, [column.to_numpy().astype(np.int64) for column in batch.columns]], axis=1)
            # The last word may go on in the next batch; its rows are summed up, however many there are.
            last = rows[0] == rows[0, -1]
            seen = contexts(np.zeros(int(last.sum()), dtype=np.int64), rows[:, last], 1)[0]
            held = np.stack([np.full(2 * CLASSES, rows[0, -1]), np.arange(2 * CLASSES), seen])
            if not last.all():
                yield assign(rows[:, ~last])
    if held.size:
        yield assign(held)
    label, before = np.nonzero(steps)
    columns = [pa.nulls(len(label), pa.int64()), *(pa.array(x, pa.int32()) for x in (label, before)), pa.array(steps[label, before])]
    yield pa.record_batch(columns, names=names)


def context_fit(steps: np.ndarray) -> np.ndarray:
    """How likely each context (rows) is for a word of each class (columns), for a table of class pairs.

    The contexts of small classes are smoothed towards those of all words, so
    an empty class suits no word better than the class it belongs to.
    """

    def fit(pairs: np.ndarray) -> np.ndarray:
        usual = (pairs.sum(axis=1, keepdims=True) + 0.5) / (pairs.sum() + 0.5 * CLASSES)
        return np.log((pairs + CLASSES * usual) / (pairs.sum(axis=0) + CLASSES))

    return np.concatenate([fit(steps), fit(steps.T)])


def word_factors(steps: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Logarithms of what a word's count plus a half is multiplied by, for each class of the word and class before it.

    ``steps`` counts class pairs and ``words`` the words of each class.  The
    last row is for unknown words, for which every class keeps half a count.
    With them, the probabilities of all words after a class add up to 1.
    """
    after = (steps + 0.5) / (steps.sum(axis=1, keepdims=True) + 0.5 * CLASSES)
    factors = after / (steps.sum(axis=0) + 0.5 * (words + 1))
    return np.log10(np.concatenate([factors.T, factors.sum(axis=1)[None]]))


class Model(NamedTuple):
    """The listed words, their own classes and the factors of all words."""

    listed: Listed
    classes: np.ndarray
    factors: np.ndarray


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """A row with the sums of each text, and one for each of its words that isn't listed."""
    listed = model.listed
    logs = np.log10(listed.counts + 0.5)
    end = listed.classes[np.searchsorted(listed.hashes, END)]
    for batch in slices(batches):
        tokens = Tokens(batch.column("text"))
        context, at = listed.look_up(tokens)
        before = np.concatenate([[end], context[:-1]])
        word = np.where(at >= 0, logs[at], 0.0)
        likely = np.where(at >= 0, word + model.factors[model.classes[at], before], 0.0)
        first = tokens.first[:-1]
        known = (at >= 0) & (listed.counts[at] > 0)
        sums = [np.add.reduceat(x, first) for x in (known.astype(np.int64), word, likely)]
        row, doc_id = batch.column("row"), batch.column("doc_id")
        names = ["row", "doc_id", "word", "before", "n", "known", "words", "classes"]
        # A text's own row joins with nothing; its key spreads such rows over the tasks.
        none = pa.nulls(len(row), pa.int32())
        yield pa.record_batch([row, doc_id, row, none, np.diff(tokens.first), *sums], names=names)
        other = np.flatnonzero(at < 0)
        text = pa.array(np.searchsorted(tokens.first, other, side="right") - 1)
        zero, nothing = np.zeros(len(other), dtype=np.int64), np.zeros(len(other))
        columns = row.take(text), doc_id.take(text), tokens.hashes[other].view(np.int64), before[other].astype(np.int32)
        yield pa.record_batch([*columns, zero, zero, nothing, nothing], names=names)


def class_model_scores(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Log-probabilities of every text under the class model and under word frequencies alone.

    ``learn_from`` is a condition on ``doc_id`` that picks the training texts.
    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (word
    frequencies) and ``score`` (the class model), both base 10.  The
    perplexity of a text is ``10 ** (-score / n_tokens)``.

    A null or empty text is a lone end token.  Without training texts all words
    are unknown and equally likely.  Repeated rows count and are scored each.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    training = docs.where(F.coalesce(learn_from, F.lit(False))).select("text")
    counts = checkpointed(
        training.mapInArrow(_counted, "word long, of int, n long").groupBy("word").agg(F.first("of").alias("of"), F.sum("n").alias("n"))
    )

    # The least count of a listed word, from a histogram with eight steps for each doubling.
    step = F.floor(F.log2("n") * 8).cast("int")
    histogram = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    total, distinct = sum(x.n for x in histogram), sum(x.words for x in histogram)
    room, least = LISTED_WORDS, 1 << 30
    for bucket in sorted(histogram, key=lambda x: -x.step):
        room -= bucket.words
        if room < 0:
            break
        least = bucket.step
    is_listed = (step >= least) | (F.col("word") == int(END))
    rows = counts.where(is_listed).select("word", "of", "n").toArrow()
    if not rows.num_rows:
        rows = pa.table({"word": END[None].view(np.int64), "of": [0], "n": [0]})
    hashes, of, n = (rows.column(name).to_numpy() for name in ("word", "of", "n"))
    hashes = hashes.view(np.uint64)
    order = np.argsort(hashes)
    hashes, of, n = hashes[order], of[order], n[order]
    groups = 1 + WORD_ITEMS + np.arange(GROUP_ITEMS)
    items = groups[of]
    frequent = [i for i in np.lexsort((hashes, -n)) if hashes[i] != END][:WORD_ITEMS]
    items[frequent] = np.arange(1, len(frequent) + 1)
    items[hashes == END] = 0

    found = training.mapInArrow(partial(_pairs, items=Listed(hashes, n, items, groups)), "pair long, n long")
    found = found.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(ITEMS * ITEMS)
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    pairs = pairs.reshape(ITEMS, ITEMS)
    item_classes = exchange(pairs)
    member = np.eye(CLASSES)[item_classes]
    steps, classes = member.T @ pairs @ member, item_classes[items]

    for _ in range(ROUNDS):
        listed = Listed(hashes, n, classes, item_classes[groups])
        words = checkpointed(
            training.mapInArrow(partial(_contexts, listed=listed), "word long, context int, n long")
            .repartition("word")
            .sortWithinPartitions("word")
            .mapInArrow(partial(_assigned, fit=context_fit(steps)), "word long, class int, before int, n long")
        )
        steps, sizes = np.zeros((CLASSES, CLASSES)), np.zeros(CLASSES)
        for x in words.groupBy("class", "before").agg(F.sum("n").alias("n"), F.count("word").alias("words")).collect():
            if x.before is None:
                sizes[x["class"]] = x.words
            else:
                steps[x.before, x["class"]] = x.n
        rows = words.where(F.col("word").isNotNull() & is_listed).select("word", "class").toArrow()
        classes = classes.copy()
        classes[np.searchsorted(hashes, rows.column("word").to_numpy().view(np.uint64))] = rows.column("class").to_numpy()
    factors = word_factors(steps, sizes)
    model = Model(listed, classes, factors)

    schema = "row long, doc_id long, word long, before int, n long, known long, words double, classes double"
    parts = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(partial(_scored, model=model), schema)
    parts = parts.withColumn("joined", F.col("before").isNotNull())
    others = words.where(F.col("word").isNotNull() & ~is_listed).select(
        "word", F.lit(True).alias("joined"), F.col("n").alias("count"), "class"
    )
    count = F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    factor = F.lit(factors.ravel().tolist())[F.coalesce("class", F.lit(CLASSES)) * CLASSES + F.col("before")]
    return (
        parts.join(others, ["word", "joined"], "left")
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.sum("n").alias("n_tokens"),
            F.sum(F.col("known") + F.col("count").isNotNull().cast("long")).alias("n_known"),
            F.sum(F.col("words") + F.when(F.col("joined"), count).otherwise(0.0)).alias("words"),
            F.sum(F.col("classes") + F.when(F.col("joined"), count + factor).otherwise(0.0)).alias("score"),
        )
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("words") - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
            "score",
        )
    )
