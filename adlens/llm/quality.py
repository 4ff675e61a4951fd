"""Document quality by attention over passages (multiple-instance learning).

Labels belong to documents, but what makes a document bad may sit in a few of
its passages.  Every passage is encoded, a gated attention network learns from
the document labels how much each passage counts, and the weighted sum of the
passages is classified (Ilse et al., "Attention-based Deep Multiple Instance
Learning", ICML 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.labelled import labelled_sample, with_score
from adlens.llm.words import Words, slices

PASSAGE_WORDS = 64
SAMPLE_ROWS = 2000
HIDDEN = 16
STEPS = 200

_BYTES = np.arange(256)
#: Groups of bytes whose share in a passage is a feature.
_GROUPS = [
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    _BYTES >= 128,
    np.isin(_BYTES, list(b".,;:?'\"()-")),
    _BYTES == ord("!"),
    np.isin(_BYTES, list(b"|<>{}[]=/\\_~^")),
    np.isin(_BYTES, list(b"#$%&*+@")),
]
N_FEATURES = len(_GROUPS) + 6


def passage_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row for each passage, and the first row of each text; a text without words is one empty passage."""
    words = Words(column)
    counts = np.diff(words.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.cumsum(passages) - passages
    features = np.zeros((int(passages.sum()), N_FEATURES))
    if not len(words.hashes):
        return features, first
    text = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(text)) - words.first[text]
    passage = first[text] + nth // PASSAGE_WORDS
    n = np.bincount(passage, minlength=len(features))
    have = np.maximum(n, 1)
    lengths = words.end - words.start
    size = np.maximum(np.bincount(passage, lengths, len(features)), 1)
    for i, group in enumerate(_GROUPS):
        upto = np.concatenate([[0], np.cumsum(group[words.data])])
        features[:, i] = np.bincount(passage, upto[words.end] - upto[words.start], len(features)) / size
    again = np.zeros(len(text))
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((words.hashes, passage))
    new = np.ones(len(text), dtype=bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    features[:, -6] = size / have / 10
    features[:, -5] = np.bincount(passage, np.minimum(lengths, 50) ** 2, len(features)) / have / 100
    features[:, -4] = np.bincount(passage, again, len(features)) / have
    features[:, -3] = np.bincount(passage[order], new, len(features)) / have
    features[:, -2] = np.log1p(n) / 4
    features[:, -1] = np.bincount(passage, lengths <= 3, len(features)) / have
    return features, first


class Model(NamedTuple):
    """Feature scaling, encoder, attention (content and gate) and classifier."""

    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    classify: np.ndarray


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1))], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: Model, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(features))))
    x = _with_one((features - model.mean) / model.scale)
    h = np.tanh(x @ model.encode)
    content, gate = np.tanh(h @ model.content), _sigmoid(h @ model.gate)
    raw = (content * gate) @ model.attend
    raw = np.exp(raw - np.maximum.reduceat(raw, first)[bag])
    weight = raw / np.add.reduceat(raw, first)[bag]
    z = _with_one(np.add.reduceat(weight[:, None] * h, first))
    score = _sigmoid(z @ model.classify)
    return {"bag": bag, "x": x, "h": h, "content": content, "gate": gate, "weight": weight, "z": z, "score": score}


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, seed: int = 0) -> Model:
    """Fit all layers by gradient descent (Adam) on the documents' labels."""
    rng = np.random.default_rng(seed)
    shapes = ((N_FEATURES + 1, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,))
    layers = [rng.normal(0, 1 / np.sqrt(shape[0]), shape) for shape in shapes]
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    moments = [(np.zeros(shape), np.zeros(shape)) for shape in shapes]
    for step in range(1, STEPS + 1):
        model = Model(mean, scale, *layers)
        a = _forward(model, features, first)
        error = (a["score"] - labels) / len(labels)
        to_h = np.outer(error, model.classify[:-1])[a["bag"]]
        pull = (to_h * a["h"]).sum(axis=1)
        to_raw = a["weight"] * (pull - np.add.reduceat(a["weight"] * pull, first)[a["bag"]])
        to_both = np.outer(to_raw, model.attend)
        to_content = to_both * a["gate"] * (1 - a["content"] ** 2)
        to_gate = to_both * a["content"] * a["gate"] * (1 - a["gate"])
        back = a["weight"][:, None] * to_h + to_content @ model.content.T + to_gate @ model.gate.T
        gradients = (
            a["x"].T @ (back * (1 - a["h"] ** 2)),
            a["h"].T @ to_content,
            a["h"].T @ to_gate,
            (a["content"] * a["gate"]).T @ to_raw,
            a["z"].T @ error,
        )
        for layer, gradient, (m, v) in zip(layers, gradients, moments, strict=True):
            m += 0.1 * (gradient + 1e-5 * layer - m)
            v += 0.01 * (gradient**2 - v)
            layer -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(mean, scale, *layers)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        features, first = passage_features(batch.column("text"))
        ends = np.append(first, len(features))[1:]
        rows = [features[a:b].ravel() for a, b in zip(first, ends, strict=True)]
        yield pa.record_batch([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], names=["label", "features"])


def _scored(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        features, first = passage_features(batch.column("_text"))
        score = _forward(model, features, first)["score"] if model else np.full(len(first), 0.5)
        yield with_score(batch, score)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and ``score``: how likely each document's quality label is 1.

    ``labels`` has ``doc_id`` and ``quality``; ``learn_from`` is a condition on
    ``doc_id`` that picks the rows to learn from, ``SAMPLE_ROWS`` at most.
    Whole texts are scored, from their words alone.  Null and empty texts are
    one empty passage.  Without labels of both kinds every score is 0.5.
    Repeated rows are scored each, and other columns are left out.
    """
    sample = labelled_sample(docs, labels, "quality", learn_from, SAMPLE_ROWS)
    rows = sample.mapInArrow(_sampled, "label int, features array<double>").toArrow()
    known, model = rows.column("label").to_numpy(), None
    if len(np.unique(known)) == 2:
        sizes = np.array([len(x) for x in rows.column("features")]) // N_FEATURES
        features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
        model = fit(features, np.cumsum(sizes) - sizes, known)
    texts = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    schema = docs.select(*keep, F.lit(0.0).alias("score")).schema
    return texts.mapInArrow(partial(_scored, model=model), schema)
