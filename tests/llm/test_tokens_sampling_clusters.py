"""Subword tokens, importance sampling and vector clusters against plain implementations.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm.importance_sampling import importance_sample, radix_ranks
from adlens.llm.subword_tokens import subword_tokens
from adlens.llm.vector_clusters import Centroids, cluster_vectors, search

ODD = [None, "", " \n", "one", "one", "é " * 3, "x" * 5_000, "<|endoftext|>A <|endoftext|>", "İΑΣ it's 日本語 ١٢ 😀\x1c\x85é"]


def _docs(spark, texts):
    """Documents numbered from 0, with a row without id and columns whose names occur in results."""
    rows = [(i, text, 7, "x") for i, text in enumerate(texts)] + [(None, "no id", 7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, ids string")


def test_tokens_are_those_of_the_library(spark):
    rng = random.Random(1)
    pieces = ["the ", "Don't", "ing", "tion", "é", "ß ", "'LL", "12", "--", "\n", "<|startoftext|>", "zq", "à"]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(300)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found = {row.doc_id: (row.ids, row.decoded) for row in subword_tokens(_docs(spark, texts), file).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, library.decode(ids, skip_special_tokens=False)), text
    assert subword_tokens(_docs(spark, texts).limit(0), file).count() == 0


def _features(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_importance_sample_matches_brute_force(spark):
    rng = random.Random(2)
    words = ["alpha", "Beta", "gam9ma", "déjà", "42", "long" * 30, "huge" * 200, "x"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(400)]
    target = [" ".join(rng.choices(words[:4], k=30)) for _ in range(9)] + [None]
    counts = []
    for group in ([*texts, "no id"], target):
        counts.append(Counter(zlib.crc32(x.encode()) % 100 for text in group for x in _features(text)))
    (source, all_source), (wanted, all_wanted) = ((x, x.total() + 100) for x in counts)
    expected, eligible = {}, []
    for i, text in enumerate(texts):
        features = _features(text)
        buckets = [zlib.crc32(x.encode()) % 100 for x in features]
        ratios = [(wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted) for b in buckets]
        weight = sum(math.floor(1000 * math.log(x)) for x in ratios)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(features), weight, score, None]
        if len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text or "")) >= 20:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: len(eligible) * 30 // 100], 1):
        expected[i][3] = rank
    docs, goal = _docs(spark, texts), spark.createDataFrame([(x,) for x in target], "text string")
    found = {row.doc_id: list(row)[1:] for row in importance_sample(docs, goal, percent=30, buckets=100).collect()}
    assert found.pop(None)[2:] == [None, None]
    assert found == expected
    assert importance_sample(docs.limit(0), goal).count() == 0


def test_radix_ranks_of_signed_and_equal_keys(spark):
    rng = random.Random(3)
    rows = [(rng.choice([-(1 << 63), -5, 0, 7, (1 << 63) - 1]), rng.randrange(-4000, 4000)) for _ in range(3000)]
    table = spark.createDataFrame(rows, "a long, b long").repartition(5)
    found = radix_ranks(table, [F.col("a"), F.col("b")]).orderBy("rank").collect()
    assert [row["rank"] for row in found] == list(range(1, len(rows) + 1))
    assert [(row.a, row.b) for row in found] == sorted(rows)
    assert [row["rank"] for row in radix_ranks(table.limit(1), [F.col("a")]).collect()] == [1]


def _plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int):
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in first]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for x in vectors.values():
            members.setdefault(nearest(x)[1], []).append(x)
        for j, group in members.items():
            centroids[j] = [sum(column) // len(group) for column in zip(*group, strict=True)]
    return {i: nearest(x) for i, x in vectors.items()}, centroids


@pytest.mark.parametrize("k", [1, 2, 9])
def test_clusters_match_plain_k_means(spark, k):
    rng = np.random.default_rng(4)
    data = (rng.integers(0, 4, 300)[:, None] + rng.normal(size=(300, 5)) * 0.4).round(1).tolist()
    data[7] = data[8] = data[9]
    odd = [(900, None), (901, [0.0] * 4), (902, [float("nan")] * 5), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [1e30] * 5)]
    table = spark.createDataFrame([*enumerate(data), *odd], "vec_id long, embedding array<double>")
    table = table.withColumn("cluster", F.lit("other"))
    expected, centroids = _plain_clusters({i: [math.floor(8 * v) for v in x] for i, x in enumerate(data)}, k, 3)
    found = cluster_vectors(table, k=k, components=5, scale=8).collect()
    assert {row.vec_id: (row.distance, row.cluster) for row in found} == expected
    assert all(row.centroid == centroids[row.cluster] for row in found)
    assert {row.inertia for row in found} == {sum(d for d, _ in expected.values())}
    for row in found:
        assert row.cluster_inertia == sum(d for d, j in expected.values() if j == row.cluster)
    assert cluster_vectors(table.limit(0), components=5).count() == 0


def test_search_finds_the_two_nearest_of_equal_centroids():
    rng = np.random.default_rng(5)
    points, vectors = rng.integers(0, 3, (12, 3)), rng.integers(0, 3, (500, 3))
    first, second = rng.permuted(np.tile(np.arange(12), (500, 1)), axis=1)[:, :2].T
    found = search(vectors, first, second, Centroids(points))
    distance = ((vectors[:, None] - points) ** 2).sum(axis=2)
    order = np.argsort(distance, axis=1, kind="stable")
    assert (found[0] == order[:, 0]).all() and (found[1] == order[:, 1]).all()
