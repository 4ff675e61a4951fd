"""Connected components against a union-find on the same edges."""

from __future__ import annotations

import random

import pytest

from adlens.operators.graph import connected_components, string_components


def union_find(edges, vertices=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        find(v)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def components_of(spark, edges, vertices=None):
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(x,) for x in vertices], "id long") if vertices is not None else None
    return {r.id: r.component for r in connected_components(e, v).collect()}


def test_example_graph(spark):
    edges = [(133, 1), (133, 2), (133, 6), (133, 9), (138, 6), (138, 16), (138, 21), (138, 44), (158, 5), (158, 7)]
    got = components_of(spark, edges)
    assert {v for v, c in got.items() if c == 1} == {1, 2, 6, 9, 16, 21, 44, 133, 138}
    assert {v for v, c in got.items() if c == 5} == {5, 7, 158}


def test_isolated_self_loop_cycle_and_repeats(spark):
    edges = [(4, 4), (10, 11), (11, 12), (12, 10), (10, 11), (30, 20)]
    got = components_of(spark, edges, vertices=[99, 4])
    assert got == {4: 4, 10: 10, 11: 10, 12: 10, 20: 20, 30: 20, 99: 99}


def test_empty_graph(spark):
    assert components_of(spark, [], vertices=[]) == {}


def test_long_chain(spark):
    order = list(range(1000))
    random.Random(7).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = components_of(spark, edges)
    assert set(got.values()) == {0} and len(got) == 1000


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    rng = random.Random(seed)
    n = 400
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(300)]
    hub = [(0, rng.randrange(n)) for _ in range(20)]  # a hub joining otherwise separate parts
    vertices = list(range(n))
    assert components_of(spark, edges + hub, vertices) == union_find(edges + hub, vertices)


def test_string_components_use_smallest_string(spark):
    # Made-up device ids: rows {imei 1, mac a}, {mac a, idfa x}, {idfa x}, plus two lone ids.
    edges = [("TM1", "TM1"), ("TM1", "MCa"), ("MCa", "MCa"), ("MCa", "IDx"), ("IDx", "IDx"), ("TMAa", "TMAa"), ("TMBB", "TMBB")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in string_components(df).collect()}
    assert got == {"TM1": "IDx", "MCa": "IDx", "IDx": "IDx", "TMAa": "TMAa", "TMBB": "TMBB"}


def test_numbered_components_are_the_same_sets(spark):
    edges = spark.createDataFrame([("b", "a"), ("b", "c"), ("x", "x"), ("z", "y")], "src string, dst string")
    numbers = {r.id: r.component for r in string_components(edges, numbered=True).collect()}
    names = {r.id: r.component for r in string_components(edges).collect()}
    assert all(isinstance(n, int) for n in numbers.values())
    assert {(a, b) for a in names for b in names if names[a] == names[b]} == {
        (a, b) for a in numbers for b in numbers if numbers[a] == numbers[b]
    }
