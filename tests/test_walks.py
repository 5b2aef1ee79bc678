"""Closeness to given nodes against the solution of the whole system of equations."""

import random

import numpy as np
import pytest

from repolens.operators import walks
from repolens.operators.walks import closeness


def solved(nodes: list, links: list, seed) -> dict:
    place = {n: i for i, n in enumerate(nodes)}
    step = np.zeros((len(nodes),) * 2)
    for a, b in links:
        step[place[a], place[b]] += 1
        step[place[b], place[a]] += a != b
    alone = step.sum(1) == 0
    step[alone, alone] = 1
    step /= step.sum(1, keepdims=True)
    start = np.eye(len(nodes))[place[seed]]
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step.T, 0.15 * start)
    assert exact.sum() == pytest.approx(1)
    return dict(zip(nodes, exact))


def test_within_the_error_of_the_exact_shares(spark):
    rng = random.Random(1)
    links = [(a, rng.randrange(a)) for a in range(1, 120)] + [(rng.randrange(120), 0) for _ in range(60)]
    links += [(5, 5), (5, 6), (6, 5), (200, 201)]
    nodes, seeds = [*range(120), 200, 201, 300], [0, 5, 77, 200, 300]
    rows = closeness(spark.createDataFrame(links, "a long, b long"), spark.createDataFrame([(s,) for s in seeds], "node long")).collect()
    for seed in seeds:
        got = {r.node: r.score for r in rows if r.seed == seed}
        assert all(abs(got.get(n, 0) - x) <= 1e-5 for n, x in solved(nodes, links, seed).items())


def test_a_graph_with_a_hub_takes_few_steps(spark, monkeypatch):
    written, write = [], walks.materialize
    monkeypatch.setattr(walks, "materialize", lambda rows, path: written.append(path) or write(rows, path))
    rng = random.Random(2)
    links = [(a, rng.randrange(a)) for a in range(1, 300)] + [(a, 0) for a in range(1, 300, 2)]
    rows = closeness(spark.createDataFrame(links, "a long, b long"), spark.createDataFrame([(7,)], "node long")).collect()
    exact = solved([*range(300)], links, 7)
    assert {r.node for r in rows} <= exact.keys() and all(abs(sum(r.score for r in rows if r.node == n) - x) <= 1e-5 for n, x in exact.items())
    assert sum("/state_" in path for path in written) <= 9


def test_no_links(spark):
    rows = closeness(spark.createDataFrame([], "a long, b long"), spark.createDataFrame([(1,)], "node long")).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1.0)]
