"""Fork families against their SQL and a walk from parent to parent."""

import random
from collections import Counter

import pytest

from repolens.operators.forks import fork_origins
from repolens.plans import forks as P
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_origins_equal_the_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same_rows(P.fork_origins(spark, folder), duck(folder), P.FORK_ORIGINS_SQL)


def walked(parents: dict) -> dict:
    ends = {}
    for repo in parents:
        at, depth, seen = repo, 0, set()
        while parents.get(at) is not None and at not in seen:
            seen.add(at)
            at, depth = parents[at], depth + 1
        ends[repo] = (None, None) if at in seen else (at, depth)
    sizes = Counter(at for at, _ in ends.values())
    return {r: (at, d, None if at is None else at not in parents, None if at is None else sizes[at]) for r, (at, d) in ends.items()}


def test_long_chains_circles_and_missing_parents(spark):
    rng = random.Random(1)
    chain = {i: i - 1 for i in range(1, 200)} | {0: None}
    circles = {300: 300, 301: 302, 302: 303, 303: 301, 304: 301, 305: 304, 306: 300}
    missing = {400: 999, 401: 400, 402: 401, 403: 999}
    tree = {i: rng.randrange(500, i) if i > 500 and rng.random() < 0.9 else None for i in range(500, 900)}
    parents = chain | circles | missing | tree | {2000 + i: 7 for i in range(300)}
    rows = fork_origins(spark.createDataFrame(list(parents.items()), "id long, forked_from long")).collect()
    assert {r.repo_id: tuple(r)[1:] for r in rows} == walked(parents) and len(rows) == len(parents)


def test_rounds_grow_with_the_logarithm_of_the_chain(spark, monkeypatch):
    from repolens.operators import forks

    written = []
    store = forks.materialize
    monkeypatch.setattr(forks, "materialize", lambda df, path: written.append(path) or store(df, path))
    fork_origins(spark.range(600).selectExpr("id", "nullif(id, 0) - 1 AS forked_from"))
    assert len(written) <= 11


@pytest.mark.parametrize("parents", [{}, {1: None}, {1: 1}])
def test_tiny_tables(spark, parents):
    rows = fork_origins(spark.createDataFrame(list(parents.items()), "id long, forked_from long")).collect()
    assert {r.repo_id: tuple(r)[1:] for r in rows} == walked(parents)
