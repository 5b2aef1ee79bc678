"""Hot keys: one project or user holding a third of the rows, against brute force.

The tables are made up for the test: project 1 and user 1 carry a third of
all rows, some rows are verbatim copies, and some keys and times are NULL.
"""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from repolens.operators import profiling as Pr
from repolens.operators import ratings as R
from repolens.operators import subsets as S


@pytest.fixture(scope="module")
def commits(spark):
    rng = random.Random(7)
    rows = []
    for cid in range(3000):
        project = 1 if cid % 3 == 0 else rng.randint(2, 60)
        committer = None if cid % 97 == 0 else (1 if cid % 3 == 0 and cid % 2 == 0 else rng.randint(2, 40))
        created = None if cid % 211 == 0 else f"2017-0{rng.randint(1, 6)}-1{rng.randint(0, 9)} 00:00:00"
        rows.append((cid, f"s{cid}", committer, committer, project, created))
    rows += rows[::17]  # verbatim copies, as a dump repeats rows
    df = spark.createDataFrame(rows, "id bigint, sha string, author_id bigint, committer_id bigint, "
                                     "project_id bigint, created_at string")
    return df.withColumn("created_at", F.to_timestamp_ntz("created_at")).repartition(16), rows


def test_commit_counts(commits):
    df, rows = commits
    want = Counter()
    for key in {(r[4], r[3], r[0]) for r in rows if r[3] is not None}:
        want[(key[0], key[1])] += 1
    got = {(r.project_id, r.committer_id): r.commits for r in R.commit_counts(df).collect()}
    assert got == dict(want)


def test_latest_commits_keeps_ties(commits):
    df, rows = commits
    newest = {}
    for r in rows:
        if r[5] is not None:
            newest[r[4]] = max(newest.get(r[4], ""), r[5])
    want = {(r[4], r[0]) for r in rows if r[5] is not None and r[5] == newest[r[4]]}
    got = [(r.project_id, r.commit_id) for r in S.latest_commits(df).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_duplicate_rows_and_dedupe(commits):
    df, rows = commits
    by_id = Counter(r[0] for r in rows)
    dup = Pr.duplicate_rows(df, ["id"]).collect()
    assert sorted(r.id for r in dup) == sorted(r[0] for r in rows if by_id[r[0]] > 1)
    assert all(r.n == by_id[r.id] for r in dup)
    kept = Pr.dedupe_by_key(df, ["project_id"], ["created_at", "id"]).collect()
    first = defaultdict(list)
    for r in rows:
        first[r[4]].append(((r[5] is not None, r[5] or ""), r[0]))
    assert {(r.project_id, r.id) for r in kept} == {(p, min(v)[1]) for p, v in first.items()}
