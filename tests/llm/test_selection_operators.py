"""Resampling, search and toxicity against brute-force versions and held-out marks.

All texts are made up for the tests, abusive ones included.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repolens.llm import jobs, resampling, search, toxicity

WORDS = "red Blue green over under river stone light paper seven é漢 north table wind glass x1".split()
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def prose(rng: random.Random, n: int) -> str:
    return rng.choice(" -").join(rng.choice(WORDS) + rng.choice(["", "s", "!", "ed\n"]) for _ in range(n))


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def table(spark, texts: dict, name: str = "doc_id"):
    return spark.createDataFrame(list(texts.items()), f"{name} long, text string").repartition(3)


def made_up(seed: int, n: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    texts = {i: prose(rng, rng.randint(0, 60)) for i in range(n)}
    return texts | {n: None, n + 1: "", n + 2: "--- !!", n + 3: "y" * 70_000, n + 4: texts[0], n + 5: texts[0]}


@pytest.mark.parametrize("longest_run", [1, 3])
def test_resampling_equals_plain_sums(spark, longest_run):
    texts, target = made_up(1, 150), {0: "red river stone", 1: "Glass wind", 2: None}

    def buckets(text):
        found = terms(text)
        runs = (" ".join(found[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(found) - n + 1))
        return [zlib.crc32(run.encode()) % 10_000 for run in runs]

    inside, wanted = (Counter(b for t in some.values() for b in buckets(t)) for some in (texts, target))
    ratio = (wanted.total() + 10_000) / (inside.total() + 10_000)
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) / (inside[b] + 1) / ratio))
    expected = {}
    for i, text in texts.items():
        held = buckets(text)
        draw = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, held)) // len(held) if held else 0
        expected[i] = weight, weight + math.floor(-1000 * math.log(-math.log(draw)))
    able = sorted((i for i in texts if len(terms(texts[i])) >= 20), key=lambda i: (-expected[i][1], i))
    ranks = {i: n for n, i in enumerate(able[: len(able) * 30 // 100], 1)}
    rows = resampling.resample(table(spark, texts), table(spark, target), percent=30, longest_run=longest_run).collect()
    assert {r.doc_id: (r.weight, r.score) for r in rows} == expected
    assert {r.doc_id: r["rank"] for r in rows if r["rank"]} == ranks and len(ranks) > 20


def test_bit_planes_add_up_signed_gains():
    rng = np.random.default_rng(2)
    gains = rng.integers(-9_000, 9_000, resampling.BUCKETS)
    row, bucket = np.sort(rng.integers(0, 5, 40_000)), rng.integers(0, 50, 40_000)
    sums = resampling.summed_gains(row, bucket, 6, resampling.gain_planes(gains))
    assert (sums == [gains[bucket[row == i]].sum() for i in range(6)]).all()


def ranked(texts: dict, items: dict, k: int) -> set[tuple]:
    """Every item's k best documents by scoring all of them."""
    counts = {i: Counter(terms(t)) for i, t in texts.items()}
    n_docs, n_terms = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holding, out = Counter(w for c in counts.values() for w in c), set()
    for item, text in items.items():
        scores = {}
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // n_terms
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
            scores[i] = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms(text)) if c[w])
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("k", [1, 7, 500])
def test_search_equals_scoring_all_documents(spark, monkeypatch, k):
    rng = random.Random(3)
    texts = made_up(4, 300) | {i: f"{prose(rng, 30)} rare{i % 9}" for i in range(400, 500)}
    items = {i: f"{prose(rng, 6)} rare{i} rare{i}" for i in range(12)} | {20: None, 21: "nowhere", 22: "y" * 70_000}
    monkeypatch.setattr(search, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(search, "PAIRED_TERMS", 20)
    monkeypatch.setattr(search, "QUERY_TERMS", 40)
    rows = search.search(search.build(table(spark, texts)), table(spark, items, "item_id"), k).collect()
    assert {tuple(r) for r in rows} == ranked(texts, items, k)


def test_joint_impacts_skip_documents_that_single_ones_cannot():
    """Two common terms that never meet in one document cannot lift it above the third."""
    paired, weight = np.array([1, 2], np.uint64), np.array([10, 10])
    names, ends = np.array([1, 2, 3], np.uint64), np.array([2, 4, 5], np.int32)
    docs, parts = np.array([0, 1, 2, 3, 4], np.uint16), np.array([5, 5, 5, 5, 9], np.int32)
    joint = search.joint_impacts(paired, weight, names, np.array([0, 2, 4]), ends, docs, parts, 5)
    assert joint[0, 1] == 0
    row = {"terms": names, "ends": ends, "docs": docs, "parts": parts, "highest": np.array([5, 5, 9], np.int32), "joint": joint, "ids": np.arange(5)}
    block = search._Block({name: array.tobytes() for name, array in row.items()}, names, 2)
    query = search.Query(0, np.arange(3), np.array([10, 10, 10]), np.array([0, 1, -1]))
    assert list(block.ceilings(np.array([50, 50, 90]), query.pairs)) == [50, 50, 140]
    scores, ids = block.search(query, 60)
    assert list(ids) == [4] and list(scores) == [90]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    names = [f"{a}{b}" for a in "ka lo mi nu re so ti va".split() for b in "ban del fir gos lum nar pes tor".split()]
    plain = lambda n: [rng.choice(names) for _ in range(n)]
    texts, marks = {}, {}
    for i in range(900):
        held, toxic = plain(rng.randint(20, 200)), i % 6 == 0
        if toxic:
            # Some texts use known insults, others words of an unknown language with a common beginning.
            signs = ["idiot", "worthless", "scum"] if i % 12 else ["zorgraban", "zorgradel", "zorgrafir", "zorgragos"]
            held += rng.choices(signs, k=2 + len(held) // 30)
            rng.shuffle(held)
        texts[i], marks[i] = " ".join(held), int(toxic != (i % 50 == 7))
    labels = spark.createDataFrame(list(marks.items()), "doc_id long, toxic int")
    model = toxicity.fit(table(spark, texts), labels, F.col("doc_id") % 5 > 0)
    scores = {r.doc_id: r.score for r in toxicity.score(table(spark, texts), model).collect()}
    right = [(scores[i] >= 0.7) == (i % 6 == 0) for i in texts if i % 5 == 0]
    assert np.mean(right) > 0.97


def test_label_model_finds_rates_and_voters_that_copy_each_other():
    rng = np.random.default_rng(6)
    truth = rng.random(6_000) < 0.3
    vote = lambda hit, false: np.where(truth, rng.random(6_000) < hit, rng.random(6_000) < false)
    first, second, third = vote(0.8, 0.1), vote(0.7, 0.05), vote(0.6, 0.02)
    copy = np.where(rng.random(6_000) < 0.9, first, ~first)
    toxic, leader, rates = toxicity.posterior(np.stack((first, copy, second, third), 1), vote(0.9, 0.02).astype(float))
    assert list(leader) == [-1, 0, -1, -1]
    assert abs(rates[2, 1, 0] - 0.7) < 0.05 and abs(rates[2, 0, 0] - 0.05) < 0.03
    assert ((toxic > 0.5) == truth).mean() > 0.95


def test_patterns_vote():
    texts = pa.array(["You are an idiot", "THIS IS ALL IN CAPITAL LETTERS HERE", "No!! no", "sh*t", "a b", None])
    row, entry, _ = toxicity.features(texts)
    votes = [set(entry[(row == i) & (entry >= 2 * toxicity.BUCKETS)] - 2 * toxicity.BUCKETS) for i in range(6)]
    assert votes == [{0, 5}, {6}, {7}, {8}, set(), set()]


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    """Tables with NULLs, repeated rows, a long text and columns named like results; and empty ones."""
    rng = random.Random(7)
    rows = [(i % 20 or None, prose(rng, 30), 1, 2) for i in range(40)] + [(50, None, None, None)] * 2 + [(52, "no" * 50_000, 3, 3)]
    path, some = tmp_path_factory.mktemp(request.param), F.lit(request.param == "odd")
    spark.createDataFrame(rows, "doc_id long, text string, score int, rank int").where(some).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int").where(some).write.parquet(f"{path}/labels.parquet")
    items = [(1, "red river", 1)] * 2 + [(None, "red", 2), (3, None, 3)]
    spark.createDataFrame(items, "item_id long, text string, doc_id int").where(some).write.parquet(f"{path}/benchmark.parquet")
    return str(path), len(rows) if request.param == "odd" else 0


@pytest.mark.parametrize("job", [jobs.resembling_documents, jobs.toxicity_scores])
def test_every_row_returns_once_whatever_it_holds(spark, folder, job):
    assert job(spark, folder[0]).count() == folder[1]


def test_search_on_odd_and_empty_tables(spark, folder):
    rows = jobs.best_documents_by_item(spark, folder[0]).collect()
    assert {r.item_id for r in rows} == ({1} if folder[1] else set())
    assert all(r.doc_id is not None for r in rows)
