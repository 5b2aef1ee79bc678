"""Model jobs: exact parts against SQL, learned parts against their laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolens.operators import models as M
from repolens.plans import models as P
from repolens.plans import ratings as PR
from tests.conftest import assert_same_rows, duck


def test_cold_lookup_users_matches_sql(spark, sf001):
    assert_same_rows(P.cold_lookup_users(spark, sf001), duck(sf001), P.COLD_LOOKUP_USERS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mean_baseline_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(P.mean_baseline_rmse(spark, d), duck(d), P.MEAN_BASELINE_RMSE_SQL)


def test_random_baseline_within_bound(spark, sf001):
    row = P.random_baseline_rmse(spark, sf001).first()
    split = PR.star_ratings_split(spark, sf001)
    train = split.filter("split = 'train'")
    test = split.filter("split = 'test'")
    sc = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("repo_id").distinct(), "repo_id", "left_semi")
    r = np.array([x["rating"] for x in sc.collect()], dtype=float)
    assert row["n_scored"] == len(r)
    expected = math.sqrt(np.mean(((r - 2) ** 2 + (r - 4) ** 2 + (r - 6) ** 2) / 3))
    assert abs(row["rmse"] - expected) <= expected * 1.6 / math.sqrt(len(r))


@pytest.fixture(scope="module")
def recs(spark, sf001):
    return P.commit_recommendations(spark, sf001)


def _factor_dict(df):
    return {r["id"]: np.array(r["features"], dtype=float) for r in df.collect()}


def test_recommendations_follow_factors(spark, sf001, recs):
    fm, ratings = P.commit_model(spark, sf001)
    users, items = _factor_dict(fm.user_factors()), _factor_dict(fm.item_factors())
    rows = recs.collect()
    assert rows
    for r in rows:
        assert abs(float(users[r["recs_for_userid"]] @ items[r["repo_id"]]) - r["score"]) < 1e-3
    by_user = {}
    for r in rows:
        by_user.setdefault(r["recs_for_userid"], []).append(r)
    for lst in by_user.values():
        lst.sort(key=lambda r: r["rank"])
        assert all(a["score"] >= b["score"] for a, b in zip(lst, lst[1:]))
        assert len(lst) <= 50
    served = {r["user_id"] for r in ratings.select("user_id").distinct().collect()}
    assert set(by_user) <= served


def test_unseen_recommendations_exclude_rated(spark, sf001):
    unseen = P.commit_recommendations_unseen(spark, sf001)
    _, ratings = P.commit_model(spark, sf001)
    seen = ratings.select(F.col("user_id").alias("recs_for_userid"), "repo_id")
    assert unseen.join(seen, ["recs_for_userid", "repo_id"], "left_semi").count() == 0
    assert unseen.count() > 0


def test_user_top_and_login(spark, sf001):
    top = P.user_top_recommendations(spark, sf001).orderBy("rank").collect()
    assert len(top) <= 25
    assert all(a["score"] >= b["score"] for a, b in zip(top, top[1:]))
    login = P.recommend_for_login(spark, sf001).orderBy("rank").collect()
    assert len(login) <= 10 and [r["rank"] for r in login] == list(range(1, len(login) + 1))
    assert all(a["score"] >= b["score"] for a, b in zip(login, login[1:]))
    assert P.recommend_for_login(spark, sf001, login="no-such-login").count() == 0


def test_factors_table(spark, sf001):
    f = P.implicit_model_factors(spark, sf001)
    _, ratings = P.commit_model(spark, sf001)
    users = {r[0] for r in ratings.select("user_id").distinct().collect()}
    repos = {r[0] for r in ratings.select("repo_id").distinct().collect()}
    rows = f.collect()
    assert {r["id"] for r in rows if r["side"] == "user"} == users
    assert {r["id"] for r in rows if r["side"] == "repo"} == repos
    assert all(len(r["features"]) == 50 and all(math.isfinite(x) for x in r["features"]) for r in rows)


def test_user_rec_files_round_trip(spark, sf001, tmp_path):
    back = P.user_rec_files(spark, sf001, out_dir=str(tmp_path / "files"))
    recs = P.commit_recommendations(spark, sf001)
    chosen = recs.filter(F.col("recs_for_userid").isin(3, 4, 5))
    assert back.exceptAll(chosen).count() == 0 and chosen.exceptAll(back).count() == 0


def test_large_ids_are_mapped(spark):
    big = 2**40
    rows = [(big + u, big + i, 1.0 + (u + i) % 3) for u in range(6) for i in range(5)]
    df = spark.createDataFrame(rows, "u bigint, i bigint, r double")
    fm = M.train(df, "u", "i", "r", rank=3, max_iter=3, reg=0.1, seed=1)
    assert {r["id"] for r in fm.user_factors().collect()} == {big + u for u in range(6)}
    scored = M.score_pairs(fm, df, "u", "i")
    assert scored.count() == len(rows)


def test_saved_model_keeps_id_maps(spark, tmp_path):
    big = 2**40
    rows = [(big + u, 7 + i, 1.0 + (u + i) % 3) for u in range(6) for i in range(5)]
    df = spark.createDataFrame(rows, "u bigint, i bigint, r double")
    fm = M.train(df, "u", "i", "r", rank=3, max_iter=3, reg=0.1, seed=1)
    fm.save(str(tmp_path / "m"))
    again = M.load_factor_model(spark, str(tmp_path / "m"))
    assert again.users.table is not None and again.items.table is None
    before = {(r.u, r.i): r.score for r in M.score_pairs(fm, df, "u", "i").collect()}
    after = {(r.u, r.i): r.score for r in M.score_pairs(again, df, "u", "i").collect()}
    assert before == after and len(after) == len(rows)


def test_small_grid_search_picks_one_best(spark, sf001):
    out = P.cv_grid_search(spark, sf001, max_iters=(5,), reg_params=(0.1, 1.0), ranks=(2, 4), folds=3)
    rows = out.collect()
    assert len(rows) == 4 and sum(r["is_best"] for r in rows) == 1
    assert all(math.isfinite(r["cv_rmse"]) for r in rows)
    best = min(rows, key=lambda r: (r["cv_rmse"], r["rank"], r["max_iter"], r["reg_param"]))
    assert best["is_best"]


def test_grid_search_fits_all_folds_of_a_setting_at_once(spark, sf001, monkeypatch):
    fits, fit = [], M.ALS.fit
    monkeypatch.setattr(M.ALS, "fit", lambda self, *args: fits.append(self) or fit(self, *args))
    P.cv_grid_search(spark, sf001, max_iters=(2,), reg_params=(0.1, 1.0), ranks=(2,), folds=3)
    assert len(fits) == 3  # two settings, and the best one on all rows


def _mean_baseline(tables_dir):
    _, rmse, n = duck(tables_dir).execute(P.MEAN_BASELINE_RMSE_SQL).fetchone()
    return rmse, n


def test_rank_sweep_at_small_ranks(spark, sf001):
    rows = {r["rank"]: r for r in P.rank_sweep_evaluation(spark, sf001, ranks=(1, 4), max_iter=5).collect()}
    mean_rmse, n = _mean_baseline(sf001)
    assert set(rows) == {1, 4}
    for r in rows.values():
        assert r["n_test_scored"] == n and math.isclose(r["mean_rmse"], mean_rmse, rel_tol=1e-9)
        assert r["test_rmse"] > 0
    # More factors fit the training rows better.
    assert 0 < rows[4]["train_rmse"] < rows[1]["train_rmse"]


def test_explicit_evaluation_at_a_small_rank(spark, sf001):
    rows = P.explicit_model_evaluation(spark, sf001, rank=3, max_iter=5).collect()
    value = {r["metric"]: r["value"] for r in rows}
    mean_rmse, n = _mean_baseline(sf001)
    assert {r["n_scored"] for r in rows} == {n}
    assert math.isclose(value["mse"], value["rmse"] ** 2) and math.isclose(value["mean_rmse"], mean_rmse, rel_tol=1e-9)
    assert 0 < value["mae"] <= value["rmse"] and value["r2"] < 1


def test_changed_tables_are_fitted_again(spark, tmp_path):
    # Made-up commits of three users on two projects.
    from repolens.sources.tables import SCHEMAS

    def write(users):
        for name, values in (
            ("projects", [{"id": i, "url": "u", "owner_id": 1, "deleted": 0} for i in (1, 2)]),
            ("commits", [{"id": u * 100 + i, "committer_id": u, "project_id": 1 + i % 2} for u in users for i in range(20)]),
        ):
            rows = [[v.get(f) for f in SCHEMAS[name].fieldNames()] for v in values]
            spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))

    known = lambda: {r["id"] for r in P.commit_model(spark, str(tmp_path), rank=2, max_iter=2)[0].user_factors().collect()}
    write([1, 2])
    assert known() == {1, 2}
    write([1, 2, 3])
    assert known() == {1, 2, 3}


def test_holdout_parts(spark, sf001):
    rows = {r["part"]: r for r in P.implicit_holdout_evaluation(spark, sf001, rank=5, max_iter=5).collect()}
    total = PR.commit_rating_table(spark, sf001).count()
    assert sum(r["n_rows"] for r in rows.values()) == total
    assert rows["train"]["n_scored"] == rows["train"]["n_rows"]


def test_ranking_evaluation_laws(spark, sf001):
    out = P.implicit_ranking_evaluation(spark, sf001, ks=(5, 20)).collect()
    assert sorted((r["method"], r["k"]) for r in out) == [("als", 5), ("als", 20), ("popularity", 5), ("popularity", 20)]
    for r in out:
        k = r["k"]
        assert r["n_users"] > 0 and 0 <= r["n_hits"] <= k * r["n_users"]
        assert 0.0 <= r["precision_at_k"] <= 1.0 and 0.0 <= r["recall_at_k"] <= 1.0
    # A longer list can only find more of the held-out pairs.
    for method in ("als", "popularity"):
        rows = {r["k"]: r for r in out if r["method"] == method}
        assert rows[20]["n_hits"] >= rows[5]["n_hits"] and rows[20]["recall_at_k"] >= rows[5]["recall_at_k"]


class _Factors:
    """Stands in for a fitted model: only its factor tables."""

    def __init__(self, users, items):
        self._users, self._items = users, items

    def user_factors(self):
        return self._users

    def item_factors(self):
        return self._items


def test_top_items_equals_full_ranking_with_ties_and_a_heavy_user(spark, monkeypatch):
    monkeypatch.setattr(M, "FACTOR_BLOCK", 16)
    monkeypatch.setattr(M, "ITEM_BLOCK", 16)
    rng = np.random.default_rng(5)
    u, v = rng.normal(size=(40, 4)).astype(np.float32), rng.normal(size=(90, 4)).astype(np.float32)
    v[30:60] = v[0:30]  # equal vectors: every score appears twice
    table = lambda m, first: spark.createDataFrame([(first + i, x.tolist()) for i, x in enumerate(m)], "id bigint, features array<float>")
    rated = {(1000, i) for i in range(30)} | {(1000 + n, n) for n in range(40)}
    seen = spark.createDataFrame(sorted(rated), "user_id bigint, item bigint")
    users = spark.createDataFrame([(1000 + i,) for i in range(41)], "user_id bigint")
    scores = (u.astype(float) @ v.astype(float).T).astype(np.float32)
    for known, skip in ((None, set()), (seen, rated)):
        got = M.top_items(_Factors(table(u, 1000), table(v, 0)), users, "user_id", 7, known)
        lists = {}
        for r in got.collect():
            lists.setdefault(r.user_id, set()).add(r.item)
        for i in range(40):
            free = [j for j in range(90) if (1000 + i, j) not in skip]
            assert lists[1000 + i] == set(sorted(free, key=lambda j: (-scores[i, j], j))[:7])
        assert 1040 not in lists


def test_block_count_depends_on_the_ratings_alone(spark):
    assert M.block_count(spark.range(5)) == 1
    assert M.block_count(spark.range(25_000)) == M.block_count(spark.range(25_000).repartition(7)) == 3


def test_best_items_sort_few_of_many_offered(monkeypatch):
    rng = np.random.default_rng(8)
    users, items = rng.normal(size=(50, 6)).astype(np.float32), rng.normal(size=(6_000, 6)).astype(np.float32)
    sorted_rows = []
    sort = np.lexsort
    monkeypatch.setattr(M.np, "lexsort", lambda keys: sorted_rows.append(len(keys[0])) or sort(keys))
    lists, none = M._BestItems(np.arange(50), users, 5), np.zeros(0, np.int64)
    for first in range(0, 6_000, 200):
        block = items[first : first + 200]
        lists.offer(np.arange(first, first + 200), block, block.astype(float), (none, none))
    lists.settle()
    scores = (users.astype(float) @ items.astype(float).T).astype(np.float32)
    assert (lists.items == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert sum(sorted_rows) < scores.size / 50


def test_best_items_pass_over_blocks_of_short_vectors(monkeypatch):
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(50, 6)).astype(np.float32), rng.normal(size=(6_000, 6)).astype(np.float32)
    items[600:] *= np.float32(1e-3)
    looked_at = []
    places = M._places
    monkeypatch.setattr(M, "_places", lambda marked: looked_at.append(marked.size) or places(marked))
    lists, none = M._BestItems(np.arange(50), users, 5), np.zeros(0, np.int64)
    for first in range(0, 6_000, 200):
        block = items[first : first + 200]
        lists.offer(np.arange(first, first + 200), block, block.astype(float), (none, none))
    lists.settle()
    scores = (users.astype(float) @ items.astype(float).T).astype(np.float32)
    assert (lists.items == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert sum(looked_at) < 50 * 6_000 / 4


def test_explicit_models_drop_shuffle_files_often_with_equal_factors(spark, monkeypatch):
    rows = [(u, i, float((u * i) % 5 + 1)) for u in range(12) for i in range(9) if (u + i) % 3]
    ratings = spark.createDataFrame(rows, "u bigint, i bigint, r double")
    intervals = []
    estimator = M.als_estimator
    monkeypatch.setattr(M, "als_estimator", lambda *a, **b: intervals.append((e := estimator(*a, **b)).getCheckpointInterval()) or e)
    often = M.train(ratings, "u", "i", "r", 3, 6, 0.1, nonnegative=True, blocks=2)
    assert intervals[0] <= 2
    monkeypatch.setattr(M, "EXPLICIT_CHECKPOINTS", 10)
    rarely = M.train(ratings, "u", "i", "r", 3, 6, 0.1, nonnegative=True, blocks=2)
    factors = lambda fm: sorted(map(tuple, fm.user_factors().union(fm.item_factors()).collect()))
    assert factors(often) == factors(rarely)
