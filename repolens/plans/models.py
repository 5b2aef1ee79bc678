"""Model jobs: train ALS on commit and star ratings, recommend, evaluate, publish.

The implicit commit model (rank 50, 20 iterations, regularization 10, alpha
20) is fitted once per session and tables folder and shared by every job that
needs it. For recommendations to all users, packed blocks of item vectors pass
by the lists of the best k so far, so no user x repository table is ever built.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.predicates import seeded_hash
from repolens.operators import evaluation as E
from repolens.operators import models as M
from repolens.operators import splits as Sp
from repolens.operators import subsets as S
from repolens.plans import ratings as PR
from repolens.plans.settings import PINNED_USERS, SEED
from repolens.sources import text as X
from repolens.sources.tables import load_tables, table_path
from repolens.workspace import ensure_checkpoint_dir, new_run_dir, path_version

_LOCK = threading.Lock()
_MODELS: dict[tuple, tuple[tuple, M.FactorModel, DataFrame]] = {}

REC_COLUMNS = (
    "user_id", "login", "repo_id", "forked_from", "repo_name", "url",
    "recs_for_userid", "recs_for_userlogin", "rank", "score",
)


# --- the implicit commit model ----------------------------------------------------------------


def commit_model(
    spark: SparkSession, tables_dir: str, rank: int = 50, max_iter: int = 20, reg: float = 10.0,
    alpha: float = 20.0, seed: int = SEED,
) -> tuple[M.FactorModel, DataFrame]:
    """The fitted implicit commit model and the rating rows it was fitted on.

    Ratings are materialized once under the shared folder; the pair is kept
    for the session so later jobs reuse the same fit, until the tables change.
    """
    key = (spark.sparkContext.applicationId, tables_dir, rank, max_iter, reg, alpha, seed)
    version = tuple(path_version(spark, table_path(tables_dir, name)) for name in ("commits", "projects"))
    with _LOCK:
        if key in _MODELS and _MODELS[key][0] == version:
            return _MODELS[key][1:]
    out = new_run_dir(spark, "commit_model")
    ratings = PR.materialize(PR.commit_rating_table(spark, tables_dir), f"{out}/ratings")
    fm = M.train(ratings, "user_id", "repo_id", "log10_commits", rank, max_iter, reg, implicit=True, alpha=alpha,
                 seed=seed)
    with _LOCK:
        _MODELS[key] = (version, fm, ratings)
    return fm, ratings


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return S.user_repo_lookup(t.projects, t.users)


def _served_users(lookup: DataFrame, ratings: DataFrame) -> DataFrame:
    return S.keep_if_in(lookup.select("user_id").distinct(), "user_id", ratings.select("user_id"))


def _publishable(ranked: DataFrame, lookup: DataFrame, users: DataFrame) -> DataFrame:
    """Attach lookup columns to ``(recs_for_userid, item, rank, score)``; absent repos drop."""
    logins = users.select(F.col("id").alias("recs_for_userid"), F.col("login").alias("recs_for_userlogin"))
    return (
        ranked.join(lookup, ranked["item"] == lookup["repo_id"], "inner")
        .drop("item")
        .join(logins, "recs_for_userid", "left")
        .select(*[F.col(c) for c in REC_COLUMNS[:-2]], F.col("rank").cast("int"), F.col("score").cast("float"))
    )


def _fingerprint(rows: DataFrame) -> tuple:
    """Row count and an order-free checksum of all columns: one pass, no shuffle."""
    row = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h"),
    ).first()
    return row["n"], row["h"]


def _check_reload(fm: M.FactorModel, path: str, spark: SparkSession) -> M.FactorModel:
    fm.save(path)
    again = M.load_factor_model(spark, path)
    for a, b in ((fm.user_factors(), again.user_factors()), (fm.item_factors(), again.item_factors())):
        if _fingerprint(a) != _fingerprint(b):
            raise RuntimeError(f"model reloaded from {path} differs from the fitted model")
    return again


def publish_table(df: DataFrame, table: str, location: str) -> None:
    """Append rows to a SQL table stored as Parquet at ``location``, creating it if needed."""
    spark = df.sparkSession
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet LOCATION '{location}'")
    df.write.insertInto(table)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Append rows to a database table over JDBC in batches of ``batch_size`` rows."""
    (
        df.write.mode("append")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )


def commit_recommendations(
    spark: SparkSession, tables_dir: str, k: int = 50, out_dir: str | None = None, table: str | None = None,
) -> DataFrame:
    """The k best-scored repositories for every repository owner the model knows.

    Saves the model and checks that the reloaded model has the same factors,
    writes the recommendations as Parquet, appends them to a SQL table and
    writes the number of lookup users the model does not know.
    """
    out = out_dir or new_run_dir(spark, "commit_recommendations")
    fm, ratings = commit_model(spark, tables_dir)
    fm = _check_reload(fm, f"{out}/model", spark)
    lookup = _lookup(spark, tables_dir)
    served = _served_users(lookup, ratings)
    top = M.top_items(fm, served, "user_id", k)
    recs = _publishable(top.withColumnRenamed("user_id", "recs_for_userid"), lookup,
                        load_tables(spark, tables_dir).users)
    recs = PR.materialize(recs, f"{out}/recommendations")
    publish_table(recs, table or "commit_recommendations", f"{out}/recommendations_table")
    _known_and_cold(lookup, ratings).write.mode("overwrite").json(f"{out}/cold_users")
    return recs


def commit_recommendations_unseen(
    spark: SparkSession, tables_dir: str, k: int = 50, out_dir: str | None = None
) -> DataFrame:
    """Like :func:`commit_recommendations`, leaving out repositories the user has rated.

    Rated repositories are left out while selecting, see :func:`operators.models.top_items`.
    """
    out = out_dir or new_run_dir(spark, "commit_recommendations_unseen")
    fm, ratings = commit_model(spark, tables_dir)
    lookup = _lookup(spark, tables_dir)
    served = _served_users(lookup, ratings)
    rated = ratings.select("user_id", F.col("repo_id").alias("item")).distinct()
    top = M.top_items(fm, served, "user_id", k, rated)
    recs = _publishable(top.withColumnRenamed("user_id", "recs_for_userid"), lookup,
                        load_tables(spark, tables_dir).users)
    return PR.materialize(recs, f"{out}/recommendations")


def user_top_recommendations(spark: SparkSession, tables_dir: str, user_id: int = 3, k: int = 25) -> DataFrame:
    """One user's k best-scored repositories with owner login, name and URL.

    Repositories missing from the lookup drop out after ranking, so a user
    can get fewer than k rows.
    """
    fm, _ = commit_model(spark, tables_dir)
    top = M.top_items_for_user(fm, user_id, k).withColumn("user_id", F.lit(int(user_id)).cast("bigint"))
    ranked = M.rank_within_user(top, "user_id", "item").select(F.col("item").alias("repo_id"), "rank", "score")
    return ranked.join(_lookup(spark, tables_dir), "repo_id").select(
        "user_id", "login", "repo_id", "forked_from", "repo_name", "url",
        F.col("rank").cast("int"), F.col("score").cast("float"),
    )


def recommend_for_login(spark: SparkSession, tables_dir: str, login: str = "quillmason", k: int = 10) -> DataFrame:
    """The k best lookup repositories for one login, scored with the commit model.

    The login resolves to its smallest user id in the lookup; every lookup
    repository the model knows is scored against that user's factor vector.
    """
    schema = "rank int, repo_id bigint, login string, repo_name string, url string, score float"
    lookup = _lookup(spark, tables_dir)
    uid = lookup.filter(F.col("login") == login).agg(F.min("user_id")).first()[0]
    if uid is None:
        return spark.createDataFrame([], schema)
    fm, _ = commit_model(spark, tables_dir)
    top = M.top_items_for_user(fm, uid, k, items=lookup.select("repo_id")).withColumn("_u", F.lit(1))
    ranked = M.rank_within_user(top, "_u", "item").select(F.col("item").alias("repo_id"), "rank", "score")
    return ranked.join(lookup, "repo_id").select(
        F.col("rank").cast("int"), "repo_id", "login", "repo_name", "url", F.col("score").cast("float")
    )


def implicit_model_factors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """User and repository factor vectors of the commit model, read from the saved model."""
    out = out_dir or new_run_dir(spark, "implicit_model_factors")
    fm, _ = commit_model(spark, tables_dir)
    again = _check_reload(fm, f"{out}/model", spark)
    return again.user_factors().select(F.lit("user").alias("side"), "id", "features").unionByName(
        again.item_factors().select(F.lit("repo").alias("side"), "id", "features")
    )


def cold_lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup users, how many the commit model knows, and how many it does not."""
    return _known_and_cold(_lookup(spark, tables_dir), PR.commit_rating_table(spark, tables_dir))


def _known_and_cold(lookup: DataFrame, ratings: DataFrame) -> DataFrame:
    known = ratings.select("user_id").distinct().withColumn("_k", F.lit(True))
    flagged = lookup.select("user_id").distinct().join(known, "user_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_lookup_users"),
        F.count_if(F.col("_k").isNotNull()).alias("n_known"),
        F.count_if(F.col("_k").isNull()).alias("n_cold"),
    )


COLD_LOOKUP_USERS_SQL = f"""
WITH l AS (SELECT DISTINCT u.id AS user_id FROM projects p JOIN users u ON p.owner_id = u.id),
k AS (SELECT DISTINCT user_id FROM ({PR.COMMIT_RATINGS_SQL}) r)
SELECT count(*) AS n_lookup_users,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM k)) AS n_known,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM k)) AS n_cold
FROM l
"""


def user_rec_files(
    spark: SparkSession, tables_dir: str, user_ids: Iterable[int] = PINNED_USERS, out_dir: str | None = None
) -> DataFrame:
    """Write each chosen user's recommendations as JSON Lines and TSV named ``<id>_<login>``.

    The chosen list is a short parameter; each user's files are one filtered
    write of the published table. Returns the rows read back from the JSON,
    after checking that the TSV holds the same.
    """
    out = out_dir or new_run_dir(spark, "user_rec_files")
    recs = commit_recommendations(spark, tables_dir, out_dir=f"{out}/published")
    chosen = recs.filter(F.col("recs_for_userid").isin([int(i) for i in user_ids]))
    names = chosen.select("recs_for_userid", "recs_for_userlogin").distinct().collect()
    schema = recs.schema
    paths = []
    for row in sorted(names):
        name = f"{row['recs_for_userid']}_{row['recs_for_userlogin']}"
        rows = chosen.filter(F.col("recs_for_userid") == row["recs_for_userid"])
        rows.coalesce(1).write.mode("overwrite").json(f"{out}/files/{name}.jsonl")
        X.write_tsv(rows.coalesce(1), f"{out}/files/{name}.tsv")
        paths.append(f"{out}/files/{name}")
    if not paths:
        return spark.createDataFrame([], schema)
    back = spark.read.schema(schema).json([f"{p}.jsonl" for p in paths])
    if _fingerprint(X.read_tsv(spark, [f"{p}.tsv" for p in paths], schema)) != _fingerprint(back):
        raise RuntimeError(f"the TSV and JSON files under {out}/files differ")
    return back


# --- the explicit star model and its evaluation ----------------------------------------------


def _star_split(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    split = PR.star_ratings_split(spark, tables_dir, out_dir=f"{out}/split")
    train = split.filter(F.col("split") == "train")
    flagged = E.scorable_flag(split.filter(F.col("split") == "test"), train, "user_id", "repo_id")
    return split, train, flagged


def mean_baseline_rmse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """RMSE of the constant mean test rating on the scorable test rows."""
    out = out_dir or new_run_dir(spark, "mean_baseline_rmse")
    _, _, flagged = _star_split(spark, tables_dir, out)
    return E.mean_baseline(flagged, "rating")


MEAN_BASELINE_RMSE_SQL = f"""
WITH s AS ({PR.STAR_RATINGS_SPLIT_SQL}),
tr AS (SELECT * FROM s WHERE split = 'train'), te AS (SELECT * FROM s WHERE split = 'test'),
sc AS (SELECT * FROM te WHERE user_id IN (SELECT user_id FROM tr) AND repo_id IN (SELECT repo_id FROM tr)),
m AS (SELECT avg(rating::DOUBLE) AS mean_rating FROM te)
SELECT m.mean_rating,
       CASE WHEN (SELECT count(*) FROM sc) > 0
            THEN sqrt((SELECT avg((rating - m.mean_rating) * (rating - m.mean_rating)) FROM sc)) END AS rmse,
       (SELECT count(*) FROM sc) AS n_scored
FROM m
"""


def random_baseline_rmse(spark: SparkSession, tables_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """RMSE of a seeded uniform guess among 2, 4 and 6 on the scorable test rows."""
    out = out_dir or new_run_dir(spark, "random_baseline_rmse")
    _, _, flagged = _star_split(spark, tables_dir, out)
    return E.random_baseline(flagged.filter("scorable"), "rating", ["user_id", "repo_id"], seed=seed)


def _fit_star(
    train: DataFrame, rank: int, max_iter: int = 15, reg: float = 0.1, seed: int = SEED,
) -> M.FactorModel:
    return M.train(train, "user_id", "repo_id", "rating", rank, max_iter, reg, nonnegative=True, seed=seed)


def explicit_model_evaluation(
    spark: SparkSession, tables_dir: str, rank: int = 50, max_iter: int = 15, reg: float = 0.1, seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Held-out rmse, mse, mae and r2 of the non-negative star model, beside both baselines."""
    out = out_dir or new_run_dir(spark, "explicit_model_evaluation")
    _, train, flagged = _star_split(spark, tables_dir, out)
    fm = _fit_star(train, rank, max_iter, reg, seed)
    fm.save(f"{out}/model")
    scorable = flagged.filter("scorable")
    metrics = E.error_metrics(M.score_pairs(fm, scorable, "user_id", "repo_id"), "rating").first()
    mean = E.mean_baseline(flagged, "rating").first()
    rand = E.random_baseline(scorable, "rating", ["user_id", "repo_id"], seed=seed).first()
    n = int(mean["n_scored"])
    rows = [
        ("rmse", metrics["rmse"]), ("mse", metrics["mse"]), ("mae", metrics["mae"]), ("r2", metrics["r2"]),
        ("mean_rmse", mean["rmse"]), ("random_rmse", rand["rmse"]),
    ]
    return spark.createDataFrame(
        [(m, None if v is None else float(v), n) for m, v in rows], "metric string, value double, n_scored bigint"
    )


def cohort_star_recommendations(
    spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """The k best repositories for every cohort user by the star model, without those the user rated.

    The model is fitted on all star and ownership ratings. Candidates are the
    rated repositories that the lookup knows.
    """
    out = out_dir or new_run_dir(spark, "cohort_star_recommendations")
    t = load_tables(spark, tables_dir)
    ratings = PR.star_ratings_split(spark, tables_dir, out_dir=f"{out}/split")
    fm = _check_reload(_fit_star(ratings, 50), f"{out}/model", spark)
    lookup = _lookup(spark, tables_dir)
    members = S.cohort(t.users, t.watchers, t.projects, PINNED_USERS).select(F.col("id").alias("user_id"))
    served = S.keep_if_in(members, "user_id", t.users.select("id"))
    rated = ratings.select("user_id", F.col("repo_id").alias("item"))
    top = M.top_items(fm, served, "user_id", k, rated, items=lookup.select("repo_id")).withColumnRenamed("user_id", "recs_for_userid")
    return PR.materialize(_publishable(top, lookup, t.users), f"{out}/recommendations")


def _rmse(df: DataFrame, label: str) -> float | None:
    return E.error_metrics(df, label).first()["rmse"]


def rank_sweep_evaluation(
    spark: SparkSession, tables_dir: str, ranks: Sequence[int] = (1, 5, 7, 10, 15, 20, 25, 30, 40, 55, 65),
    reg: float = 0.1, max_iter: int = 15, seed: int = SEED, parallelism: int = 4, out_dir: str | None = None,
) -> DataFrame:
    """Train and held-out RMSE of the non-negative star model at each rank, with the mean baseline."""
    out = out_dir or new_run_dir(spark, "rank_sweep_evaluation")
    _, train, flagged = _star_split(spark, tables_dir, out)
    train = train.cache()
    scorable = flagged.filter("scorable").cache()
    mean = E.mean_baseline(flagged, "rating").first()

    def one(rank: int) -> tuple:
        fm = _fit_star(train, rank, max_iter, reg, seed)
        tr = _rmse(M.score_pairs(fm, train, "user_id", "repo_id"), "rating")
        te = _rmse(M.score_pairs(fm, scorable, "user_id", "repo_id"), "rating")
        return (int(rank), tr, te, mean["rmse"], int(mean["n_scored"]))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(one, ranks))
    train.unpersist()
    scorable.unpersist()
    return spark.createDataFrame(
        rows, "rank int, train_rmse double, test_rmse double, mean_rmse double, n_test_scored bigint"
    )


def cv_grid_search(
    spark: SparkSession, tables_dir: str, max_iters: Sequence[int] = (15, 30),
    reg_params: Sequence[float] = (1.0, 0.1, 0.01, 5.0), ranks: Sequence[int] = (10, 15, 20, 25, 30, 35, 40),
    folds: int = 7, seed: int = SEED, parallelism: int | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Seven-fold cross-validated RMSE of non-negative star models over a settings grid.

    Folds come from a seeded hash of (user, repository), so they do not depend
    on partitioning. Held-out rows with a user or repository unseen in the
    fitting folds are dropped. All folds of a setting are fitted at once, see
    :func:`~repolens.operators.evaluation.fold_copies`. The best setting (ties
    to smaller rank, then fewer iterations, then smaller regularization) is
    refitted on all training rows and saved.
    """
    out = out_dir or new_run_dir(spark, "cv_grid_search")
    ensure_checkpoint_dir(spark)
    _, train, _ = _star_split(spark, tables_dir, out)
    encoded, umap, imap = M.encode_ratings(train, "user_id", "repo_id", "rating")
    encoded = encoded.withColumn("fold", (seeded_hash(seed, "user", "item") % folds).cast("int"))
    copies, _, _ = M.encode_ratings(E.fold_copies(encoded, folds), "user", "item", "rating", keep=("fold", "held_out"))
    copies = PR.materialize(copies, f"{out}/folds")
    fitting = copies.filter(~F.col("held_out"))
    threads = parallelism or max(1, min(8, spark.sparkContext.defaultParallelism))
    blocks = M.block_count(fitting)
    fitting, held_out = M.in_blocks(fitting, blocks).cache(), copies.filter("held_out").cache()
    settings = sorted((r, it, reg) for r in ranks for it in max_iters for reg in reg_params)

    def fit(rows: DataFrame, setting: tuple, n_blocks: int) -> ALSModel:
        # Without checkpoints, the lineage of thirty iterations is too deep to be sent to tasks.
        return M.als_estimator(*setting, nonnegative=True, seed=seed, blocks=n_blocks, checkpoint_interval=10).fit(rows)

    def error(setting: tuple) -> float:
        scored = fit(fitting, setting, blocks).transform(held_out)
        squares = (F.col("rating") - F.col("prediction")).cast("double") ** 2
        errors = scored.groupBy("fold").agg(F.sqrt(F.avg(squares)).alias("rmse"))
        return errors.agg(F.coalesce(F.avg("rmse"), F.lit(math.nan))).first()[0]

    with ThreadPoolExecutor(max_workers=threads) as pool:
        errors = list(pool.map(error, settings))
    fitting.unpersist()
    held_out.unpersist()
    best = min(range(len(settings)), key=lambda i: (errors[i], settings[i]))
    blocks = M.block_count(encoded)
    M.FactorModel(fit(M.in_blocks(encoded, blocks), settings[best], blocks), umap, imap, settings[best][0]).save(f"{out}/best_model")
    rows = [(int(it), float(reg), int(r), float(m), i == best) for i, ((r, it, reg), m) in enumerate(zip(settings, errors))]
    return spark.createDataFrame(
        rows, "max_iter int, reg_param double, rank int, cv_rmse double, is_best boolean"
    )


def implicit_holdout_evaluation(
    spark: SparkSession, tables_dir: str, rank: int = 55, max_iter: int = 20, reg: float = 10.0,
    alpha: float = 40.0, weights: Sequence[float] = (0.6, 0.2, 0.2), seed: int = SEED,
) -> DataFrame:
    """RMSE per part of a 60/20/20 draw, for a non-negative implicit commit model fitted on train."""
    names = ("train", "test", "validation")
    rows = PR.commit_rating_table(spark, tables_dir)
    parted = Sp.random_split_weighted(rows, ["user_id", "repo_id", "source_project_id"], tuple(weights), names,
                                      seed=seed)
    out = new_run_dir(spark, "implicit_holdout_evaluation")
    parted = PR.materialize(parted, f"{out}/parts")
    train = parted.filter(F.col("part") == "train")
    fm = M.train(train, "user_id", "repo_id", "log10_commits", rank, max_iter, reg, implicit=True, alpha=alpha,
                 nonnegative=True, seed=seed)
    flagged = E.scorable_flag(parted, train, "user_id", "repo_id")
    scored = M.score_pairs(fm, flagged.filter("scorable"), "user_id", "repo_id")
    err = F.col("log10_commits") - F.col("score").cast("double")
    per_scored = scored.groupBy("part").agg(F.sqrt(F.avg(err * err)).alias("rmse"))
    per_rows = flagged.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("scorable")).alias("n_scored")
    )
    all_parts = spark.createDataFrame([(n,) for n in names], "part string")
    return all_parts.join(per_rows, "part", "left").join(per_scored, "part", "left").select(
        "part",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
        "rmse",
    )


def implicit_ranking_evaluation(
    spark: SparkSession, tables_dir: str, ks: Sequence[int] = (10, 25, 50), test_fraction: float = 0.2,
    rank: int = 50, max_iter: int = 20, reg: float = 10.0, alpha: float = 20.0, seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Precision and recall at k of the implicit commit model on held-out (user, repository) pairs.

    Squared error says little about an implicit-feedback model, whose scores
    are confidences rather than ratings; what matters is whether the
    repositories a user went on to commit to rank high. Each distinct pair is
    held out with probability ``test_fraction`` (a seeded hash, so the draw is
    repeatable); the model is fitted on the rest, and every user with held-out
    pairs that the model knows gets its top k unseen repositories. The most
    popular unseen repositories are scored the same way as a baseline. One
    row per method and k: the users evaluated, the hits, and precision and
    recall averaged over those users.
    """
    out = out_dir or new_run_dir(spark, "implicit_ranking_evaluation")
    rows = PR.commit_rating_table(spark, tables_dir)
    pairs = rows.groupBy("user_id", "repo_id").agg(F.max("log10_commits").alias("log10_commits"))
    parted = Sp.random_split_weighted(pairs, ["user_id", "repo_id"], (1.0 - test_fraction, test_fraction),
                                      ("train", "test"), seed=seed)
    parted = PR.materialize(parted, f"{out}/parts")
    train = parted.filter(F.col("part") == "train")
    held = parted.filter(F.col("part") == "test").select("user_id", F.col("repo_id").alias("item"))
    fm = M.train(train, "user_id", "repo_id", "log10_commits", rank, max_iter, reg, implicit=True, alpha=alpha,
                 seed=seed)
    users = S.keep_if_in(held.select("user_id").distinct(), "user_id", train.select("user_id"))
    rated = train.select("user_id", F.col("repo_id").alias("item"))
    top = PR.materialize(M.top_items(fm, users, "user_id", max(ks), rated), f"{out}/top")
    parts = [
        E.ranking_metrics(top.filter(F.col("rank") <= k), held, "user_id", "item", k)
        .select(F.lit("als").alias("method"), "*")
        for k in ks
    ]
    popular = E.popularity_ranking_metrics(rated, held, "user_id", "item", ks)
    result = popular.select(F.lit("popularity").alias("method"), "*")
    for p in parts:
        result = p.unionByName(result)
    return result
