"""Alternating-least-squares factor models over (user, item, rating) tables.

MLlib's ALS takes 32-bit integer ids. The tables use 64-bit ids, so a model
keeps an id map per side: when every id already fits, the map is a plain cast;
otherwise ids are numbered densely in a distributed pass and joined on the way
in and out. Results always carry the original 64-bit ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.operators.splits import with_global_position
from repolens.workspace import ensure_checkpoint_dir, path_exists

INT_MAX = 2**31 - 1


@dataclass
class IdMap:
    """64-bit ids to ALS's 32-bit ids; ``table`` is None when a cast suffices."""

    table: DataFrame | None = None

    @staticmethod
    def build(ids: DataFrame, column: str) -> IdMap:
        lo, hi = ids.agg(F.min(column), F.max(column)).first()
        if lo is None or (lo >= 0 and hi <= INT_MAX):
            return IdMap(None)
        distinct = ids.select(F.col(column).alias("id")).filter(F.col("id").isNotNull()).distinct()
        numbered, _ = with_global_position(distinct, [F.col("id")], name="idx")
        return IdMap(numbered.select("id", F.col("idx").cast("int").alias("idx")))

    def encode(self, df: DataFrame, column: str, out: str) -> DataFrame:
        if self.table is None:
            return df.withColumn(out, F.col(column).cast("int"))
        m = self.table.select(F.col("id").alias(column), F.col("idx").alias(out))
        return df.join(m, column, "inner")

    def decode(self, df: DataFrame, column: str, out: str) -> DataFrame:
        if self.table is None:
            return df.withColumn(out, F.col(column).cast("bigint"))
        m = self.table.select(F.col("idx").alias(column), F.col("id").alias(out))
        return df.join(m, column, "inner")


@dataclass
class FactorModel:
    """A fitted ALS model with the id maps of both sides."""

    model: ALSModel
    users: IdMap
    items: IdMap
    rank: int

    def user_factors(self) -> DataFrame:
        """``(id bigint, features array<float>)`` of every known user."""
        f = self.users.decode(self.model.userFactors, "id", "_uid")
        return f.select(F.col("_uid").alias("id"), "features")

    def item_factors(self) -> DataFrame:
        """``(id bigint, features array<float>)`` of every known item."""
        f = self.items.decode(self.model.itemFactors, "id", "_iid")
        return f.select(F.col("_iid").alias("id"), "features")

    def save(self, path: str) -> None:
        """Persist the factors; :func:`load_factor_model` restores the model."""
        self.model.write().overwrite().save(f"{path}/als")
        for side, idmap in (("users", self.users), ("items", self.items)):
            if idmap.table is not None:
                idmap.table.write.mode("overwrite").parquet(f"{path}/{side}_ids")


def load_factor_model(spark, path: str) -> FactorModel:
    """Restore a model written by :meth:`FactorModel.save`.

    A side without a saved id map used plain casts when it was fitted.
    """
    model = ALSModel.load(f"{path}/als")

    def idmap(side: str) -> IdMap:
        p = f"{path}/{side}_ids"
        return IdMap(spark.read.parquet(p)) if path_exists(spark, p) else IdMap(None)

    return FactorModel(model, idmap("users"), idmap("items"), model.rank)


# Ratings per block of a small table and of a large one; in between, a hundred blocks.
SMALL_BLOCK, LARGE_BLOCK = 10_000, 1_000_000
# Iterations of an explicit model between two checkpoints.
EXPLICIT_CHECKPOINTS = 2


def block_count(ratings: DataFrame, blocks: int | None = None) -> int:
    """ALS user and item blocks, from the number of ratings alone.

    ALS draws its first factors block by block, so the number of blocks is part
    of the model: it must not depend on the cluster. It grows with the table,
    which bounds the ratings that one task solves.
    """
    if blocks:
        return blocks
    n = ratings.count()
    return max(1, min(math.ceil(n / SMALL_BLOCK), 100), math.ceil(n / LARGE_BLOCK))


def in_blocks(encoded: DataFrame, blocks: int) -> DataFrame:
    """Ratings in as many partitions as blocks, in an order that repeats."""
    return encoded.repartition(blocks, "user").sortWithinPartitions("user", "item", "rating")


def als_estimator(
    rank: int,
    max_iter: int,
    reg: float,
    implicit: bool = False,
    alpha: float = 1.0,
    nonnegative: bool = False,
    seed: int = 42,
    blocks: int = 10,
    checkpoint_interval: int = 10,
) -> ALS:
    """An ALS estimator over the encoded columns ``user``, ``item``, ``rating``.

    Unscorable rows are dropped at transform time rather than scored NaN.
    """
    return ALS(
        rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=implicit, alpha=alpha,
        nonnegative=nonnegative, seed=seed, userCol="user", itemCol="item", ratingCol="rating",
        coldStartStrategy="drop", numUserBlocks=blocks, numItemBlocks=blocks,
        checkpointInterval=checkpoint_interval,
    )


def encode_ratings(ratings: DataFrame, user: str, item: str, rating: str, keep: tuple[str, ...] = ()) -> tuple[DataFrame, IdMap, IdMap]:
    """Ratings as ``(user int, item int, rating float)``, with the columns to keep, and the two id maps."""
    clean = ratings.filter(F.col(user).isNotNull() & F.col(item).isNotNull() & F.col(rating).isNotNull())
    umap = IdMap.build(clean, user)
    imap = IdMap.build(clean, item)
    encoded = imap.encode(umap.encode(clean, user, "user"), item, "item")
    return encoded.select("user", "item", F.col(rating).cast("float").alias("rating"), *keep), umap, imap


def train(
    ratings: DataFrame,
    user: str,
    item: str,
    rating: str,
    rank: int,
    max_iter: int,
    reg: float,
    implicit: bool = False,
    alpha: float = 1.0,
    nonnegative: bool = False,
    seed: int = 42,
    blocks: int | None = None,
) -> FactorModel:
    """Fit ALS on a ratings table with 64-bit ids; see :class:`FactorModel`.

    The block count follows the number of ratings (see :func:`block_count`);
    a checkpoint folder keeps long iteration lineages short. ALS drops its
    shuffle files at each checkpoint; an explicit model sends far more of them
    than its factors take, so it is checkpointed often.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    encoded, umap, imap = encode_ratings(ratings, user, item, rating)
    n_blocks = block_count(encoded, blocks)
    interval = 10 if implicit else EXPLICIT_CHECKPOINTS
    est = als_estimator(rank, max_iter, reg, implicit, alpha, nonnegative, seed, n_blocks, interval)
    return FactorModel(est.fit(in_blocks(encoded, n_blocks)), umap, imap, rank)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, accumulated in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, v: acc + v)


def score_pairs(fm: FactorModel, pairs: DataFrame, user: str, item: str) -> DataFrame:
    """Add ``score``: the model's prediction; pairs with an unknown side drop."""
    encoded = fm.items.encode(fm.users.encode(pairs, user, "user"), item, "item")
    scored = fm.model.transform(encoded)
    return scored.drop("user", "item").withColumnRenamed("prediction", "score")


# Users, and items, whose factors are multiplied at once.
FACTOR_BLOCK, ITEM_BLOCK = 1024, 2048
# All items pass by every part of the users, so a large table has few parts; only a very large one has more.
MOST_PARTS, PART_USERS = 32, 65_536
_LEAST_FLOAT = float(np.finfo(np.float32).smallest_subnormal)


def _places(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the marked cells; where they are few, much faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(marked), marked.shape[1])


class _BestItems:
    """The k best items so far of a block of users, equal scores by item id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        order = np.argsort(ids)
        self.ids, self.rough, self.k = ids[order], vectors[order], k
        self.exact = self.rough.astype(float)
        self.length = np.linalg.norm(self.exact, axis=1)
        self.scores, self.items = np.full((len(ids), k), -np.inf, np.float32), np.zeros((len(ids), k), np.int64)
        self.offered: list[tuple[np.ndarray, ...]] = []

    def offer(self, ids: np.ndarray, rough: np.ndarray, exact: np.ndarray, seen: tuple[np.ndarray, np.ndarray]) -> None:
        """Score a block of items, whose ids ascend, for all users; ``seen`` pairs users with items to leave out."""
        reach = self.length * np.linalg.norm(exact, axis=1).max()
        # No score exceeds the product of both lengths, so most lists are closed to blocks of short vectors.
        still = np.flatnonzero(reach * (1 + 2.0**-20) + _LEAST_FLOAT >= self.scores[:, -1])
        if not len(still):
            return
        users, worst = self.exact[still], self.scores[still, -1]
        scores = self.rough[still] @ rough.T
        row, column = (np.minimum(np.searchsorted(known, some), len(known) - 1) for known, some in zip((self.ids[still], ids), seen))
        hit = (self.ids[still][row] == seen[0]) & (ids[column] == seen[1])
        scores[row[hit], column[hit]] = -np.inf
        # Single precision only tells which items can still be among the best.
        slack = reach[still] * exact.shape[1] * 2.0**-21
        least = np.maximum(worst - slack, np.finfo(np.float32).min)
        row, column = _places(scores >= least.astype(np.float32)[:, None])
        if len(row) > scores.size // 16:
            full = np.where(scores > -np.inf, (users @ exact.T).astype(np.float32), -np.inf)
            if len(ids) > self.k:
                least = np.maximum(least, np.partition(full, -self.k, axis=1)[:, -self.k])
            row, column = _places((full >= least[:, None]) & (full > -np.inf))
            found = full[row, column]
        else:
            found = np.einsum("ij,ij->i", users[row], exact[column])
        self.offered.append((still[row], found.astype(np.float32), ids[column]))
        if sum(len(r) for r, _, _ in self.offered) > self.scores.size:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Keep the best of all items offered; return the places taken, by user and rank."""
        row, column = np.nonzero(self.scores > -np.inf)
        self.offered.append((row, self.scores[row, column], self.items[row, column]))
        row, score, item = (np.concatenate(part) for part in zip(*self.offered))
        order = np.lexsort((item, -score, row))
        row, score, item = row[order], score[order], item[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = rank < self.k
        self.scores[:] = -np.inf
        self.scores[row[kept], rank[kept]], self.items[row[kept], rank[kept]] = score[kept], item[kept]
        self.offered = []
        return row[kept], rank[kept]


def top_items(fm: FactorModel, users: DataFrame, user: str, k: int, rated: DataFrame | None = None, items: DataFrame | None = None) -> DataFrame:
    """``(user, item, score, rank)``: each given user's k best items, ties by item id.

    Items that ``rated``, a table of ``(user, item)``, pairs with the user are
    left out. Each task keeps the lists of its part of the users while the
    items pass by in blocks, and only looks closer at those that can still
    enter a list. Items with the longest vectors come first; once a user's list
    is better than all that shorter ones can score, the rest is passed over. So
    neither a user x item table nor a list longer than k exists, however much a
    user has rated. Unknown users give no rows, and ``items`` (one id column)
    restricts the candidates.
    """
    ids = users.select(F.col(user).alias("id")).distinct()
    served, candidates = fm.user_factors().join(ids, "id", "left_semi"), fm.item_factors()
    if items is not None:
        candidates = candidates.join(items.select(F.col(items.columns[0]).alias("id")), "id", "left_semi")
    n_users = served.count()
    parts = max(1, min(math.ceil(n_users / FACTOR_BLOCK), MOST_PARTS), math.ceil(n_users / PART_USERS))
    blocks = parts * max(1, math.ceil(n_users / FACTOR_BLOCK / parts))
    ordered, _ = with_global_position(candidates.withColumn("length", dot(F.col("features"), F.col("features"))), [F.desc("length"), F.asc("id")])
    step = F.floor(F.col("_pos") / ITEM_BLOCK).cast("int")

    def packed(factors: DataFrame, block: Column) -> DataFrame:
        vectors = F.array_sort(F.collect_list(F.struct("id", "features"))).alias("v")
        return factors.groupBy(block.alias("block")).agg(vectors).select(
            "block", F.array().cast("array<bigint>").alias("users"), F.col("v.id").alias("ids"), F.flatten("v.features").alias("vectors"))

    rows = packed(served, _block("id", blocks)).select((F.col("block") % parts).alias("part"), F.lit(-1).alias("step"), F.lit("users").alias("kind"), "users", "ids", "vectors")
    passing = packed(ordered, step).select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.col("block").alias("step"), F.lit("items").alias("kind"), "users", "ids", "vectors")
    rows = rows.unionByName(passing)
    if rated is not None:
        seen = rated.select(F.col(user).alias("uid"), F.col("item").alias("iid")).dropna().distinct()
        seen = seen.join(ordered.select(F.col("id").alias("iid"), step.alias("step")), "iid")
        seen = seen.groupBy((_block("uid", blocks) % parts).alias("part"), "step").agg(F.collect_list(F.struct("uid", "iid")).alias("s"))
        rows = rows.unionByName(seen.select("part", "step", F.lit("a seen").alias("kind"), F.col("s.uid").alias("users"), F.col("s.iid").alias("ids"), F.array().cast("array<float>").alias("vectors")))
    # What a user has seen of a block of items comes before the block.
    rows = rows.repartitionById(parts, F.col("part")).sortWithinPartitions("step", "kind")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        lists, seen = [], (none, none)
        for batch in batches:
            for n, kind in enumerate(batch.column("kind").to_pylist()):
                who, ids, vectors = (batch.column(name)[n].values.to_numpy(zero_copy_only=False) for name in ("users", "ids", "vectors"))
                if kind == "a seen":
                    seen = who, ids
                    continue
                vectors = vectors.reshape(len(ids), -1)
                if kind == "users":
                    lists.append(_BestItems(ids, vectors, k))
                    continue
                exact = vectors.astype(float)
                for some in lists:
                    some.offer(ids, vectors, exact, seen)
                seen = none, none
        for some in lists:
            row, rank = some.settle()
            found = some.ids[row], some.items[row, rank], some.scores[row, rank], (rank + 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], [user, "item", "score", "rank"])

    return rows.mapInArrow(best, f"{user} bigint, item bigint, score float, rank int")


def _block(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def top_items_for_user(fm: FactorModel, user_id: int, k: int, items: DataFrame | None = None) -> DataFrame:
    """``(item, score)``: one user's k best items, ties by item id; empty for an unknown user.

    The user's factor vector (rank floats) becomes a literal, so scoring every
    item is a projection over the item factors with no join or cross product;
    the top k is a per-partition heap merged once. ``items`` (one id column)
    restricts the candidates.
    """
    spark = fm.model.userFactors.sparkSession
    row = fm.user_factors().filter(F.col("id") == F.lit(int(user_id))).select("features").first()
    if row is None:
        return spark.createDataFrame([], "item bigint, score float")
    user_vec = F.array(*[F.lit(float(x)).cast("float") for x in row["features"]])
    candidates = fm.item_factors()
    if items is not None:
        keys = items.select(F.col(items.columns[0]).alias("id")).distinct()
        candidates = candidates.join(keys, "id", "left_semi")
    scored = candidates.select(F.col("id").alias("item"), dot(F.col("features"), user_vec).cast("float").alias("score"))
    return scored.orderBy(F.desc("score"), F.asc("item")).limit(k)


def rank_within_user(df: DataFrame, user: str, item: str, score: str = "score", k: int | None = None) -> DataFrame:
    """Number each user's rows 1.. by score descending, ties by item; keep the first k.

    With ``k`` set, Spark plans a group limit on each partition before the
    shuffle (``WindowGroupLimit``), so even a user with a huge candidate list
    sends at most k rows per partition to the task that ranks it.
    """
    w = Window.partitionBy(user).orderBy(F.desc(score), F.asc(item))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k) if k else ranked
