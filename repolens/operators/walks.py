"""How close all nodes of a graph are to a few given ones, by random walks that return.

A walk starts at its seed; each step returns there with a fixed chance, else
follows one of the node's links. The share of time it spends at a node measures
how closely the node is tied to the seed, over any number of steps.

The walk is not simulated. Every seed starts with all its weight waiting at
itself. A node keeps a part of what waits there and passes the rest on, but only
if enough waits for its number of links. In a graph whose links work both ways,
weight left waiting below ``e`` a link changes no node's share by more than
``e`` times the node's links, so the bound per link follows from the allowed
error, and only the seed's surroundings are ever visited.

A node passes on more than waits there, by a part of what it passed on before,
and owes the difference. The bound holds for debts as well, and far fewer steps
are needed (the second-order Richardson iteration).
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.workspace import materialize, new_run_dir

# Steps planned as one job; a table is written after each.
STEPS_A_JOB = 4
# Links that one part of the kept table holds, about.
PART_LINKS = 50_000


def closeness(links: DataFrame, seeds: DataFrame, error: float = 1e-5, back: float = 0.15) -> DataFrame:
    """``(seed, node, score)`` of every node with a score, each within ``error`` of its exact value.

    ``links`` has a row ``(a, b)`` for each link, usable both ways; a link from
    a node to itself leads back to it. ``seeds`` has one column of nodes. A seed
    without links keeps the whole score.
    """
    out = new_run_dir(links.sparkSession, "closeness")
    both = links.select("a", "b").unionByName(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    weights = both.groupBy("a", "b").agg(F.count("*").alias("w"))
    degrees = materialize(both.groupBy("a").agg(F.count("*").alias("degree")), f"{out}/degrees")
    ways = weights.join(degrees, "a").join(degrees.select(F.col("a").alias("b"), F.col("degree").alias("next_degree")), "b")
    ways = materialize(ways.select(F.col("a").alias("node"), "b", (F.col("w") / F.col("degree")).alias("share"), "next_degree"), f"{out}/ways")
    # What a node keeps takes a row of its own, so a step reads its state only once.
    own = degrees.select(F.col("a").alias("node"), F.col("a").alias("b"), F.lit(None).cast("double").alias("share"), F.col("degree").alias("next_degree"))
    # Kept in parts by node, so that the links need not be shuffled again at every step.
    ways = ways.unionByName(own).repartition(math.ceil(ways.count() / PART_LINKS) or 1, "node").persist(StorageLevel.MEMORY_AND_DISK)
    most = degrees.agg(F.max("degree")).first()[0] or 1
    least = F.col("degree") * (error / most)
    # The best factor if each step alone leaves ``1 - back`` of the error.
    ahead = 2 / (1 + math.sqrt(1 - (1 - back) ** 2))
    spread = F.greatest(F.abs("waiting"), F.abs("passed")) > least

    seeds = seeds.select(F.col(seeds.columns[0]).alias("node")).distinct().join(degrees.withColumnRenamed("a", "node"), "node", "left")
    alone = seeds.where("degree is null").select(F.col("node").alias("seed"), "node", F.lit(1.0).alias("score"))
    state = seeds.where("degree is not null").select(
        F.col("node").alias("seed"), "node", "degree", F.lit(0.0).alias("score"), F.lit(1.0).alias("waiting"), F.lit(0.0).alias("passed")
    )
    state, job = materialize(state, f"{out}/state_0"), 0
    while state.where(F.abs("waiting") > least).limit(1).count():
        for _ in range(STEPS_A_JOB):
            amount = F.when(spread, ahead * F.col("waiting") + (ahead - 1) * F.col("passed")).otherwise(0.0)
            state = state.withColumn("passed", amount).join(ways, "node").where("share is null or passed <> 0")
            kept = lambda column: F.when(F.col("share").isNull(), column)
            state = state.select(
                "seed", F.col("b").alias("node"), F.col("next_degree").alias("degree"), kept(F.col("score") + back * F.col("passed")).otherwise(0.0).alias("score"),
                kept(F.col("waiting") - F.col("passed")).otherwise((1 - back) * F.col("passed") * F.col("share")).alias("waiting"), kept(F.col("passed")).otherwise(0.0).alias("passed"),
            )
            state = state.groupBy("seed", "node", "degree").agg(*[F.sum(x).alias(x) for x in ("score", "waiting", "passed")])
        job += 1
        state = materialize(state, f"{out}/state_{job}")
    ways.unpersist()
    return state.where("score > 0").select("seed", "node", "score").unionByName(alone)
