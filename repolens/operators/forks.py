"""Fork families: the original repository behind every fork, however long the chain.

Parents are followed by pointer doubling. Every fork starts with a pointer to
its parent; in each round a pointer that leads to another fork is replaced by
that fork's own pointer, so after n rounds it spans 2^n steps and a chain of a
million forks takes twenty rounds. A chain that still runs on has forks at
every distance from its end, so some pointer ends in each round; when none
does, all that is left runs in circles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.workspace import materialize, new_run_dir


def fork_origins(repos: DataFrame, repo: str = "id", parent: str = "forked_from") -> DataFrame:
    """``(repo_id, origin_id, depth, origin_missing, family_size)`` for every repository.

    ``origin_id`` is where the chain of parents ends: a repository that is no
    fork, or one without a row of its own (``origin_missing``). ``depth`` counts
    the steps and ``family_size`` the repositories with the same origin. All of
    them are NULL where parents run in a circle. Repository ids must be unique.

    Rounds only carry ids. A parent of very many forks is a hot key of a left
    join, whose partition Spark splits; family sizes are partial aggregates.
    """
    out = new_run_dir(repos.sparkSession, "fork_origins")
    forks = repos.where(F.col(parent).isNotNull()).select(F.col(repo).alias("repo_id"), F.col(parent).alias("up"))
    is_fork = forks.select(F.col("repo_id").alias("up"), F.lit(True).alias("goes_on"))
    pointers = forks.join(is_fork, "up", "left").select("repo_id", "up", F.lit(1).alias("depth"), F.col("goes_on").isNull().alias("ended"))
    pointers = materialize(pointers, f"{out}/step_0")
    running, step = pointers.where("not ended").count(), 0
    while running:
        beyond = pointers.select(F.col("repo_id").alias("up"), F.col("up").alias("up_2"), F.col("depth").alias("depth_2"), F.col("ended").alias("ended_2"))
        moved = pointers.where("not ended").join(beyond, "up").select(
            "repo_id", F.col("up_2").alias("up"), (F.col("depth") + F.col("depth_2")).alias("depth"), F.col("ended_2").alias("ended")
        )
        step += 1
        pointers = materialize(pointers.where("ended").unionByName(moved), f"{out}/step_{step}")
        before, running = running, pointers.where("not ended").count()
        if running == before:
            break
    ends = pointers.where("ended").select("repo_id", F.col("up").alias("origin_id"), "depth")
    origins = repos.where(F.col(parent).isNull()).select(F.col(repo).alias("repo_id"), F.col(repo).alias("origin_id"), F.lit(0).alias("depth")).unionByName(ends)
    present = repos.select(F.col(repo).alias("origin_id"), F.lit(False).alias("gone"))
    families = origins.groupBy("origin_id").agg(F.count("*").alias("family_size")).join(present, "origin_id", "left")
    families = families.select("origin_id", "family_size", F.coalesce("gone", F.lit(True)).alias("origin_missing"))
    endless = pointers.where("not ended").select(
        "repo_id", F.lit(None).cast("bigint").alias("origin_id"), F.lit(None).cast("int").alias("depth"),
        F.lit(None).cast("boolean").alias("origin_missing"), F.lit(None).cast("bigint").alias("family_size"),
    )
    return origins.join(families, "origin_id").select("repo_id", "origin_id", "depth", "origin_missing", "family_size").unionByName(endless)
