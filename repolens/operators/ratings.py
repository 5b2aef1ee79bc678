"""Ratings: commit counts with fork credit (implicit) and own/star scores (explicit).

Implicit ratings follow the commit history: per committer and repository, the
number of distinct commits, with a fork owner's commits on the fork also
credited to the fork's direct parent, kept above a threshold and turned into
their base-10 logarithm. Explicit ratings score a (user, repository) pair 2
for a star, 4 for ownership and 6 for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.predicates import live_project
from repolens.operators.subsets import keep_if_in, purge_deleted


def commit_counts(commits: DataFrame) -> DataFrame:
    """Distinct commit ids per (project_id, committer_id); NULL committers drop.

    Repeated dump rows share an id, so de-duplicating on (project, committer,
    id) first makes the count exact; both steps are hash aggregates with a
    map-side partial step, so a project holding a large share of all commits
    is spread over many tasks before the final merge.
    """
    return (
        commits.filter(F.col("committer_id").isNotNull())
        .select("project_id", "committer_id", "id")
        .distinct()
        .groupBy("project_id", "committer_id")
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def live_commit_counts(counts: DataFrame, projects: DataFrame) -> DataFrame:
    """Counts on projects whose deleted flag is known and not 1."""
    return keep_if_in(counts, "project_id", projects.filter(live_project()).select("id"))


def _credit_with_source(live_counts: DataFrame, projects: DataFrame) -> DataFrame:
    forks = projects.filter(F.col("forked_from").isNotNull()).select(
        F.col("id").alias("project_id"), F.col("owner_id").alias("committer_id"), "forked_from"
    )
    return live_counts.join(forks, ["project_id", "committer_id"]).select(
        F.col("forked_from").alias("project_id"),
        "committer_id",
        "commits",
        F.col("project_id").alias("source_project_id"),
    )


def fork_credit(live_counts: DataFrame, projects: DataFrame) -> DataFrame:
    """Credit a fork owner's commits on the fork to its direct parent, one level only.

    The parent may be deleted or missing; rows are not summed.
    """
    return _credit_with_source(live_counts, projects).drop("source_project_id")


def final_commit_counts(
    live_counts: DataFrame, credit: DataFrame, threshold: int = 5, merge: bool = False
) -> DataFrame:
    """Direct and credited counts above ``threshold``.

    By default the two are kept side by side, row by row, so one pair can
    appear twice and 3 + 3 commits do not pass a threshold of 5. ``merge=True``
    sums per (project, committer) before the threshold.
    """
    rows = live_counts.select("project_id", "committer_id", "commits").unionByName(
        credit.select("project_id", "committer_id", "commits")
    )
    if merge:
        rows = rows.groupBy("project_id", "committer_id").agg(F.sum("commits").alias("commits"))
    return rows.filter(F.col("commits") > threshold)


def commit_rating_rows(commits: DataFrame, projects: DataFrame, threshold: int = 5) -> DataFrame:
    """Thresholded commit ratings with the project whose commits they count.

    ``source_project_id`` is the repository itself for a direct row and the
    fork for a credit row, which makes every row distinct.
    """
    live = live_commit_counts(commit_counts(commits), projects)
    direct = live.select(
        "project_id", "committer_id", "commits", F.col("project_id").alias("source_project_id")
    )
    rows = direct.unionByName(_credit_with_source(live, projects))
    return rows.filter(F.col("commits") > threshold).select(
        F.col("committer_id").alias("user_id"),
        F.col("project_id").alias("repo_id"),
        "source_project_id",
        "commits",
        F.log10(F.col("commits").cast("double")).alias("log10_commits"),
    )


def commit_ratings(commits: DataFrame, projects: DataFrame, threshold: int = 5) -> DataFrame:
    """``(user_id, repo_id, commits, log10_commits)``: the implicit ratings."""
    return commit_rating_rows(commits, projects, threshold).drop("source_project_id")


def fork_signals(projects: DataFrame, weight: int = 4) -> DataFrame:
    """One signal per fork from its owner to the parent repository."""
    return projects.filter(F.col("forked_from").isNotNull() & F.col("owner_id").isNotNull()).select(
        F.col("owner_id").alias("user_id"),
        F.col("forked_from").alias("repo_id"),
        "created_at",
        F.lit(weight).cast("int").alias("forked"),
    )


def own_signals(repos: DataFrame) -> DataFrame:
    """``(user_id, repo_id, created_at)`` of each repository with a known owner."""
    return repos.filter(F.col("owner_id").isNotNull()).select(
        F.col("owner_id").alias("user_id"), F.col("id").alias("repo_id"), "created_at"
    )


def star_signals(stars: DataFrame) -> DataFrame:
    """Distinct (user, repository) stars, timed by the earliest non-NULL star time."""
    return stars.groupBy("user_id", "repo_id").agg(F.min("created_at").alias("created_at"))


def own_star_ratings(owns: DataFrame, stars: DataFrame, own_weight: int = 4, star_weight: int = 2) -> DataFrame:
    """Full outer join of ownership and star signals into ratings 2, 4 or 6.

    ``created_at`` is the star time for starred pairs, else the repository's
    creation time.
    """
    o = owns.select("user_id", "repo_id", F.col("created_at").alias("_own_at"), F.lit(True).alias("_owned"))
    s = stars.select("user_id", "repo_id", F.col("created_at").alias("_star_at"), F.lit(True).alias("_starred"))
    joined = o.join(s, ["user_id", "repo_id"], "full")
    owned = F.when(F.col("_owned").isNotNull(), F.lit(own_weight)).otherwise(F.lit(0)).cast("int")
    starred = F.when(F.col("_starred").isNotNull(), F.lit(star_weight)).otherwise(F.lit(0)).cast("int")
    return joined.select(
        "user_id",
        "repo_id",
        owned.alias("owned"),
        starred.alias("starred"),
        (owned + starred).cast("int").alias("rating"),
        F.when(F.col("_starred").isNotNull(), F.col("_star_at")).otherwise(F.col("_own_at")).alias("created_at"),
    )


def all_user_own_star_ratings(projects: DataFrame, watchers: DataFrame) -> DataFrame:
    """Own/star ratings over every user: repositories without deleted = 1."""
    repos = purge_deleted(projects)
    stars = keep_if_in(watchers, "repo_id", repos.select("id"))
    return own_star_ratings(own_signals(repos), star_signals(stars))


def cohort_own_star_ratings(repos: DataFrame, stars: DataFrame) -> DataFrame:
    """Own/star ratings of a cohort: its repositories and its stars on live projects."""
    return own_star_ratings(own_signals(repos), star_signals(stars))
