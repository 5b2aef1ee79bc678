"""Subsetting: recent activity, active projects and users, engaged cohorts.

Membership tests are semi joins (or left joins to de-duplicated key sets when
the test sits under an OR), so each base table is scanned once and only the
key columns are shuffled. Keys are de-duplicated with a partial (map-side)
aggregate first, which keeps a hot project or user from loading one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.predicates import (
    flag_not_set,
    live_project,
    minus_months,
    real_user,
    seeded_hash,
    ts_literal,
)


def keep_if_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in the one-column ``keys``, columns unchanged.

    A left semi join: only the key column of ``keys`` is shuffled, and Catalyst
    may broadcast it when it is small at run time.
    """
    k = keys.select(keys.columns[0]).withColumnRenamed(keys.columns[0], column)
    return df.join(k, column, "left_semi").select(*df.columns)


def drop_if_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` does not occur in the one-column ``keys``."""
    k = keys.select(keys.columns[0]).withColumnRenamed(keys.columns[0], column)
    return df.join(k, column, "left_anti").select(*df.columns)


def real_users(users: DataFrame) -> DataFrame:
    """Users that are neither fake nor deleted; a NULL flag disqualifies."""
    return users.filter(real_user())


def live_projects(projects: DataFrame) -> DataFrame:
    """Projects whose deleted flag is known and not 1; a NULL flag drops the row."""
    return projects.filter(live_project())


def purge_deleted(projects: DataFrame) -> DataFrame:
    """Drop projects marked deleted = 1; unlike :func:`live_projects`, NULL stays."""
    return projects.filter(flag_not_set("deleted"))


def recent_rows(df: DataFrame, as_of: datetime, months: int = 3, column: str = "created_at") -> DataFrame:
    """Rows strictly after ``as_of`` minus ``months`` calendar months; no upper bound."""
    return df.filter(F.col(column) > ts_literal(minus_months(as_of, months)))


def recent_commits(commits: DataFrame, as_of: datetime, months: int = 3) -> DataFrame:
    """Commits of the last ``months`` months before the snapshot, later ones included."""
    return recent_rows(commits, as_of, months)


def recent_stars(watchers: DataFrame, as_of: datetime, months: int = 3) -> DataFrame:
    """Stars of the last ``months`` months; NULL times drop, later ones stay."""
    return recent_rows(watchers, as_of, months)


def commit_window_ids(commits: DataFrame, as_of: datetime, months: int) -> DataFrame:
    """Distinct project ids with a commit strictly inside (as_of - months, as_of)."""
    lower = ts_literal(minus_months(as_of, months))
    upper = ts_literal(as_of)
    return (
        commits.filter((F.col("created_at") > lower) & (F.col("created_at") < upper))
        .select(F.col("project_id").alias("id"))
        .distinct()
    )


def projects_with_language(languages: DataFrame, language: str = "python") -> DataFrame:
    """Distinct ids of projects with a language row equal to ``language``, ignoring case."""
    return (
        languages.filter(F.lower(F.col("language")) == language.lower())
        .select("project_id")
        .distinct()
    )


def _flagged(projects: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Left join to a de-duplicated key set, adding a non-NULL boolean flag."""
    marked = keys.withColumn(flag, F.lit(True))
    return projects.join(marked, "id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def active_projects(
    projects: DataFrame,
    commits: DataFrame,
    languages: DataFrame,
    as_of: datetime,
    months: int = 3,
    language: str = "python",
    pinned: Iterable[int] = (),
    strict: bool = False,
) -> DataFrame:
    """Projects with recent commits, or pinned owners' live projects in the language.

    As the original condition reads (``strict=False``), a commit strictly inside
    the window suffices on its own; the language and liveness tests bind only to
    the pinned-owner branch. ``strict=True`` applies them to both branches.
    """
    pinned = list(pinned)
    with_recent = _flagged(projects, commit_window_ids(commits, as_of, months), "_recent")
    lang_ids = projects_with_language(languages, language).withColumnRenamed("project_id", "id")
    flagged = _flagged(with_recent, lang_ids, "_lang")
    owner_pinned = F.coalesce(F.col("owner_id").isin(pinned), F.lit(False)) if pinned else F.lit(False)
    if strict:
        keep = (F.col("_recent") | owner_pinned) & F.col("_lang") & live_project()
    else:
        keep = F.col("_recent") | (owner_pinned & F.col("_lang") & live_project())
    return flagged.filter(keep).select(*projects.columns)


def active_language_projects(
    projects: DataFrame,
    commits: DataFrame,
    languages: DataFrame,
    as_of: datetime,
    months: int = 6,
    language: str = "python",
) -> DataFrame:
    """Live projects with a commit in the window and a row of the language."""
    lang_ids = projects_with_language(languages, language).withColumnRenamed("project_id", "id")
    live = live_projects(projects)
    return keep_if_in(keep_if_in(live, "id", commit_window_ids(commits, as_of, months)), "id", lang_ids)


def active_users(users: DataFrame, active: DataFrame) -> DataFrame:
    """Real users who own at least one active project."""
    return keep_if_in(real_users(users), "id", active.select("owner_id"))


def active_stars(watchers: DataFrame, active: DataFrame) -> DataFrame:
    """Stars on active projects, by anyone, repeats kept."""
    return keep_if_in(watchers, "repo_id", active.select("id"))


def active_follows(followers: DataFrame, users_active: DataFrame) -> DataFrame:
    """Follows whose followed account is active; the follower is unrestricted."""
    return keep_if_in(followers, "user_id", users_active.select("id"))


def real_owner_projects(users: DataFrame, active: DataFrame) -> DataFrame:
    """Active projects with a real owner: owner id, project id, fork parent, creation time."""
    owners = real_users(users).select("id")
    return active.join(owners, active["owner_id"] == owners["id"], "inner").select(
        owners["id"].alias("id"),
        active["owner_id"],
        active["id"].alias("project_id"),
        active["forked_from"],
        active["created_at"],
    )


def owner_repo_names(active: DataFrame, users_active: DataFrame) -> DataFrame:
    """Distinct (login, repo name) of active projects and their active owners."""
    owners = users_active.select(F.col("id").alias("owner_id"), "login")
    return active.select("owner_id", "name").join(owners, "owner_id").select("login", "name").distinct()


def stars_per_user(watchers: DataFrame) -> DataFrame:
    """Distinct repositories each user has starred."""
    return (
        watchers.select("user_id", "repo_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("num_repos_starred"))
    )


def repos_per_owner(projects: DataFrame) -> DataFrame:
    """Repositories per owner, forks and deleted ones included."""
    return (
        projects.filter(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(F.count(F.lit(1)).alias("num_repos_owned"))
    )


def engaged_users(
    users: DataFrame,
    watchers: DataFrame,
    projects: DataFrame,
    stars: tuple[int, int | None] = (5, None),
    repos: tuple[int, int | None] = (1, 50),
) -> DataFrame:
    """Real users whose starred and owned counts fall in half-open ranges [lo, hi)."""

    def in_range(column: str, bounds: tuple[int, int | None]) -> F.Column:
        lo, hi = bounds
        test = F.col(column) >= lo
        return test if hi is None else test & (F.col(column) < hi)

    starred = stars_per_user(watchers).filter(in_range("num_repos_starred", stars))
    owned = repos_per_owner(projects).filter(in_range("num_repos_owned", repos))
    return keep_if_in(keep_if_in(real_users(users), "id", starred.select("user_id")), "id", owned.select("owner_id"))


def add_pinned_users(sample: DataFrame, users: DataFrame, pinned: Iterable[int]) -> DataFrame:
    """Add the pinned users' rows, whatever their flags, keeping every user once.

    The union is de-duplicated by id in one shuffle, so the sample's plan runs
    once; an anti join of the pinned rows against the sample would run it twice.
    Rows with the same id are the same user row, so which copy stays is moot.
    """
    extra = users.filter(F.col("id").isin(list(pinned)))
    return sample.unionByName(extra).dropDuplicates(["id"])


def cohort(users: DataFrame, watchers: DataFrame, projects: DataFrame, pinned: Iterable[int]) -> DataFrame:
    """Engaged users plus the pinned users, once each."""
    return add_pinned_users(engaged_users(users, watchers, projects), users, pinned)


def cohort_stars(watchers: DataFrame, cohort_users: DataFrame, projects: DataFrame) -> DataFrame:
    """Stars by cohort users on live projects; stars on missing projects drop."""
    by_cohort = keep_if_in(watchers, "user_id", cohort_users.select("id"))
    return keep_if_in(by_cohort, "repo_id", live_projects(projects).select("id"))


def cohort_repos(projects: DataFrame, cohort_users: DataFrame, stars: DataFrame) -> DataFrame:
    """Projects owned or starred by the cohort, each once, without deleted = 1."""
    # The owner test joins on owner_id, the star test on id: two flags, one OR.
    owners = cohort_users.select(F.col("id").alias("owner_id")).distinct().withColumn("_owned", F.lit(True))
    starred = stars.select(F.col("repo_id").alias("id")).distinct().withColumn("_starred", F.lit(True))
    flagged = projects.join(owners, "owner_id", "left").join(starred, "id", "left")
    keep = F.coalesce(F.col("_owned"), F.lit(False)) | F.coalesce(F.col("_starred"), F.lit(False))
    return purge_deleted(flagged.filter(keep).select(*projects.columns))


def sample_users(eligible: DataFrame, n: int, seed: int) -> DataFrame:
    """A uniform sample of ``min(n, rows)`` distinct users, fixed by the seed.

    Rows are ordered by a seeded hash of the id (ties by id), so every subset of
    size n is equally likely and the draw does not depend on partitioning. The
    hash is uniform on [0, 2^32), so the n smallest draws lie below a bound
    that keeps about n rows plus a margin; only rows under it reach the final
    top-n merge, which then handles about n rows instead of n per partition.
    If fewer than n rows fall under the bound it is doubled, so the result is
    always exactly the n smallest draws.
    """
    drawn = eligible.withColumn("_draw", seeded_hash(seed, "id"))
    total = drawn.count()
    if total <= n:
        return drawn.drop("_draw")
    space = float(2**32)
    bound = space * min(1.0, (n + 6.0 * math.sqrt(n) + 100.0) / total)
    while bound < space and drawn.filter(F.col("_draw") < F.lit(int(bound))).count() < n:
        bound *= 2.0
    under = drawn.filter(F.col("_draw") < F.lit(int(min(bound, space))))
    return under.orderBy("_draw", "id").limit(n).drop("_draw")


def latest_commits(recent: DataFrame) -> DataFrame:
    """Each project's newest commit time and every distinct commit at that time.

    The maximum is a partial aggregate and the match is a join on
    (project, time), so a project holding a large share of commits never lands
    in one task the way a window over project_id would.
    """
    timed = recent.filter(F.col("created_at").isNotNull())
    newest = timed.groupBy("project_id").agg(F.max("created_at").alias("created_at"))
    return (
        timed.select("project_id", F.col("id").alias("commit_id"), "created_at")
        .join(newest, ["project_id", "created_at"], "left_semi")
        .dropDuplicates(["commit_id"])
        .select("project_id", "commit_id", "created_at")
    )


def language_project_details(
    languages: DataFrame,
    projects: DataFrame,
    as_of: datetime,
    language: str = "python",
    created_months: int = 1,
    updated_months: int = 12,
    strict: bool = False,
) -> DataFrame:
    """Language rows of recently created, or recently updated and live, projects.

    As written, creation within ``created_months`` suffices on its own;
    ``strict=True`` requires liveness for both branches.
    """
    created_after = ts_literal(minus_months(as_of, created_months))
    updated_after = ts_literal(minus_months(as_of, updated_months))
    rows = languages.filter(F.lower(F.col("language")) == language.lower()).select(
        "project_id", "language", F.col("bytes").alias("python_bytes")
    )
    p = projects.select(
        F.col("id").alias("project_id"), "owner_id", F.col("language").alias("main_lang"), "url", "name",
        "description", "forked_from", "deleted", "updated_at", "created_at",
    )
    created = F.coalesce(F.col("created_at") > created_after, F.lit(False))
    updated = F.coalesce(F.col("updated_at") > updated_after, F.lit(False))
    keep = (created | updated) & live_project() if strict else created | (updated & live_project())
    return rows.join(p, "project_id").filter(keep).select(
        "project_id", "owner_id", "language", "main_lang", "python_bytes", "url", "name",
        "description", "forked_from", "deleted", "updated_at", "created_at",
    )


def project_date_range(details: DataFrame) -> DataFrame:
    """Earliest and latest creation and update times over the detail rows."""
    return details.agg(
        F.min("created_at").alias("c_from_date"),
        F.max("created_at").alias("c_to_date"),
        F.min("updated_at").alias("u_from_date"),
        F.max("updated_at").alias("u_to_date"),
    )


def project_language_lists(selected: DataFrame, languages: DataFrame) -> DataFrame:
    """Per selected project, its distinct languages as stored, sorted and comma-joined."""
    pairs = keep_if_in(languages.select(F.col("project_id").alias("id"), "language"), "id", selected.select("id"))
    pairs = pairs.distinct()
    return pairs.groupBy("id").agg(
        F.array_join(F.array_sort(F.collect_list("language")), ",").alias("languages")
    )


def user_repo_lookup(projects: DataFrame, users: DataFrame) -> DataFrame:
    """Each repository with its owner's id and login, fork parent, name and URL."""
    u = users.select(F.col("id").alias("owner_id"), "login")
    return projects.join(u, "owner_id").select(
        F.col("owner_id").alias("user_id"),
        "login",
        F.col("id").alias("repo_id"),
        "forked_from",
        F.col("name").alias("repo_name"),
        "url",
    )


def find_rows(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Point and list lookups: rows whose ``column`` is one of a short list of values."""
    return df.filter(F.col(column).isin(list(values)))
