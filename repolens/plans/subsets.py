"""Subsetting jobs: recent activity, active projects and users, cohorts, lookups.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over the base tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import subsets as S
from repolens.plans.settings import LANGUAGE, PINNED_USERS, SAMPLE_SIZE, SEED, SNAPSHOT
from repolens.sources.tables import load_tables
from repolens.workspace import materialize, new_run_dir


def recent_commits(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT, months: int = 3) -> DataFrame:
    """Commits after the snapshot minus three months, later ones included."""
    return S.recent_commits(load_tables(spark, tables_dir).commits, as_of, months)


RECENT_COMMITS_SQL = """
SELECT * FROM commits WHERE created_at > TIMESTAMP '2017-04-01 00:00:00'
"""


def recent_stars(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT, months: int = 3) -> DataFrame:
    """Stars after the snapshot minus three months, later ones included."""
    return S.recent_stars(load_tables(spark, tables_dir).watchers, as_of, months)


RECENT_STARS_SQL = """
SELECT * FROM watchers WHERE created_at > TIMESTAMP '2017-04-01 00:00:00'
"""


def _active(spark: SparkSession, tables_dir: str, strict: bool = False, **kw) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return S.active_projects(
        t.projects,
        t.commits,
        t.project_languages,
        kw.get("as_of", SNAPSHOT),
        months=kw.get("months", 3),
        language=kw.get("language", LANGUAGE),
        pinned=kw.get("pinned", PINNED_USERS),
        strict=strict,
    )


def active_projects(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT, months: int = 3,
    language: str = LANGUAGE, pinned: Iterable[int] = PINNED_USERS,
) -> DataFrame:
    """Projects with a commit in the window, or pinned owners' live Python projects."""
    return _active(spark, tables_dir, False, as_of=as_of, months=months, language=language, pinned=pinned)


_RECENT_IDS = """SELECT project_id FROM commits
  WHERE created_at > TIMESTAMP '2017-04-01 00:00:00' AND created_at < TIMESTAMP '2017-07-01 00:00:00'"""
_PYTHON_IDS = "SELECT project_id FROM project_languages WHERE lower(language) = 'python'"

ACTIVE_PROJECTS_SQL = f"""
SELECT p.* FROM projects p
WHERE p.id IN ({_RECENT_IDS})
   OR (p.owner_id IN (3, 4, 5) AND p.id IN ({_PYTHON_IDS}) AND coalesce(p.deleted <> 1, false))
"""


def active_projects_strict(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT, months: int = 3,
    language: str = LANGUAGE, pinned: Iterable[int] = PINNED_USERS,
) -> DataFrame:
    """Live Python projects with a commit in the window or a pinned owner."""
    return _active(spark, tables_dir, True, as_of=as_of, months=months, language=language, pinned=pinned)


ACTIVE_PROJECTS_STRICT_SQL = f"""
SELECT p.* FROM projects p
WHERE (p.id IN ({_RECENT_IDS}) OR p.owner_id IN (3, 4, 5))
  AND p.id IN ({_PYTHON_IDS}) AND coalesce(p.deleted <> 1, false)
"""


def active_python_projects(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT, months: int = 6, language: str = LANGUAGE
) -> DataFrame:
    """Live Python projects with a commit in the six months before the snapshot."""
    t = load_tables(spark, tables_dir)
    return S.active_language_projects(t.projects, t.commits, t.project_languages, as_of, months, language)


ACTIVE_PYTHON_PROJECTS_SQL = f"""
SELECT p.* FROM projects p
WHERE p.id IN (SELECT project_id FROM commits
               WHERE created_at > TIMESTAMP '2017-01-01 00:00:00' AND created_at < TIMESTAMP '2017-07-01 00:00:00')
  AND p.id IN ({_PYTHON_IDS}) AND coalesce(p.deleted <> 1, false)
"""


def active_python_language_lists(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT, months: int = 6, language: str = LANGUAGE
) -> DataFrame:
    """Distinct languages, sorted and comma-joined, of each active Python project."""
    t = load_tables(spark, tables_dir)
    selected = S.active_language_projects(t.projects, t.commits, t.project_languages, as_of, months, language)
    return S.project_language_lists(selected, t.project_languages)


ACTIVE_PYTHON_LANGUAGE_LISTS_SQL = f"""
WITH sel AS ({ACTIVE_PYTHON_PROJECTS_SQL})
SELECT sel.id, string_agg(DISTINCT l.language, ',' ORDER BY l.language) AS languages
FROM sel JOIN project_languages l ON l.project_id = sel.id
GROUP BY sel.id
"""


def active_users(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Real users who own an active project."""
    return S.active_users(load_tables(spark, tables_dir).users, _active(spark, tables_dir, **kw))


ACTIVE_USERS_SQL = f"""
SELECT u.* FROM users u
WHERE u.id IN (SELECT owner_id FROM ({ACTIVE_PROJECTS_SQL}) a)
  AND coalesce(u.fake <> 1, false) AND coalesce(u.deleted <> 1, false)
"""


def active_stars(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Stars on active projects, by anyone."""
    return S.active_stars(load_tables(spark, tables_dir).watchers, _active(spark, tables_dir, **kw))


ACTIVE_STARS_SQL = f"""
SELECT w.* FROM watchers w WHERE w.repo_id IN (SELECT id FROM ({ACTIVE_PROJECTS_SQL}) a)
"""


def active_follows(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Follows of active users, whoever the follower is."""
    t = load_tables(spark, tables_dir)
    return S.active_follows(t.followers, S.active_users(t.users, _active(spark, tables_dir, **kw)))


ACTIVE_FOLLOWS_SQL = f"""
SELECT f.* FROM followers f WHERE f.user_id IN (SELECT id FROM ({ACTIVE_USERS_SQL}) u)
"""


def real_owner_projects(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Active projects whose owner is a real user."""
    return S.real_owner_projects(load_tables(spark, tables_dir).users, _active(spark, tables_dir, **kw))


REAL_OWNER_PROJECTS_SQL = f"""
SELECT u.id, a.owner_id, a.id AS project_id, a.forked_from, a.created_at
FROM ({ACTIVE_PROJECTS_SQL}) a JOIN users u ON a.owner_id = u.id
WHERE coalesce(u.fake <> 1, false) AND coalesce(u.deleted <> 1, false)
"""


def real_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that are neither fake nor deleted."""
    return S.real_users(load_tables(spark, tables_dir).users)


REAL_USERS_SQL = """
SELECT * FROM users WHERE coalesce(fake <> 1, false) AND coalesce(deleted <> 1, false)
"""


def live_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects not marked deleted; a missing flag counts as deleted."""
    return S.live_projects(load_tables(spark, tables_dir).projects)


LIVE_PROJECTS_SQL = """
SELECT * FROM projects WHERE coalesce(deleted <> 1, false)
"""


def projects_with_language(spark: SparkSession, tables_dir: str, language: str = LANGUAGE) -> DataFrame:
    """Distinct projects with a row of the language, whatever their main language."""
    return S.projects_with_language(load_tables(spark, tables_dir).project_languages, language)


PROJECTS_WITH_LANGUAGE_SQL = """
SELECT DISTINCT project_id FROM project_languages WHERE lower(language) = 'python'
"""


def stars_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct repositories each user has starred."""
    return S.stars_per_user(load_tables(spark, tables_dir).watchers)


STARS_PER_USER_SQL = """
SELECT user_id, count(DISTINCT repo_id) AS num_repos_starred FROM watchers GROUP BY user_id
"""


def repos_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories per owner, forks and deleted ones included."""
    return S.repos_per_owner(load_tables(spark, tables_dir).projects)


REPOS_PER_OWNER_SQL = """
SELECT owner_id, count(*) AS num_repos_owned FROM projects WHERE owner_id IS NOT NULL GROUP BY owner_id
"""


def engaged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real users with at least 5 starred repositories and 1 to 49 projects."""
    t = load_tables(spark, tables_dir)
    return S.engaged_users(t.users, t.watchers, t.projects)


_REAL = "coalesce(u.fake <> 1, false) AND coalesce(u.deleted <> 1, false)"

ENGAGED_USERS_SQL = f"""
SELECT u.* FROM users u
WHERE {_REAL}
  AND u.id IN (SELECT user_id FROM watchers GROUP BY user_id HAVING count(DISTINCT repo_id) >= 5)
  AND u.id IN (SELECT owner_id FROM projects WHERE owner_id IS NOT NULL GROUP BY owner_id
               HAVING count(*) >= 1 AND count(*) < 50)
"""

_COHORT_IDS = f"SELECT id FROM ({ENGAGED_USERS_SQL}) e UNION SELECT id FROM users WHERE id IN (3, 4, 5)"


def cohort_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real users with 5 to 499 starred repositories and 5 to 49 projects, counted."""
    t = load_tables(spark, tables_dir)
    tight = S.engaged_users(t.users, t.watchers, t.projects, stars=(5, 500), repos=(5, 50))
    return tight.agg(F.count(F.lit(1)).alias("n_users"))


COHORT_SIZING_SQL = f"""
SELECT count(*) AS n_users FROM users u
WHERE {_REAL}
  AND u.id IN (SELECT user_id FROM watchers GROUP BY user_id
               HAVING count(DISTINCT repo_id) >= 5 AND count(DISTINCT repo_id) < 500)
  AND u.id IN (SELECT owner_id FROM projects WHERE owner_id IS NOT NULL GROUP BY owner_id
               HAVING count(*) >= 5 AND count(*) < 50)
"""


def cohort_members_and_stars(
    spark: SparkSession, tables_dir: str, pinned: Iterable[int] = PINNED_USERS, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The cohort's ids and its stars on live projects, each written once and read back.

    Several outputs test membership in the cohort and use its stars; reading
    the written tables keeps each of them from re-running the per-user star
    and ownership counts over the whole watchers and projects tables.
    """
    out = out_dir or new_run_dir(spark, "cohort")
    t = load_tables(spark, tables_dir)
    members = materialize(S.cohort(t.users, t.watchers, t.projects, pinned).select("id"), f"{out}/members")
    stars = materialize(S.cohort_stars(t.watchers, members, t.projects), f"{out}/stars")
    return members, stars


def cohort_stars(spark: SparkSession, tables_dir: str, pinned: Iterable[int] = PINNED_USERS) -> DataFrame:
    """Stars that cohort users gave to live projects."""
    return cohort_members_and_stars(spark, tables_dir, pinned)[1]


COHORT_STARS_SQL = f"""
SELECT w.* FROM watchers w
WHERE w.user_id IN ({_COHORT_IDS})
  AND w.repo_id IN (SELECT id FROM projects WHERE coalesce(deleted <> 1, false))
"""


def cohort_repos(spark: SparkSession, tables_dir: str, pinned: Iterable[int] = PINNED_USERS) -> DataFrame:
    """Projects the cohort owns or starred, each once, without deleted = 1."""
    members, stars = cohort_members_and_stars(spark, tables_dir, pinned)
    return S.cohort_repos(load_tables(spark, tables_dir).projects, members, stars)


COHORT_REPOS_SQL = f"""
SELECT p.* FROM projects p
WHERE (p.owner_id IN ({_COHORT_IDS}) OR p.id IN (SELECT repo_id FROM ({COHORT_STARS_SQL}) s))
  AND p.deleted IS DISTINCT FROM 1
"""


def cohort_owned_count(spark: SparkSession, tables_dir: str, pinned: Iterable[int] = PINNED_USERS) -> DataFrame:
    """Number of projects owned by the cohort, forks and deleted ones included."""
    t = load_tables(spark, tables_dir)
    owned = S.keep_if_in(t.projects, "owner_id", S.cohort(t.users, t.watchers, t.projects, pinned).select("id"))
    return owned.agg(F.count(F.lit(1)).alias("n"))


COHORT_OWNED_COUNT_SQL = f"""
SELECT count(*) AS n FROM projects WHERE owner_id IN ({_COHORT_IDS})
"""


def user_sample(
    spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE, seed: int = SEED,
    pinned: Iterable[int] = PINNED_USERS,
) -> DataFrame:
    """A seeded uniform sample of engaged users, plus the pinned users, each once."""
    t = load_tables(spark, tables_dir)
    sample = S.sample_users(S.engaged_users(t.users, t.watchers, t.projects), n, seed)
    return S.add_pinned_users(sample, t.users, pinned)


def latest_commits(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT, months: int = 3) -> DataFrame:
    """Each project's newest recent commits, ties kept."""
    return S.latest_commits(S.recent_commits(load_tables(spark, tables_dir).commits, as_of, months))


LATEST_COMMITS_SQL = """
WITH r AS (SELECT * FROM commits WHERE created_at > TIMESTAMP '2017-04-01 00:00:00')
SELECT DISTINCT r.project_id, r.id AS commit_id, r.created_at
FROM r JOIN (SELECT project_id, max(created_at) AS m FROM r GROUP BY project_id) x
  ON r.project_id = x.project_id AND r.created_at = x.m
"""


def language_project_details(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT, language: str = LANGUAGE
) -> DataFrame:
    """Python rows of projects created in the last month, or updated in the last year and live."""
    t = load_tables(spark, tables_dir)
    return S.language_project_details(t.project_languages, t.projects, as_of, language)


LANGUAGE_PROJECT_DETAILS_SQL = """
SELECT l.project_id, p.owner_id, l.language, p.language AS main_lang, l.bytes AS python_bytes,
       p.url, p.name, p.description, p.forked_from, p.deleted, p.updated_at, p.created_at
FROM project_languages l JOIN projects p ON l.project_id = p.id
WHERE lower(l.language) = 'python'
  AND (p.created_at > TIMESTAMP '2017-06-01 00:00:00'
       OR (p.updated_at > TIMESTAMP '2016-07-01 00:00:00' AND coalesce(p.deleted <> 1, false)))
"""


def python_project_date_range(
    spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT, language: str = LANGUAGE
) -> DataFrame:
    """Earliest and latest creation and update times of the detail rows."""
    return S.project_date_range(language_project_details(spark, tables_dir, as_of, language))


PYTHON_PROJECT_DATE_RANGE_SQL = f"""
SELECT min(created_at) AS c_from_date, max(created_at) AS c_to_date,
       min(updated_at) AS u_from_date, max(updated_at) AS u_to_date
FROM ({LANGUAGE_PROJECT_DETAILS_SQL}) d
"""


def user_repo_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository with its owner's id and login, fork parent, name and URL."""
    t = load_tables(spark, tables_dir)
    return S.user_repo_lookup(t.projects, t.users)


USER_REPO_LOOKUP_SQL = """
SELECT u.id AS user_id, u.login, p.id AS repo_id, p.forked_from, p.name AS repo_name, p.url
FROM projects p JOIN users u ON p.owner_id = u.id
"""


def resolve_logins(
    spark: SparkSession, tables_dir: str,
    logins: Iterable[str] = ("tavrinek", "QUILLMASON", "sorelvy", "no-such-login"),
) -> DataFrame:
    """Given logins to the smallest user id that holds them in the lookup, matched exactly."""
    t = load_tables(spark, tables_dir)
    lookup = S.user_repo_lookup(t.projects, t.users)
    return (
        lookup.filter(F.col("login").isin(list(logins)))
        .groupBy("login")
        .agg(F.min("user_id").alias("user_id"))
    )


RESOLVE_LOGINS_SQL = f"""
SELECT login, min(user_id) AS user_id FROM ({USER_REPO_LOOKUP_SQL}) l
WHERE login IN ('tavrinek', 'QUILLMASON', 'sorelvy', 'no-such-login')
GROUP BY login
"""


def candidate_pairs(spark: SparkSession, tables_dir: str, user_ids: Iterable[int] = PINNED_USERS) -> DataFrame:
    """Each given user paired with every distinct repository of the lookup.

    The user list is a short literal array exploded beside each item, so the
    work is items times list length with no shuffle of the pairs.
    """
    t = load_tables(spark, tables_dir)
    ids = list(dict.fromkeys(int(i) for i in user_ids))
    items = S.user_repo_lookup(t.projects, t.users).select("repo_id").distinct()
    return items.select(
        F.explode(F.array(*[F.lit(i).cast("bigint") for i in ids])).alias("user_id"), "repo_id"
    )


CANDIDATE_PAIRS_SQL = f"""
SELECT u.user_id, i.repo_id
FROM (SELECT DISTINCT repo_id FROM ({USER_REPO_LOOKUP_SQL}) l) i
CROSS JOIN (SELECT unnest([3, 4, 5])::BIGINT AS user_id) u
"""


def repos_of_logins(
    spark: SparkSession, tables_dir: str, logins: Iterable[str] = ("tavrinek", "quillmason", "nimbrel")
) -> DataFrame:
    """Lookup rows of the repositories that a short list of logins owns."""
    return S.find_rows(user_repo_lookup(spark, tables_dir), "login", logins)


REPOS_OF_LOGINS_SQL = f"SELECT * FROM ({USER_REPO_LOOKUP_SQL}) WHERE login IN ('tavrinek', 'quillmason', 'nimbrel')"
