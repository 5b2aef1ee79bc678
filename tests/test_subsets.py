"""Subsetting jobs against their plain-SQL statements, on regular and odd tables."""

import pytest

from repolens.plans import subsets as P
from tests.conftest import assert_same_rows, duck

CASES = [
    (P.recent_commits, P.RECENT_COMMITS_SQL),
    (P.recent_stars, P.RECENT_STARS_SQL),
    (P.active_projects, P.ACTIVE_PROJECTS_SQL),
    (P.active_projects_strict, P.ACTIVE_PROJECTS_STRICT_SQL),
    (P.active_python_projects, P.ACTIVE_PYTHON_PROJECTS_SQL),
    (P.active_python_language_lists, P.ACTIVE_PYTHON_LANGUAGE_LISTS_SQL),
    (P.active_users, P.ACTIVE_USERS_SQL),
    (P.active_stars, P.ACTIVE_STARS_SQL),
    (P.active_follows, P.ACTIVE_FOLLOWS_SQL),
    (P.real_owner_projects, P.REAL_OWNER_PROJECTS_SQL),
    (P.real_users, P.REAL_USERS_SQL),
    (P.live_projects, P.LIVE_PROJECTS_SQL),
    (P.projects_with_language, P.PROJECTS_WITH_LANGUAGE_SQL),
    (P.stars_per_user, P.STARS_PER_USER_SQL),
    (P.repos_per_owner, P.REPOS_PER_OWNER_SQL),
    (P.engaged_users, P.ENGAGED_USERS_SQL),
    (P.cohort_sizing, P.COHORT_SIZING_SQL),
    (P.cohort_stars, P.COHORT_STARS_SQL),
    (P.cohort_repos, P.COHORT_REPOS_SQL),
    (P.cohort_owned_count, P.COHORT_OWNED_COUNT_SQL),
    (P.latest_commits, P.LATEST_COMMITS_SQL),
    (P.language_project_details, P.LANGUAGE_PROJECT_DETAILS_SQL),
    (P.python_project_date_range, P.PYTHON_PROJECT_DATE_RANGE_SQL),
    (P.user_repo_lookup, P.USER_REPO_LOOKUP_SQL),
    (P.resolve_logins, P.RESOLVE_LOGINS_SQL),
    (P.candidate_pairs, P.CANDIDATE_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


def test_strict_is_subset(spark, sf001):
    strict = {r.id for r in P.active_projects_strict(spark, sf001).select("id").collect()}
    loose = {r.id for r in P.active_projects(spark, sf001).select("id").collect()}
    assert strict <= loose


def test_user_sample_takes_all_when_few(spark, sf001):
    sample = P.user_sample(spark, sf001)
    engaged = {r.id for r in P.engaged_users(spark, sf001).select("id").collect()}
    ids = [r.id for r in sample.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == engaged | {3, 4, 5}


def test_user_sample_is_seeded_and_sized(spark, sf001):
    a = {r.id for r in P.user_sample(spark, sf001, n=10, seed=7, pinned=()).collect()}
    b = {r.id for r in P.user_sample(spark, sf001, n=10, seed=7, pinned=()).collect()}
    c = {r.id for r in P.user_sample(spark, sf001, n=10, seed=8, pinned=()).collect()}
    assert a == b and len(a) == 10 and a != c


@pytest.mark.parametrize("n", [1, 37, 200, 365])
def test_user_sample_equals_full_sort(spark, sf001, n):
    from pyspark.sql import functions as F

    from repolens.functions.predicates import seeded_hash
    from repolens.operators import subsets as S
    from repolens.sources.tables import load_tables

    t = load_tables(spark, sf001)
    eligible = S.engaged_users(t.users, t.watchers, t.projects)
    brute = eligible.withColumn("_d", seeded_hash(42, "id")).orderBy("_d", "id").limit(n)
    want = {r.id for r in brute.collect()}
    got = [r.id for r in S.sample_users(eligible, n, 42).select("id").collect()]
    assert len(got) == len(set(got)) == n
    assert set(got) == want
    assert eligible.filter(F.col("id").isin(got)).count() == n
